"""Atomic key-based merges whose cost scales with the batch size rather than the table size.

A single scan of the existing keys finds the rows that match the batch. After a correction, these
may be in a different partition than the incoming rows. The matches are staged, and the rest of the
merge is derived from them. Only partitions with matches are rewritten. Rows for other partitions
are appended as new files, until a partition has enough directories to be compacted. The incoming
rows are read more than once, so stage them first if they are expensive to compute.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.keyed import lookup_join, semi_join, anti_join, update_matched
from lakeshore.storage.scratch import staged
from lakeshore.storage.table import Table, Version

# A partition is compacted into a single directory once it has this many.
MAX_FOLDERS = 32

# Maximum number of key ranges in a scan filter. Beyond this, adjacent ranges are merged.
_MAX_RANGES = 32


def upsert_into(table: Table, batch: DataFrame, keys: Sequence[str]) -> None:
    """Update existing rows that match the batch on ``keys``, and insert its unmatched rows."""
    batch = batch.select(table.schema.names)
    base_version = table.version()
    if batch.isEmpty():
        return
    if not base_version.number:
        table.replace(batch, base_version)
        return
    existing_keys = _read_within_ranges(
        table, base_version, batch, keys[0], _partition(table)
    ).select(*keys, _partition(table))
    with staged(lookup_join(existing_keys, batch, keys, "inner").distinct()) as matches:
        updates = matches.drop("_partition").distinct()
        inserts = anti_join(batch, matches, keys)
        _rewrite_partitions(
            table,
            base_version,
            matches,
            lambda existing: update_matched(existing, updates, keys).unionByName(
                inserts
            ),
        )


def reduce_into(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    choose: Callable[[DataFrame], DataFrame],
    reduced: bool = False,
    complete: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Merge rows into the table, keeping the row that ``choose`` selects for each key.

    Existing and incoming rows are deduplicated together, so the merge is idempotent and independent
    of arrival order. Incoming rows that are discarded or equal an existing row cause no rewrite.

    Set ``reduced`` if the input already has one row per key, to skip ``choose`` on the initial
    load. Columns that ``choose`` does not need can be deferred to ``complete``, which adds them to
    the selected rows only.
    """
    columns = [name for name in table.schema.names if name in rows.columns]
    rows, base_version = rows.select(columns), table.version()
    if not base_version.number:
        table.replace(complete(rows if reduced else choose(rows)), base_version)
        return
    existing = _read_within_ranges(
        table, base_version, rows, keys[0], _partition(table)
    ).select(columns)
    with (
        staged(semi_join(existing, rows, keys)) as matches,
        staged(choose(matches.union(rows)).exceptAll(matches)) as upserts,
    ):
        if not upserts.isEmpty():
            superseded = semi_join(matches, upserts, keys).select(
                *keys, _partition(table)
            )
            _replace_matching_rows(table, base_version, superseded, complete(upserts))


def replace_groups(
    table: Table,
    rows: DataFrame,
    groups: DataFrame,
    base_version: Version | None = None,
) -> None:
    """Delete the existing rows whose key appears in ``groups``, and insert ``rows``."""
    base_version = base_version or table.version()
    keys = groups.columns
    if groups.isEmpty():
        return
    existing = semi_join(
        _read_within_ranges(table, base_version, groups, keys[0]), groups, keys
    )
    with staged(existing.select(*keys, _partition(table)).distinct()) as matches:
        _replace_matching_rows(table, base_version, matches, rows)


def _replace_matching_rows(
    table: Table, base_version: Version, matches: DataFrame, rows: DataFrame
) -> None:
    keys, rows = matches.drop("_partition").columns, rows.select(table.schema.names)
    _rewrite_partitions(
        table,
        base_version,
        matches,
        lambda existing: anti_join(existing, matches, keys).union(rows),
    )


def _rewrite_partitions(
    table: Table,
    base_version: Version,
    matches: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
) -> None:
    if not (table.partitioning and base_version.folders):
        table.replace(merge(table.read(version=base_version)), base_version)
        return
    dir_counts = Counter(map(table.partitioning.of_folder, base_version.folders))
    fragmented = {partition for partition, n in dir_counts.items() if n >= MAX_FOLDERS}
    to_rewrite = {
        row[0] for row in matches.select("_partition").distinct().collect()
    } | fragmented
    table.add(merge(table.read(to_rewrite, base_version)), to_rewrite, base_version)


def _partition(table: Table) -> Column:
    return (table.partitioning.value() if table.partitioning else F.lit("all")).alias(
        "_partition"
    )


def _read_within_ranges(
    table: Table,
    base_version: Version,
    rows: DataFrame,
    key_name: str,
    *group_by: Column,
) -> DataFrame:
    """Read the existing rows within the key range of ``rows``, one range per ``group_by`` group.

    When IDs increase over time, each date in a batch has a narrow range, so a few late-arriving
    rows do not prevent Parquet min/max statistics from skipping the data in between.
    """
    if not (table.partitioning and base_version.folders):
        # An unpartitioned or empty table is rewritten in full, so filtering the scan gains little.
        return table.read(version=base_version)
    key = F.col(key_name)
    key_stats = (
        rows.groupBy(*group_by)
        .agg(F.min(key), F.max(key), F.bool_or(key.isNull()))
        .collect()
    )
    ranges = sorted(row[-3:-1] for row in key_stats if row[-2] is not None)
    in_range = key.isNull() & F.lit(any(row[-1] for row in key_stats))
    for chunk in batched(ranges, math.ceil(len(ranges) / _MAX_RANGES) or 1):
        in_range |= key.between(
            chunk[0][0], max(upper_bound for _, upper_bound in chunk)
        )
    return table.read(version=base_version).where(in_range)
