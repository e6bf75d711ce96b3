"""File-based tables with atomic commits.

Each write goes to a new directory and is committed by a small, numbered manifest that lists the
table's current directories. Readers use the latest manifest, so an interrupted write has no
visible effect::

    sales/write=3f9c.../sale_date=2025-11-01/part-....parquet
    sales/_versions/0000000002.json
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore.functions.times import utc_date
from lakeshore.operators.frames import conform_to_schema, empty
from lakeshore.storage.location import UniquePath, Location

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. This write was not committed; retry the job."""


@dataclass(frozen=True)
class Partitioning:
    """A partition spec based on an existing or derived column."""

    column: str
    derive: Callable[[], Column] | None = None
    parse: Callable[[str], object] = date.fromisoformat

    def value(self) -> Column:
        return self.derive() if self.derive else F.col(self.column)

    def of_folder(self, folder: str) -> object:
        raw_value = folder.rpartition("=")[2]
        return None if raw_value == _NULL_PARTITION else self.parse(raw_value)


def partition_by_day(timestamp_col: str, column: str = "event_date") -> Partitioning:
    """Partition by the UTC date of a timestamp column. Nulls get their own partition."""
    return Partitioning(column, lambda: utc_date(timestamp_col))


def partition_by_month(timestamp_col: str) -> Partitioning:
    """Partition by the UTC month of a timestamp column."""
    return Partitioning("month", lambda: F.trunc(utc_date(timestamp_col), "month"))


def partition_by_hash(column: str, num_buckets: int) -> Partitioning:
    """Hash-partition by a column into a fixed number of buckets."""
    return Partitioning(
        "bucket", lambda: F.pmod(F.xxhash64(column), F.lit(num_buckets)), int
    )


@dataclass(frozen=True)
class Version:
    """A table snapshot. ``marks`` holds job progress metadata, committed together with the data."""

    number: int = 0
    folders: Sequence[str] = ()
    adopted: str | None = None
    marks: Mapping[str, object] = field(default_factory=dict)


@dataclass(frozen=True)
class Table:
    """A schema-enforced table. Writes fail on nulls in required columns and never delete files.

    For optimistic concurrency control, read-modify-write jobs pass the version they read as
    ``base``. A concurrent commit then fails the write instead of causing a lost update.
    """

    location: Location
    schema: StructType
    partitioning: Partitioning | None = None
    cluster_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the latest by default. Version 0 precedes table creation."""
        if number is None:
            number = self._latest_number()
        if number == 0:
            return Version()
        return Version(
            **json.loads((self._versions / _version_filename(number)).read_text())
        )

    def create(self) -> Version:
        """Create an empty table if it does not exist, and return the current version."""
        current = self.version()
        return current if current.number else self._publish(Version(1))

    def adopt(self, path: str) -> None:
        """Create the table from an existing unpartitioned dataset without copying it.

        The source dataset is never modified. The first write migrates to the table's own layout.
        """
        self._publish(Version(1, adopted=str(path)))

    def read(
        self, partitions: Iterable | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read all or selected partitions, without listing the files of pruned partitions."""
        version = version or self.version()
        spark = self.location.spark
        reader = (
            spark.read.format(self.file_format)
            .schema(self.schema)
            .options(**self.options)
        )
        if version.adopted:
            df = reader.load(version.adopted)
            return df if partitions is None else df.where(self._within(partitions))
        folders = (
            version.folders
            if partitions is None
            else self._folders(version, partitions)
        )
        if not folders:
            return empty(spark, self.schema)
        paths = [(self.location / folder).uri for folder in folders]
        return (
            reader.option("basePath", self.location.uri)
            .load(paths)
            .select(self.schema.names)
        )

    def partitions(self) -> set:
        """Return the values of all non-empty partitions."""
        current = self.version()
        if current.adopted:
            return self.partitions_of(self.read(version=current))
        return set(map(self.partitioning.of_folder, current.folders))

    def partitions_of(self, rows: DataFrame) -> set:
        """Return the partition values of ``rows``, collecting only one value per partition."""
        return {
            row[0]
            for row in rows.select(self.partitioning.value()).distinct().collect()
        }

    def changed_between(self, earlier: Version, later: Version) -> set:
        """Return the partitions added, rewritten or dropped between two versions."""
        changed = set(
            map(self.partitioning.of_folder, set(earlier.folders) ^ set(later.folders))
        )
        for version in (earlier, later):
            if version.adopted and earlier != later:
                changed |= self.partitions_of(self.read(version=version))
        return changed

    def replace(
        self, rows: DataFrame, base: Version | None = None, **marks: object
    ) -> None:
        """Create or overwrite the table with ``rows``."""
        base = base or self.version()
        self._advance(base, self._write(rows), marks)

    def replace_partitions(
        self,
        rows: DataFrame,
        cleared: Iterable = (),
        base: Version | None = None,
        **marks: object,
    ) -> None:
        """Overwrite the partitions present in ``rows`` and drop any others in ``cleared``."""
        base = base or self.version()
        new_folders = self._write(rows)
        replaced = {*cleared, *map(self.partitioning.of_folder, new_folders)}
        self._advance(
            base, [*self._folders_without(base, replaced), *new_folders], marks
        )

    def add(
        self, rows: DataFrame, cleared: Iterable = (), base: Version | None = None
    ) -> None:
        """Drop the partitions in ``cleared`` and append ``rows`` in a single commit."""
        base = base or self.version()
        self._advance(
            base, [*self._folders_without(base, cleared), *self._write(rows)], {}
        )

    def paths(self) -> list[str]:
        """Return the current data directories, for tools that read the files directly."""
        current = self.version()
        if current.adopted:
            return [current.adopted]
        return [(self.location / folder).uri for folder in current.folders]

    def superseded_paths(self, keep_versions: int = 2) -> list[str]:
        """Return directories referenced only by older versions, for a retention policy to expire."""
        versions = [
            self.version(number) for number in range(self.version().number, 0, -1)
        ]
        retained = {
            folder
            for version in versions[: max(keep_versions, 1)]
            for folder in version.folders
        }
        all_folders = {folder for version in versions for folder in version.folders}
        return [
            (self.location / folder).uri for folder in sorted(all_folders - retained)
        ]

    @property
    def _versions(self) -> Location:
        return self.location / "_versions"

    def _latest_number(self) -> int:
        """Find the latest version number by binary search.

        Version numbers are contiguous, so there is no need to list the manifests, which accumulate
        under a long-running stream.
        """

        def is_missing(number: int) -> bool:
            return not (self._versions / _version_filename(number)).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _folders(self, version: Version, partitions: Iterable) -> list[str]:
        selected = set(partitions)
        return [
            name
            for name in version.folders
            if self.partitioning.of_folder(name) in selected
        ]

    def _folders_without(self, version: Version, partitions: Iterable) -> Iterable[str]:
        """Return the directories of all partitions except the given ones.

        For a dataset registered with :meth:`adopt`, the remaining rows are first rewritten in the
        table's own layout.
        """
        if version.adopted:
            return self._write(
                self.read(version=version).where(~self._within(partitions))
            )
        return set(version.folders).difference(self._folders(version, partitions))

    def _within(self, partitions: Iterable) -> Column:
        selected = set(partitions)
        partition_value = self.partitioning.value().cast("string")
        is_selected = partition_value.isin([str(value) for value in selected - {None}])
        return F.when(partition_value.isNull(), None in selected).otherwise(is_selected)

    def _write(self, rows: DataFrame) -> list[str]:
        """Write ``rows`` to new, uncommitted directories and return their relative paths."""
        target = UniquePath(self.location, "write=")
        rows = conform_to_schema(rows, self.schema)
        partition_cols = [self.partitioning.column] if self.partitioning else []
        if self.partitioning:
            # Rebalance to write one file per small partition and split skewed partitions.
            rows = rows.withColumn(self.partitioning.column, self.partitioning.value())
            rows = rows.hint("rebalance", self.partitioning.column)
        if self.cluster_by:
            rows = rows.sortWithinPartitions(*partition_cols, *self.cluster_by)
        writer = rows.write.format(self.file_format).options(**self.options)
        writer.partitionBy(*partition_cols).save(target.uri)
        if self.partitioning:
            return [f"{target.name}/{folder}" for folder in target.names()]
        return [target.name]

    def _advance(
        self, base: Version, folders: Iterable[str], marks: Mapping[str, object]
    ) -> None:
        self._publish(
            Version(base.number + 1, sorted(folders), marks={**base.marks, **marks})
        )

    def _publish(self, version: Version) -> Version:
        if not self._versions.publish(
            _version_filename(version.number), json.dumps(asdict(version))
        ):
            raise ConcurrentWriteError(
                f"{self.location} already has a version {version.number}"
            )
        return version


def _version_filename(number: int) -> str:
    return f"{number:010d}.json"
