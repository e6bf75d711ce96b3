"""Load a type 2 slowly changing dimension (SCD2).

Each row is one version of a business key, valid over ``[start_date, end_date)``. When a staged
record differs from any active version of its key, all of them expire and one new version is added.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.keyed import max_row_per_key, lookup_join

_VALIDITY_COLUMNS = ("is_active", "start_date", "end_date")


@dataclass(frozen=True)
class TrackingConfig:
    """The business key, surrogate key and tracked columns of an SCD2 dimension.

    A change in a tracked column creates a new version, which also takes the staged values of
    untracked columns. By default, changes to or from null are ignored, as with SQL's ``!=``.
    """

    key: str = "customer_id"
    surrogate: str = "customer_sk"
    tracked: Sequence[str] = ("segment", "country")
    null_is_change: bool = False

    def differs(self, left: str, right: str) -> str:
        """Return a SQL predicate that is true if two structs differ in any tracked column."""
        operator = "IS DISTINCT FROM" if self.null_is_change else "!="
        conditions = (
            f"{left}.`{name}` {operator} {right}.`{name}`" for name in self.tracked
        )
        return f"({' OR '.join(conditions)})"


def build_new_versions(
    staged: DataFrame,
    dimension: DataFrame,
    load_time: Column,
    config: TrackingConfig = TrackingConfig(),
) -> DataFrame:
    """Build the new dimension versions to insert for the staged rows.

    ``load_time`` assigns each staged row to a load: a constant for one load, or an expression for
    several. Each load uses the latest row per key by ``event_ts``. Change detection depends on the
    previous load, so each key's loads are collected into an array and folded in order. The array
    has at most one entry per load, and any number of loads takes a single pass over the data.
    """
    key = config.key
    reserved_cols = {
        key,
        config.surrogate,
        *config.tracked,
        "event_ts",
        *_VALIDITY_COLUMNS,
    }
    untracked = [
        name
        for name in dimension.columns
        if name in staged.columns and name not in reserved_cols
    ]
    attributes = [*config.tracked, *untracked]
    rows = staged.where(F.col(key).isNotNull()).select(
        key, load_time.alias("start_date"), "event_ts", *attributes
    )
    loads = (
        max_row_per_key(rows, [key, "start_date"], ["event_ts", *attributes])
        .groupBy(key)
        .agg(
            F.sort_array(F.collect_list(F.struct("start_date", *attributes))).alias(
                "loads"
            )
        )
    )
    is_new_version = f"""
        CASE WHEN array_size(opened) > 0 THEN {config.differs("load", "element_at(opened, -1)")}
             WHEN n_active > 0 THEN {config.differs("load", "least")}
                                 OR {config.differs("load", "greatest")}
             ELSE true END
    """
    merge_lambda = (
        f"(opened, load) -> if({is_new_version}, concat(opened, array(load)), opened)"
    )
    versions_by_key = lookup_join(
        loads, _summarize_members(dimension, config), [key]
    ).selectExpr(
        f"`{key}`",
        "coalesce(n_versions, 0) AS n_versions",
        f"aggregate(loads, slice(loads, 1, 0), {merge_lambda}) AS opened",
    )
    versions = versions_by_key.selectExpr(
        f"`{key}`",
        "n_versions",
        """posexplode(zip_with(opened, slice(opened, 2, array_size(opened)),
                               (this, next) -> struct(this AS this, next.start_date AS end_date))
           ) AS (position, version)""",
    )
    surrogate_key = _generate_surrogate_key(
        key, "version.this.start_date", "n_versions + position"
    )
    return versions.select(
        surrogate_key.alias(config.surrogate),
        key,
        "version.this.*",
        "version.end_date",
        F.expr("version.end_date IS NULL AS is_active"),
    )


def apply_versions(
    dimension: DataFrame,
    new_versions: DataFrame,
    config: TrackingConfig = TrackingConfig(),
) -> DataFrame:
    """Append the output of :func:`build_new_versions` and expire the superseded versions."""
    end_dates = new_versions.groupBy(config.key).agg(
        F.min("start_date").alias("_closed_at")
    )
    updated = lookup_join(dimension, end_dates, [config.key]).withColumns(
        {
            "is_active": F.expr("is_active AND _closed_at IS NULL"),
            "end_date": F.expr(
                "if(is_active, coalesce(_closed_at, end_date), end_date)"
            ),
        }
    )
    return updated.drop("_closed_at").unionByName(
        new_versions, allowMissingColumns=True
    )


def compare_with_active(
    staged: DataFrame, dimension: DataFrame, config: TrackingConfig = TrackingConfig()
) -> DataFrame:
    """Return each staged row once per active version it differs from.

    A row whose key has no active version is returned once, with ``is_new`` set. Identical active
    versions are grouped and counted first, so unchanged rows do not fan out in the join.
    """
    tracked_values = F.struct(*config.tracked)
    active = (
        dimension.where(F.col("is_active") & F.col(config.key).isNotNull())
        .groupBy(config.key, *config.tracked)
        .count()
        .select(
            config.key, tracked_values.alias("_active"), F.col("count").alias("_copies")
        )
    )
    return (
        lookup_join(staged.withColumn("_staged", tracked_values), active, [config.key])
        .where(f"_copies IS NULL OR {config.differs('_staged', '_active')}")
        .withColumn("_copy", F.expr("explode(sequence(1L, coalesce(_copies, 1)))"))
        .select(*staged.columns, F.expr("_copies IS NULL AS is_new"))
    )


def build_change_set(
    staged: DataFrame, dimension: DataFrame, config: TrackingConfig = TrackingConfig()
) -> DataFrame:
    """Build the source for one MERGE: non-null ``merge_key`` expires a version, null inserts one."""
    merge_keys = (
        f"explode(if(is_new, array(NULL), array(`{config.key}`, NULL))) AS merge_key"
    )
    changes = compare_with_active(staged, dimension, config)
    return changes.select(F.expr(merge_keys), *staged.columns)


def _summarize_members(dimension: DataFrame, config: TrackingConfig) -> DataFrame:
    """Compute version counts and the min and max active value of each tracked column, per key.

    A value differs from some active version exactly when it differs from the min or the max.
    """

    def aggregate_active(agg_name: str) -> Column:
        # min and max skip nulls; wrapping the value in a struct includes them in the comparison.
        template = "{0}(if(is_active, `{1}`, NULL))"
        if config.null_is_change:
            template = "{0}(if(is_active, struct(`{1}`), NULL)).`{1}`"
        return F.struct(
            *(
                F.expr(template.format(agg_name, name)).alias(name)
                for name in config.tracked
            )
        )

    return dimension.groupBy(config.key).agg(
        F.count("*").alias("n_versions"),
        F.count_if("is_active").alias("n_active"),
        aggregate_active("min").alias("least"),
        aggregate_active("max").alias("greatest"),
    )


def _generate_surrogate_key(key: str, start_col: str, version_number: str) -> Column:
    """Generate a deterministic, UUID-formatted key that is stable across task retries and reruns."""
    digest = F.expr(
        f"sha2(concat_ws(':', `{key}`, unix_micros({start_col}), {version_number}), 256)"
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
