"""Convert reply trees into training conversations, one per selected root-to-leaf path.

Paths are aggregated by pointer jumping: each self-join doubles the number of ancestors covered, so
a tree of depth ``d`` takes ``log2(d)`` joins. Applying the jump tables in reverse expands the
selected paths into messages. These joins carry only ids and scores. Texts are joined once, at the
end, and very long conversations are split into parts that are formatted in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.chat_template import format_turns
from lakeshore.llm.workspace import MaterializeFn, workspace
from lakeshore.operators.keyed import top_k_per_key
from lakeshore.operators.ordered import in_order
from lakeshore.storage.scratch import checkpoint_with_stats

_BRANCH_COLUMNS = ("tree_id", "leaf_id", "branch_rank", "branch_score", "n_parts")

# Low bits that monotonically_increasing_id() uses for the row index. The rest hold the partition id.
_POSITION_BITS = 33

# The largest per-key rank limit that Spark pushes down below the window's shuffle.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def format_reply_trees(
    messages: DataFrame,
    branches: int | None = 1,
    loss_roles: Sequence[str] = ("assistant",),
    part_turns: int = 1024,
) -> DataFrame:
    """Format the top ``branches`` branches of each tree, or all branches if None.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``; other columns are
    ignored. The result has ``tree_id, leaf_id, branch_rank, branch_score``, plus ``formatted`` and
    ``loss_spans`` from :func:`format_turns`. Branches are ranked by mean message score, with ties
    broken by longer branch and then by smaller leaf id. Ranking does not require a single task to
    hold all the leaves of a tree.

    Each row holds at most ``part_turns`` turns. Longer conversations are split into ``n_parts``
    rows, ordered by the zero-based ``part`` column. Spans are relative to their own row's text.

    Null or NaN scores are treated as 0, and null roles or texts as empty. A message with a null or
    missing parent is a root. Messages with a null tree id or message id are dropped, as are those
    in or below a cycle. Rows are deduplicated by id, keeping the highest score. Texts are never
    truncated. Empty input returns an empty result.
    """
    if part_turns < 1:
        raise ValueError("a part needs at least one turn")
    valid_messages = messages.where("tree_id IS NOT NULL AND message_id IS NOT NULL")
    scored = valid_messages.withColumn(
        "score", F.expr("coalesce(nanvl(double(score), 0D), 0D)")
    )

    def deduplicate_messages(*columns: str) -> DataFrame:
        best_row = F.max(F.struct("score", "parent_id", *columns)).alias("chosen")
        by_id = scored.groupBy("tree_id", F.col("message_id").alias("node"))
        return by_id.agg(best_row).select("tree_id", "node", "chosen.*")

    with workspace(messages.sparkSession) as materialize:
        edges = materialize(deduplicate_messages())
        path_stats, jump_tables = _build_jump_tables(edges, materialize)
        n_parts = F.expr(f"(length + {part_turns - 1}) DIV {part_turns}")
        top_leaves = materialize(
            _rank_leaves(edges, path_stats, branches).withColumn("n_parts", n_parts)
        )
        paths = checkpoint_with_stats(_expand_paths(top_leaves, jump_tables))
    turns = paths.join(deduplicate_messages("role", "text"), ["tree_id", "node"])
    turns = turns.withColumn("part", F.expr(f"position DIV {part_turns}"))
    # Spark does not reuse a partitioning that has a floating-point key, such as the score.
    repartitioned = turns.repartition("tree_id", "leaf_id", "part")
    return format_turns(repartitioned, (*_BRANCH_COLUMNS, "part"), loss_roles)


def to_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert linear chats (``conv_id, turn, role, text``) into chains of parent-linked messages.

    All rows are kept, including duplicates. Rows are ordered by turn, role and text, nulls last.
    Ids are assigned per range partition, and a long chat can span many partitions. The first
    message of a chat is always a root, because its parent is either null or in another chat.
    """
    sort_keys = [*map(F.asc_nulls_last, ("conv_id", "turn", "role", "text"))]
    sorted_turns = turns.repartitionByRange(*sort_keys[:3]).sortWithinPartitions(
        *sort_keys
    )
    row_id = F.monotonically_increasing_id().alias("number")
    # Range boundaries are sampled, so checkpoint to keep the ids consistent across reads.
    numbered = checkpoint_with_stats(
        sorted_turns.select("conv_id", "role", "text", row_id)
    )

    by_partition = numbered.groupBy(F.shiftright("number", _POSITION_BITS))
    id_ranges = sorted(
        by_partition.agg(
            F.min("number").alias("low"), F.max("number").alias("high")
        ).collect()
    )
    boundaries = [
        (current.low, previous.high) for previous, current in pairwise(id_ranges)
    ]
    boundaries_df = turns.sparkSession.createDataFrame(
        boundaries, "number bigint, previous bigint"
    )
    return numbered.join(F.broadcast(boundaries_df), "number", "left").selectExpr(
        "conv_id AS tree_id",
        "number AS message_id",
        "coalesce(previous, nullif(number, 0) - 1) AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def _build_jump_tables(
    edges: DataFrame, materialize: MaterializeFn
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the ``length`` and ``total`` score of each root-to-node path, and the jump tables.

    Jump table ``i`` maps each node to its ancestor ``2 ** i`` levels up (``above``), if it has one.
    """
    parents = edges.selectExpr("tree_id", "node AS parent_id", "node AS above")
    level = edges.join(parents, ["tree_id", "parent_id"], "left")
    level = level.selectExpr(
        "tree_id", "node", "above", "1L AS length", "score AS total"
    )
    resolved = level.where("false")
    jump_tables = []
    pending_count = None
    while True:
        level = materialize(level)
        pending = level.where("above IS NOT NULL")
        resolved = resolved.union(level.where("above IS NULL"))
        previous_count = pending_count
        pending_count = pending.count()
        # If an iteration resolves no nodes, the remaining ones are all in or below a cycle.
        if pending_count in (0, previous_count):
            return resolved, jump_tables
        jump_tables.append(pending.select("tree_id", "node", "above"))
        ancestors = resolved.union(pending).toDF(
            "tree_id", "above", "beyond", "further", "gain"
        )
        level = pending.join(ancestors, ["tree_id", "above"]).selectExpr(
            "tree_id",
            "node",
            "beyond AS above",
            "length + further AS length",
            "total + gain AS total",
        )


def _rank_leaves(
    edges: DataFrame, path_stats: DataFrame, branches: int | None
) -> DataFrame:
    parents = edges.selectExpr(
        "tree_id", "parent_id AS node", "true AS has_reply"
    ).distinct()
    # Avoid an anti join, which Spark would repeat for every level in the ``path_stats`` union.
    leaves = path_stats.join(parents, ["tree_id", "node"], "left").where(
        "has_reply IS NULL"
    )
    leaves = leaves.withColumn("branch_score", F.col("total") / F.col("length"))
    leaves = leaves.selectExpr("*", "-branch_score AS worse", "-length AS shorter")
    sort_keys = ["worse", "shorter", "node"]
    if branches is not None and branches <= int(
        edges.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)
    ):
        ranked = top_k_per_key(leaves, ["tree_id"], sort_keys, branches)
    else:
        ranked = in_order(leaves, ["tree_id"], sort_keys).numbered("rank").rows
        ranked = ranked if branches is None else ranked.where(F.col("rank") <= branches)
    return ranked.selectExpr(
        "* EXCEPT (worse, shorter, rank)",
        "node AS leaf_id",
        "bigint(rank) AS branch_rank",
    )


def _expand_paths(leaves: DataFrame, jump_tables: Sequence[DataFrame]) -> DataFrame:
    """Expand each leaf into exactly one row per ``node`` on its path, with its ``position``."""
    paths = leaves.selectExpr(*_BRANCH_COLUMNS, "node", "length - 1 AS position")
    for power, jump_table in reversed(list(enumerate(jump_tables))):
        stack_expr = f"stack(2, node, position, above, position - {2**power}) AS (node, position)"
        paths = paths.join(jump_table, ["tree_id", "node"], "left").selectExpr(
            *_BRANCH_COLUMNS, stack_expr
        )
        paths = paths.where("node IS NOT NULL")
    return paths
