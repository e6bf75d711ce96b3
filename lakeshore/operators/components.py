"""Connected components by randomised contraction.

Each iteration merges every node into the neighbour with the lowest hash, which shrinks the graph
by a constant factor regardless of its diameter (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020).
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.storage.scratch import checkpoint_with_stats, staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for a two-column edge list, ignoring self-loops and nulls.

    Each component is identified by one of its nodes. Every iteration reads materialized tables,
    whose accurate size statistics let Spark broadcast small tables and split skewed keys in large
    ones.
    """
    with ExitStack() as stack:
        leader_maps = []
        while not (
            edges := stack.enter_context(staged(_canonicalize_edges(edges)))
        ).isEmpty():
            leaders = stack.enter_context(
                staged(_elect_leaders(edges, seed=len(leader_maps)))
            )
            leader_maps.append(leaders)
            edges = edges.join(leaders.toDF("a", "leader_a"), "a")
            edges = edges.join(leaders.toDF("b", "leader_b"), "b").select(
                "leader_a", "leader_b"
            )

        components = edges.toDF("node", "component").where("false")
        for leaders in reversed(leader_maps):
            joined = leaders.join(
                components.toDF("leader", "component"), "leader", "left"
            )
            components = joined.selectExpr(
                "node", "coalesce(component, leader) AS component"
            )
        return checkpoint_with_stats(components)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.toDF("a", "b").where("a != b")
    return valid_edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    # On odd iterations a node cannot elect itself, so all leaves of a star graph merge at once.
    stack_args = "2, a, b, b, a" if seed % 2 else "4, a, b, b, a, a, a, b, b"
    neighbours = edges.selectExpr(f"stack({stack_args}) AS (node, other)")
    leader = F.expr(f"min(struct(xxhash64({seed}, other), other)).other AS leader")
    return neighbours.groupBy("node").agg(leader)
