"""Market basket analysis: product co-occurrence counts and lift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.frames import get_shuffle_partitions
from lakeshore.operators.keyed import lookup_join
from lakeshore.storage.scratch import checkpoint, checkpoint_with_stats


def count_product_pairs(
    items: DataFrame, min_baskets: int = 3, block_size: int = 64
) -> DataFrame:
    """Return the exact count and lift of each SKU pair found in at least ``min_baskets`` baskets.

    SKUs below this minimum support are pruned before pairing. The ``min_baskets - 1`` largest
    baskets cannot meet the threshold on their own, so they are excluded from pair generation.
    Instead, each SKU records which of them contain it, and the size of the intersection is added
    to the count of each pair found in the other baskets.
    """
    if min_baskets < 1:
        raise ValueError(f"min_baskets must be at least 1, got {min_baskets}")
    basket_items = items.selectExpr(
        "transaction_id AS basket", "item_sku AS sku"
    ).dropna()
    basket_items = checkpoint(basket_items.distinct())
    sizes = checkpoint(basket_items.groupBy("basket").agg(F.count("*").alias("size")))
    largest = [
        row.basket
        for row in sizes.orderBy(F.desc("size"), "basket").take(min_baskets - 1)
    ]
    in_largest = F.col("basket").isin(largest)

    sku_stats = basket_items.groupBy("sku").agg(
        F.count("*").alias("n"),
        F.collect_list(F.when(in_largest, F.col("basket"))).alias("largest"),
    )
    sku_stats = checkpoint_with_stats(sku_stats.where(F.col("n") >= min_baskets))
    candidates = lookup_join(
        basket_items.where(~in_largest), sku_stats, ["sku"], "left_semi"
    )

    pairs = _count_pairs(candidates, sizes, block_size)
    for side in "ab":
        side_stats = sku_stats.toDF(*(f"{name}_{side}" for name in sku_stats.columns))
        pairs = lookup_join(pairs, side_stats, [f"sku_{side}"], "inner")
    support_count = F.expr("count + array_size(array_intersect(largest_a, largest_b))")
    lift = F.col("n_baskets") * float(sizes.count()) / F.expr("double(n_a) * n_b")
    return (
        pairs.withColumn("n_baskets", support_count)
        .where(F.col("n_baskets") >= min_baskets)
        .select("sku_a", "sku_b", "n_baskets", lift.alias("lift"))
    )


def _count_pairs(
    basket_items: DataFrame, sizes: DataFrame, block_size: int
) -> DataFrame:
    """Count SKU co-occurrences, salting large baskets to spread the self-join across tasks."""
    large_baskets = checkpoint_with_stats(sizes.where(F.col("size") > block_size))
    basket_items = lookup_join(basket_items, large_baskets, ["basket"]).withColumn(
        "n_blocks", F.coalesce(F.ceil(F.col("size") / block_size), F.lit(1))
    )
    left = basket_items.selectExpr(
        "basket", "pmod(xxhash64(sku), n_blocks) AS block", "sku AS sku_a"
    )
    right = basket_items.selectExpr(
        "basket", "explode(sequence(0L, n_blocks - 1)) AS block", "sku AS sku_b"
    )
    return (
        left.repartition(
            get_shuffle_partitions(basket_items.sparkSession), "basket", "block"
        )
        .join(right.hint("merge"), ["basket", "block"])
        .where("sku_a < sku_b")
        .groupBy("sku_a", "sku_b")
        .count()
    )
