"""Frequent itemset mining that also sums additional measures, which MLlib's FP-growth does not support."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.frames import union_all
from playmart.operators.skew import join_summary
from playmart.storage.scratch import IterationCheckpoint, materialize


def mine_frequent_itemsets(
    baskets: DataFrame, items_col: str, support_col: str, min_support: int
) -> DataFrame:
    """Return every `itemset` whose total `support_col` is at least `min_support`, with the sums of all other columns.

    `items_col` must hold sorted arrays without duplicates. Each iteration extends only the frequent itemsets, by
    one later item, so a long basket is never expanded into all its subsets. Rows with the same itemset and
    remaining items are merged after every iteration.
    """
    measures = [name for name in baskets.columns if name != items_col]
    sums = [F.sum(name).alias(name) for name in measures]
    frontier = baskets.select(
        F.slice(items_col, 1, 0).alias("itemset"),
        F.col(items_col).alias("_rest"),
        *measures
    )
    levels = []
    frontier_checkpoint = IterationCheckpoint()
    while True:
        frontier = frontier_checkpoint.store(
            frontier.where("size(_rest) > 0").groupBy("itemset", "_rest").agg(*sums)
        )
        candidates = frontier.select(
            "*", F.posexplode("_rest").alias("_place", "_item")
        )
        candidates = candidates.withColumn(
            "itemset", F.array_append("itemset", F.col("_item"))
        )
        totals = candidates.groupBy("itemset").agg(F.count("*").alias("_rows"), *sums)
        frequent = materialize(totals.where(F.col(support_col) >= min_support))
        levels.append(frequent.drop("_rows"))
        if frequent.isEmpty():
            frontier_checkpoint.clear()
            return union_all(levels)
        frequent_candidates = join_summary(
            candidates, frequent.select("itemset", "_rows"), ["itemset"], "_rows"
        )
        frontier = frequent_candidates.withColumn(
            "_rest", F.expr("slice(_rest, _place + 2, size(_rest))")
        )
