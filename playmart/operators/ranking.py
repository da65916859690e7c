"""Deduplication, top-N and row numbering that avoid processing a whole table or group in one task."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.storage.scratch import materialize

SortOrder = Sequence[Column | str]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the row with the greatest `order` values per key, with nulls lowest. Aggregates before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_row")
    )
    return latest_df.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    n: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the top `n` rows per key, ranked from 1. Spark applies the group limit before the shuffle."""
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.where(F.col(rank_col) <= n)


def range_partition_and_sort(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort into balanced range partitions, adding the partition ID `_slice` and an increasing row ID `_place`.

    `order` should have no ties. Partition boundaries are sampled and may change between
    evaluations, so the result is materialized.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    position_exprs = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_exprs))


def number_rows(
    df: DataFrame, order: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers, using one range shuffle and one collected count per partition."""
    partitioned_df = range_partition_and_sort(df, order)
    offsets, next_number = {}, start
    for partition_id, first_row_id, row_count in sorted(
        partitioned_df.groupBy("_slice").agg(F.min("_place"), F.count("*")).collect()
    ):
        offsets[partition_id] = next_number - first_row_id
        next_number += row_count
    offsets_json = json.dumps(
        [
            offsets.get(partition_id)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    offset = F.get(F.from_json(F.lit(offsets_json), "array<bigint>"), "_slice")
    return partitioned_df.withColumn(output_col, F.col("_place") + offset).drop(
        "_slice", "_place"
    )
