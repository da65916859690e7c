"""Hot key detection and skew-aware joins."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.frames import any_null, global_aggregate
from playmart.session import get_shuffle_partitions


def max_shard_count(spark: SparkSession) -> int:
    """Return the maximum number of shards (salt buckets) per key.

    A shard holds at most a quarter of an average shuffle partition. A key that needs multiple shards is hot.
    """
    return 4 * get_shuffle_partitions(spark)


def find_hot_keys(
    key_counts_df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Return the keys too large for one task, with the number of shards each needs in `_shards`.

    `key_counts_df` has one row per key. Each hot key holds more than 1/(4P) of the total, for P shuffle
    partitions, so there are fewer than 4P at any scale. They are collected and broadcast. If there are
    none, Catalyst sees an empty relation and prunes the plan branches that handle them.
    """
    spark = key_counts_df.sparkSession
    shard_count = F.ceil(
        F.try_divide(count_col, global_aggregate(key_counts_df, F.sum(count_col)))
        * max_shard_count(spark)
    )
    hot_keys_df = key_counts_df.select(*keys, shard_count.alias("_shards")).where(
        "_shards > 1"
    )
    return F.broadcast(spark.createDataFrame(hot_keys_df.toArrow(), hot_keys_df.schema))


def _parse_byte_size(size: str) -> float:
    """Parse a size from a Spark config or query plan, such as `-1`, `256k` or `1.5 MiB`, into bytes."""
    number, unit = re.match(
        r"\s*(-?[\d.]+(?:E\+\d+)?)\s*([KMGTPE]?)", size.upper()
    ).groups()
    return float(number) * 1024 ** " KMGTPE".index(unit)


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df`, derived from file sizes, is within the broadcast threshold."""
    spark = df.sparkSession
    (plan,) = spark.sql("EXPLAIN COST TABLE {df}", df=df).collect()[0]
    estimate = plan.partition("sizeInBytes=")[2]
    return bool(estimate) and _parse_byte_size(estimate[:40]) <= _parse_byte_size(
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_sample: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup with one row per key; `how` is inner or any left join.

    A small lookup is left for Spark to broadcast. Otherwise the join is salted: a hot key's rows are
    hash-distributed across shards, and its lookup row is replicated to each shard. Hot keys are
    counted in `df`, or in `key_sample` if given as a cheaper source to scan; they never affect the result.
    """
    if will_be_broadcast(lookup_df):
        return df.join(lookup_df, list(keys), how)
    key_counts_df = (df if key_sample is None else key_sample).groupBy(*keys).count()
    return _salted_join(
        df, lookup_df, list(keys), how, find_hot_keys(key_counts_df, keys, "count")
    )


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to its own materialized summary like `join_lookup`, reusing the row counts in `count_col`."""
    return plan_summary_join(df, summary_df, keys, count_col, how)(summary_df)


def plan_summary_join(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> Callable[[DataFrame], DataFrame]:
    """Choose the `join_summary` strategy once and return a join function to reuse across iterations.

    Each lookup must have the same keys as `summary_df` and be no wider than it.
    """
    if will_be_broadcast(summary_df):
        return lambda lookup_df: df.join(F.broadcast(lookup_df), list(keys), how)
    hot_keys_df = find_hot_keys(summary_df, keys, count_col)
    return lambda lookup_df: _salted_join(df, lookup_df, list(keys), how, hot_keys_df)


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    hot_keys_df: DataFrame,
) -> DataFrame:
    shard_count = F.coalesce("_shards", F.lit(1))
    # Null join keys never match, so those rows can be spread across all shards.
    row_shard_count = F.when(
        any_null(keys), max_shard_count(df.sparkSession)
    ).otherwise(shard_count)
    salted_df = df.join(hot_keys_df, keys, "left").withColumn(
        "_shard", F.pmod(F.xxhash64(*df.columns), row_shard_count)
    )
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
        "_shard", F.explode(F.sequence(F.lit(0), shard_count - 1))
    )
    return (
        salted_df.drop("_shards")
        .join(replicated_df.drop("_shards"), [*keys, "_shard"], how)
        .drop("_shard")
    )
