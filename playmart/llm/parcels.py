"""Batch small records to reduce shuffle overhead.

Spark's per-row overhead exceeds the payload when records are only a few bytes. Each task therefore packs its records
into one row per destination (a parcel), containing the destination key and one array per record column.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from playmart.llm.arrays import sizes_to_offsets, find_runs
from playmart.llm.memory import release_memory
from playmart.session import get_shuffle_partitions


def pack_by_destination(
    keys: Mapping[str, np.ndarray], records: Mapping[str, np.ndarray | pa.Array]
) -> pa.RecordBatch:
    """Pack records into one row per destination key, preserving record order within each row."""
    release_memory()
    order = np.lexsort(tuple(keys.values()))
    starts, sizes = find_runs(*(column[order] for column in keys.values()))
    offsets = sizes_to_offsets(sizes).astype(np.int32)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, column.take(order))
        for name, column in records.items()
    }
    return pa.record_batch(
        {name: column[order[starts]] for name, column in keys.items()} | list_columns
    )


def unpack_column(packed: pa.Table, name: str) -> pa.Array:
    """Flatten a list column of packed rows into an array with one value per record."""
    return packed[name].combine_chunks().flatten()


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket using only its high 32 bits."""
    return ((hashes >> np.uint64(32)) % np.uint64(n_buckets)).astype(np.int32)


def choose_bucket_count(
    spark: SparkSession, total_size: int, max_bucket_size: int
) -> int:
    """Return a bucket count high enough to limit bucket size and use the available parallelism."""
    return max(
        -(-total_size // max_bucket_size),
        min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)),
    )


def group_by_bucket(
    df: DataFrame, n_buckets: int, bucket_col: str = "bucket"
) -> GroupedData:
    """Group by bucket ID with one partition per bucket. Hash partitioning would put several buckets in some tasks."""
    return df.repartitionById(n_buckets, bucket_col).groupBy(bucket_col)
