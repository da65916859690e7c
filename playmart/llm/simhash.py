"""Near-duplicate detection using SimHash fingerprints and vantage-point trees.

Fingerprints are deduplicated first, so any number of exact duplicates becomes a single point. A top-level tree
partitions the distinct fingerprints into shards. Each fingerprint is also replicated as a query to the shards that
its search radius overlaps, and each shard answers its queries from a local tree. The resulting pairs are exact:
the tree's shape only affects load balancing.
"""

from collections.abc import Iterator
from itertools import chain, groupby, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import find_runs
from playmart.llm.corpus import (
    ROW_KEY,
    with_row_key,
    nulls_last_id,
    text_hash,
    text_or_empty,
)
from playmart.llm.memory import use_small_batches
from playmart.llm.parcels import choose_bucket_count
from playmart.llm.vantage_tree import HammingIndex, VantageTree
from playmart.operators.components import with_components
from playmart.operators.skew import join_summary
from playmart.storage.scratch import materialize

_SEED = 42
# Upper bounds on the sample used to fit the partitioning tree.
_SAMPLE_PER_SHARD = 128
_MAX_SAMPLE_SIZE = 1 << 21
_MAX_SAMPLE_RATE = 0.1


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)),
        "<u8",
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0]


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a bigint, setting each bit that is set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a shingle is treated as one
    shingle. Null texts and texts without words have the fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text.as_py() or b"", shingle_words)
                for text in texts
            ],
            pa.int64(),
        )

    return fingerprints(text.cast("binary"))


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int = 2, shard_size: int = 1 << 18
) -> DataFrame:
    """Return each pair `(a, b)` of `fingerprint` values with a Hamming distance of 1 to `max_distance` exactly once.

    The values must be distinct and non-null, which bounds the number of neighbours per value (2,080 at distance 2).
    """
    spark = fingerprints.sparkSession
    points_df = fingerprints.select("fingerprint")
    num_points = points_df.count()
    num_shards = choose_bucket_count(spark, num_points, shard_size)
    sample_rate = min(
        _MAX_SAMPLE_RATE,
        min(num_shards * _SAMPLE_PER_SHARD, _MAX_SAMPLE_SIZE) / max(num_points, 1),
    )
    partition_tree = VantageTree.fit(
        _fingerprints_as_uint64(points_df.sample(sample_rate, _SEED).toArrow()),
        num_shards,
    )
    broadcast_tree = spark.sparkContext.broadcast(tuple(partition_tree))

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = VantageTree(*broadcast_tree.value)
        for values in map(_fingerprints_as_uint64, batches):
            indices, target_shards = tree.reach(values, max_distance)
            primary_shards = tree.homes(values)[indices]
            assignments = {
                "shard": target_shards.astype(np.int32),
                "guest": target_shards != primary_shards,
            }
            # A cross-shard pair only needs to be found from one side, so replicate only to higher-numbered shards.
            yield pa.record_batch(
                assignments | {"fingerprint": values[indices].view(np.int64)}
            ).filter(target_shards >= primary_shards)

    assigned_df = points_df.mapInArrow(
        assign_shards, "shard int, guest boolean, fingerprint bigint"
    )
    partitioned_df = assigned_df.repartitionById(
        partition_tree.leaves, "shard"
    ).sortWithinPartitions("guest")
    return partitioned_df.mapInArrow(
        lambda batches: _search_shard(batches, max_distance), "a bigint, b bigint"
    )


def _fingerprints_as_uint64(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _search_shard(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Index and self-join a shard's own fingerprints, then stream the replicas (`guest` rows) against the index.

    The shard's own fingerprints must come first in `batches`.
    """
    slices = (
        batch.slice(start, size)
        for batch in batches
        for start, size in zip(
            *find_runs(batch["guest"].to_numpy(zero_copy_only=False))
        )
    )
    index = HammingIndex(np.empty(0, np.uint64))
    for is_replica, group in groupby(
        slices, lambda batch_slice: batch_slice["guest"][0].as_py()
    ):
        queries = map(_fingerprints_as_uint64, group)
        if not is_replica:
            queries = [np.concatenate(list(queries))]
            index = HammingIndex(queries[0])
        for query_values, matches in chain.from_iterable(
            index.search(values, max_distance) for values in queries
        ):
            pair_selector = slice(None) if is_replica else query_values < matches
            yield pa.record_batch(
                {
                    "a": query_values[pair_selector].view(np.int64),
                    "b": matches[pair_selector].view(np.int64),
                }
            )


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return one row per input row with `doc_id`, `text_hash`, `fingerprint`, `component_id` and `is_first`.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. `component_id` is the
    smallest id in the connected component, and `is_first` flags that document. All texts without words share a
    component. Null ids sort last, so `component_id` is null only if every id in the component is null.

    Ties on id are broken by `text_hash`, and duplicate rows get the same result. Null texts are treated as empty,
    long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    use_small_batches(documents.sparkSession)
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints_df = materialize(documents.select("doc_id", text_hash(), fingerprint))
    sort_key = F.struct(nulls_last_id(), "text_hash", "doc_id")
    points_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("rows")
        )
    )
    components_df = materialize(
        with_components(
            points_df, "fingerprint", find_hamming_pairs(points_df, max_distance)
        )
    )
    canonical_df = materialize(
        components_df.groupBy("component").agg(
            F.min("first").alias("first"), F.count("*").alias("points")
        )
    )
    resolved_df = materialize(
        join_summary(components_df.drop("first"), canonical_df, ["component"], "points")
    )
    return join_summary(fingerprints_df, resolved_df, ["fingerprint"], "rows").select(
        "doc_id",
        "text_hash",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (F.col("first") == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one copy of the first document in each `group_near_duplicates` group, preserving all columns."""
    canonical_df = group_near_duplicates(documents, shingle_words, max_distance).where(
        "is_first"
    )
    retained_df = with_row_key(documents).join(
        canonical_df.select(nulls_last_id(), "text_hash"), ROW_KEY, "left_semi"
    )
    return retained_df.dropDuplicates(ROW_KEY).select("row.*")
