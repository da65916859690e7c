"""Exact top-k inner-product search by exhaustive term-at-a-time accumulation.

Candidates are partitioned into shards and queries into blocks, both of bounded size, and every block is paired with
every shard. For each pair, an inverted index of the shard maps each dimension to its posting list. Each query
accumulates the postings of its non-zero dimensions into a dense score array and selects the top k by partial sort.
The per-shard results are then merged.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.parcels import choose_bucket_count, group_by_bucket
from playmart.operators.ranking import top_per_group


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any component is null or not finite."""
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_size: int = 1 << 21
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs have the columns `vec_id` and `vector`, an array of integers. A task holds about `block_size`
    components of each. Ties are broken by the smaller id, and candidates with the query's own id are excluded. Rows
    with a null id, vector or component are dropped. Shorter vectors are zero-padded, so an empty vector scores 0.
    Queries are deduplicated, but duplicate candidates are ranked separately. Other columns are ignored, and the
    result is empty if either input is. Scores are exact within 64 bits and wrap on overflow.
    """
    queries = _filter_valid_vectors(queries).distinct()
    candidates = _filter_valid_vectors(candidates)
    num_blocks = max(1, -(-_count_components(queries, k) // block_size))
    num_shards = choose_bucket_count(
        queries.sparkSession, _count_components(candidates, 1), block_size
    )

    def replicate_to_buckets(
        df: DataFrame,
        num_partitions: int,
        stride: int,
        num_replicas: int,
        replica_stride: int,
    ) -> DataFrame:
        first_bucket = (
            F.pmod(F.hash("vec_id", "vector"), F.lit(num_partitions)) * stride
        )
        buckets = F.sequence(
            first_bucket,
            first_bucket + (num_replicas - 1) * replica_stride,
            F.lit(replica_stride),
        )
        return df.select(F.explode(buckets), "vec_id", "vector", F.hash("vector"))

    blocks_df = replicate_to_buckets(
        queries, num_blocks, num_shards, num_shards, 1
    ).toDF("bucket", "query_id", "vector", "version")
    shards_df = replicate_to_buckets(
        candidates, num_shards, 1, num_blocks, num_shards
    ).toDF("bucket", "vec_id", "vector", "version")
    cogrouped = group_by_bucket(blocks_df, num_blocks * num_shards).cogroup(
        group_by_bucket(shards_df, num_blocks * num_shards)
    )
    shard_top_k_df = cogrouped.applyInArrow(
        lambda block, shard: _search_block(block, shard, k),
        "query_id bigint, version int, vec_id bigint, score bigint",
    )
    top_k_df = top_per_group(
        shard_top_k_df, ["query_id", "version"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return typed_df.where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _count_components(df: DataFrame, extra_per_row: int) -> int:
    return df.agg(F.sum(F.size("vector") + extra_per_row)).first()[0] or 0


def _extract_nonzero(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, dimension and weight of every non-zero component, in row-major order."""
    vectors = table["vector"].combine_chunks()
    rows = pc.list_parent_indices(vectors).to_numpy()
    weights = vectors.flatten().to_numpy()
    indices = np.flatnonzero(weights)
    return (
        rows[indices],
        indices - np.searchsorted(rows, np.arange(len(vectors)))[rows[indices]],
        weights[indices],
    )


def _search_block(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    rows, terms, weights = _extract_nonzero(shard)
    order = np.argsort(terms, kind="stable")
    rows, terms, weights = rows[order], terms[order], weights[order]

    query_rows, query_terms, query_weights = _extract_nonzero(block)
    postings = np.column_stack(
        [
            *(np.searchsorted(terms, query_terms, side) for side in ("left", "right")),
            query_weights,
        ]
    )
    query_offsets = np.searchsorted(query_rows, np.arange(len(block) + 1))
    results = [np.empty((3, 0), np.int64)]
    for query_index, query_id in enumerate(block["query_id"].to_numpy()):
        scores = np.zeros(len(ids), np.int64)
        for start, end, query_weight in postings[
            query_offsets[query_index] : query_offsets[query_index + 1]
        ].tolist():
            np.add.at(scores, rows[start:end], query_weight * weights[start:end])
        eligible_rows = np.flatnonzero(ids != query_id)
        top_rows = eligible_rows[_top_k_indices(scores[eligible_rows], k)]
        results.append(
            np.stack(
                [np.full(len(top_rows), query_index), ids[top_rows], scores[top_rows]]
            )
        )
    query_indices, top_ids, top_scores = np.hstack(results)
    query_columns = {
        name: block[name].take(query_indices) for name in ("query_id", "version")
    }
    return pa.table(query_columns | {"vec_id": top_ids, "score": top_scores})


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the k highest scores in linear time. Ties are broken by the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    cutoff = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > cutoff), np.flatnonzero(scores == cutoff)]
    )[:k]
