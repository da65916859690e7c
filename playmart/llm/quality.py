"""Quality-based data selection using importance resampling (Xie et al., NeurIPS 2023).

Two bag-of-n-grams models over hashed unigrams and bigrams are fitted, one on the target text and one on the raw
corpus. A document's importance weight is the ratio of its probabilities under the two. Adding Gumbel noise to the log
weights and taking the top k samples k documents without replacement, in proportion to their weights.

The original method compares examples of equal length. On whole documents, a slight topic mismatch would accumulate
and penalise a book more than a single line of junk. The log ratio is therefore length-normalised, so that its
magnitude never exceeds that of a short example with the same average quality.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    SMALL_CHUNK,
    find_tokens,
    hash_pairs,
    hash_spans,
    iter_text_chunks,
    text_slices,
)
from playmart.llm.corpus import nulls_last_id, text_hash, text_or_empty
from playmart.llm.memory import use_small_batches
from playmart.llm.parcels import assign_buckets
from playmart.operators.frames import global_aggregate
from playmart.operators.ranking import number_rows
from playmart.storage.scratch import materialize

BUCKETS = 10_000

# Sentinel hash for a token equal to the previous one, so consecutive repeats of any word map to the same feature.
_ECHO = np.uint64(1)
# Smoothing prior for the target model: this many pseudo-counts per bucket, distributed according to the raw model.
_PRIOR_PER_BUCKET = 1
# Cap m on effective length. A text with n features counts as n * m / (n + m): close to n when short, never above m.
_EXAMPLE_FEATURES = 32
# Target-like text has a per-feature log ratio near 0, which can be negative by chance if the raw corpus is also clean.
_MIN_PLAUSIBLE_LOG_WEIGHT = -0.25 * _EXAMPLE_FEATURES


def _hash_features(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source document index of every unigram and bigram."""
    data, starts, ends, doc_indices = find_tokens(texts, punctuation=True)
    token_hashes = hash_spans(data, starts, ends)
    is_same_doc = doc_indices[1:] == doc_indices[:-1]
    token_hashes[1:][is_same_doc & (token_hashes[1:] == token_hashes[:-1])] = _ECHO
    ngram_hashes = np.concatenate(
        [token_hashes, hash_pairs(token_hashes[:-1], token_hashes[1:])[is_same_doc]]
    )
    return assign_buckets(ngram_hashes, n_buckets), np.concatenate(
        [doc_indices, doc_indices[1:][is_same_doc]]
    )


def _count_features(documents: DataFrame, n_buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for chunk in iter_text_chunks(batches, SMALL_CHUNK):
            counts += np.bincount(
                _hash_features(chunk["text"], n_buckets)[0], minlength=n_buckets
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = documents.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    bucket_ids, counts = partial_counts.groupBy("bucket").sum("count").toArrow().columns
    return np.bincount(bucket_ids.to_numpy(), counts.to_numpy(), n_buckets)


def _fit_importance_weight(
    documents: DataFrame, target: DataFrame, n_buckets: int
) -> Column:
    """Fit the raw and target models and return a `(n_features, log_weight)` struct column that scores each row's text."""
    use_small_batches(documents.sparkSession)
    raw_counts = _count_features(documents, n_buckets) + 1
    target_counts = _count_features(target, n_buckets)
    prior = _PRIOR_PER_BUCKET * n_buckets
    ratios = (target_counts * raw_counts.sum() / raw_counts + prior) / (
        target_counts.sum() + prior
    )
    log_ratios = documents.sparkSession.sparkContext.broadcast(np.log(ratios))

    def score_chunk(texts: pa.Array) -> pa.Array:
        features, doc_indices = _hash_features(texts, n_buckets)
        feature_counts = np.bincount(doc_indices, minlength=len(texts))
        length_norm = _EXAMPLE_FEATURES / (feature_counts + _EXAMPLE_FEATURES)
        log_weights = length_norm * np.bincount(
            doc_indices, log_ratios.value[features], len(texts)
        )
        return pa.StructArray.from_arrays(
            [feature_counts, log_weights], ["n_features", "log_weight"]
        )

    @F.arrow_udf("struct<n_features: bigint, log_weight: double>")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                score_chunk(texts[row_slice])
                for row_slice in text_slices(texts, SMALL_CHUNK)
            ]
        )

    return score_udf(text_or_empty())


def _compute_weights(documents: DataFrame, weight: Column) -> DataFrame:
    return documents.select("doc_id", text_hash(), weight.alias("weight")).select(
        "doc_id", "text_hash", "weight.*"
    )


def _sampling_key(log_weight: Column, hashed_text: Column, seed: int) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", hashed_text), 12) + 0.5
    ) / 2.0**52
    return log_weight - F.log(-F.log(uniform))


def compute_importance_weights(
    documents: DataFrame, target: DataFrame, n_buckets: int = BUCKETS
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_features` and `log_weight` per input row. Text similar to `target` scores higher.

    The raw model is fitted on all of `documents`. The log weight is 0 for text that is null or has no tokens, and
    for every row if `target` has no tokens. Long text is not truncated, duplicate rows are each counted, IDs may
    be null, other columns are ignored, and empty input returns no rows.
    """
    return _compute_weights(
        documents, _fit_importance_weight(documents, target, n_buckets)
    )


def gumbel_top_k(
    weights: DataFrame, keep: int | None = None, seed: int = 0
) -> DataFrame:
    """Add `sampling_key`, a one-based `rank` and a `selected` flag to the output of `compute_importance_weights`.

    The top `keep` rows are selected. By default, `keep` is the number of documents roughly as likely or more likely
    under the target model than the raw model. The noise is a hash of the seed, ID and text, so it is deterministic
    across task retries. Ties are broken by ascending ID, nulls last. Duplicate rows get the same key but distinct ranks.
    """
    weights = materialize(weights)
    keyed = weights.withColumn(
        "sampling_key", _sampling_key(F.col("log_weight"), F.col("text_hash"), seed)
    )
    if keep is None:
        keep = weights.where(F.col("log_weight") >= _MIN_PLAUSIBLE_LOG_WEIGHT).count()
    ranked = number_rows(
        keyed, [F.desc("sampling_key"), F.asc_nulls_last("doc_id"), "text_hash"], "rank"
    )
    return ranked.withColumn("selected", F.col("rank") <= keep)


def resample(
    documents: DataFrame, target: DataFrame, keep: int | None = None, seed: int = 0
) -> DataFrame:
    """Return the documents selected by `gumbel_top_k`, with all columns. Duplicate rows are kept or dropped together.

    Documents are rescored and filtered against the last selected sort key, since a join would shuffle all the text.
    """

    def build_sort_key(log_weight: Column, hashed_text: Column) -> Column:
        return F.struct(
            (-_sampling_key(log_weight, hashed_text, seed)).alias("key"),
            nulls_last_id(),
            hashed_text,
        )

    weight = _fit_importance_weight(documents, target, BUCKETS)
    selected = gumbel_top_k(_compute_weights(documents, weight), keep, seed).where(
        "selected"
    )
    cutoff_key = global_aggregate(
        selected, F.max(build_sort_key(F.col("log_weight"), F.col("text_hash")))
    )
    return documents.where(
        build_sort_key(weight["log_weight"], text_hash()) <= cutoff_key
    )
