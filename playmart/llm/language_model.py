"""Score texts with prediction by partial matching (PPM) and a unigram baseline.

Both models lowercase ASCII letters, split the text into words on ASCII whitespace and append an end-of-text
marker. PPM predicts the bytes of those words, joined by single spaces.

Counts cover the whole training corpus and stay in DataFrames. Only the top levels of the trie are broadcast. Each
subtree below them is assigned to a single shard, which computes the code length of every distinct n-gram once,
regardless of its frequency.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import sizes_to_offsets, concat_ranges, get_text_buffers
from playmart.llm.context_trie import build_trie_levels, log10_probabilities
from playmart.llm.parcels import choose_bucket_count, group_by_bucket
from playmart.llm.token_tables import (
    Tokenizer,
    TokenLookup,
    count_tokens,
    sum_token_values,
)
from playmart.storage.scratch import materialize

# A shard holds the three longest context lengths, so a subtree has at most 256^3 n-grams. For orders up to 5,
# the same bound holds for the top of the trie.
_SHARD_LEVELS = 3
_ORDERS = range(3, 6)
_NGRAMS_PER_SHARD = 1 << 19
# Words never contain a newline, so it can serve as both the start padding and the end-of-text marker.
_BOUNDARY = "\n"


@dataclass(frozen=True)
class LanguageModel:
    """Two `(token, count)` tables that can be saved and reloaded: n-grams of `order + 1` bytes, and words."""

    order: int
    grams: DataFrame
    words: DataFrame


def train_language_model(documents: DataFrame, order: int = 5) -> LanguageModel:
    """Count words and n-grams in all texts, with contexts of up to `order` bytes. Rows are not deduplicated."""
    if order not in _ORDERS:
        raise ValueError(
            f"order must be from {_ORDERS[0]} to {_ORDERS[-1]}, not {order}"
        )
    count_tables = (
        materialize(count_tokens(documents, tokenizer))
        for tokenizer in (_make_ngram_tokenizer(order), _WORD_TOKENIZER)
    )
    return LanguageModel(order, *count_tables)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each document, returning one row per input row regardless of its id:

    - `score`: the log10 probability of the text under PPM, and `bits_per_byte`, its code length per encoded byte;
    - `base_score`: its log10 probability under a unigram model with add-one smoothing;
    - `n_tokens`: its word count plus the end-of-text marker, of which `n_known` were seen in training;
    - `train_tokens`: the total token count of the training corpus.

    A null or blank text is scored as just the end-of-text marker, and long texts are not truncated. Duplicate rows
    get equal scores, other columns are ignored, and empty input produces no rows. A model trained on an empty
    corpus assigns 8 bits to each byte.
    """
    word_log_counts = model.words.select(
        "token", F.log10(F.col("count") + 1).alias("value")
    )
    train_tokens, vocab_size = model.words.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    lookups = {
        "words": TokenLookup(_WORD_TOKENIZER, lambda _: word_log_counts),
        "grams": TokenLookup(
            _make_ngram_tokenizer(model.order),
            lambda query_tokens: _ngram_log_probabilities(model, query_tokens),
        ),
    }
    return sum_token_values(documents, lookups).select(
        "doc_id",
        F.col("words.tokens").alias("n_tokens"),
        F.col("words.found").alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (
            F.col("words.total")
            - F.col("words.tokens") * np.log10(train_tokens + vocab_size + 1)
        ).alias("base_score"),
        F.col("grams.total").alias("score"),
        (F.col("grams.total") / F.col("grams.tokens") * -np.log2(10)).alias(
            "bits_per_byte"
        ),
    )


def _ngram_log_probabilities(
    model: LanguageModel, query_tokens: DataFrame
) -> DataFrame:
    """Return `(token, value)` with the log10 probability of each queried n-gram, including those unseen in training."""
    spark = query_tokens.sparkSession
    num_top_levels = model.order + 1 - _SHARD_LEVELS
    subtree_key = F.shiftright("token", 8 * _SHARD_LEVELS)
    top_gram = subtree_key.bitwiseAND(~0xFF).bitwiseOR(F.col("token").bitwiseAND(0xFF))
    top_counts = model.grams.groupBy(top_gram).sum("count").toArrow()
    top_broadcast = spark.sparkContext.broadcast(
        [column.to_numpy() for column in top_counts.columns]
    )

    def score_shard(shard: pa.Table) -> pa.Table:
        grams = shard["token"].to_numpy()
        counts = shard["count"].to_numpy()
        levels = build_trie_levels(
            grams[counts > 0], counts[counts > 0], _SHARD_LEVELS
        ) + build_trie_levels(*top_broadcast.value, num_top_levels)
        query_grams = np.sort(grams[counts == 0])
        return pa.table(
            {"token": query_grams, "value": log10_probabilities(levels, query_grams)}
        )

    num_shards = choose_bucket_count(spark, model.grams.count(), _NGRAMS_PER_SHARD)
    counts_and_queries = model.grams.unionByName(
        query_tokens.withColumn("count", F.lit(0))
    )
    sharded = counts_and_queries.withColumn(
        "bucket", F.pmod(F.hash(subtree_key), F.lit(num_shards))
    )
    # Repartition to put the next Python step in a separate stage; otherwise every task would need a second Python worker.
    return (
        group_by_bucket(sharded, num_shards)
        .applyInArrow(score_shard, "token bigint, value double")
        .repartition(num_shards, "token")
    )


def _normalise_texts(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(pc.ascii_trim_whitespace(texts))


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words, followed by an empty string as the end-of-text marker."""
    texts = _normalise_texts(texts)
    terminated = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_join_element_wise(texts, "", " ")
    )
    return pc.ascii_split_whitespace(terminated)


_WORD_TOKENIZER = Tokenizer(_split_words, "string")


def _make_ngram_tokenizer(order: int) -> Tokenizer:
    def extract_ngrams(texts: pa.Array) -> pa.ListArray:
        normalised = pc.binary_join(
            pc.ascii_split_whitespace(_normalise_texts(texts)), " "
        )
        data, offsets = get_text_buffers(
            pc.binary_join_element_wise(_BOUNDARY * order, normalised, _BOUNDARY, "")
        )
        padded = np.append(data, np.zeros(8, np.uint8))
        # Reading each context as a little-endian integer makes its most recent byte the most significant.
        grams = (
            np.ndarray(len(data) - order, "<i8", padded, strides=1)
            & (1 << 8 * order) - 1
        )
        grams <<= 8
        grams |= data[order:]
        padding_indices = concat_ranges(
            offsets[1:-1] - order, np.full(len(texts) - 1, order)
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.diff(offsets) - order),
            np.delete(grams, padding_indices),
        )

    return Tokenizer(extract_ngrams, "bigint")
