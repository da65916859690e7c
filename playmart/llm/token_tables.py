"""Count tokens and sum their values per document, for token tables that are too large to broadcast.

Tokens are never shuffled once per occurrence. Documents are hash-partitioned into blocks, and each block looks up
its distinct tokens once, so even the most frequent token costs at most one record per block.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial, reduce
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    SMALL_CHUNK,
    mix64,
    find_runs,
    hash_spans,
    get_text_buffers,
    iter_text_chunks,
    text_slices,
)
from playmart.llm.corpus import total_text_bytes, text_or_empty
from playmart.llm.memory import release_memory, use_small_batches
from playmart.llm.parcels import (
    choose_bucket_count,
    assign_buckets,
    group_by_bucket,
    pack_by_destination,
    unpack_column,
)

_CHUNK_BYTES = 1 << 20
_BLOCK_BYTES = 32 << 20
_SUMS_TYPE = pa.struct(
    {"tokens": pa.int64(), "found": pa.int64(), "total": pa.float64()}
)


class Tokenizer(NamedTuple):
    """A function that splits each text into a non-empty token list, and the token type (string or bigint)."""

    split: Callable[[pa.Array], pa.ListArray]
    token_type: str


class TokenLookup(NamedTuple):
    """A tokenizer, and a function that maps distinct requested tokens `(token)` to a lookup table `(token, value)`."""

    tokenizer: Tokenizer
    table_for: Callable[[DataFrame], DataFrame]


def count_tokens(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return `(token, count)` over all texts. Tasks pre-aggregate one block of text at a time before the shuffle."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = iter_text_chunks(batches, _CHUNK_BYTES)
        for first in chunks:
            yield _count_chunk_tokens(
                chain([first], islice(chunks, _BLOCK_BYTES // _CHUNK_BYTES)),
                tokenizer.split,
            )

    use_small_batches(documents.sparkSession)
    partial_counts = documents.select(text_or_empty().alias("text")).mapInArrow(
        compute_partial_counts, f"token {tokenizer.token_type}, count bigint"
    )
    return (
        partial_counts.repartition("token")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )


def sum_token_values(
    documents: DataFrame, lookups: Mapping[str, TokenLookup]
) -> DataFrame:
    """Return one row per input row, with `doc_id` and a struct column named after each lookup.

    Each struct holds the token count (`tokens`), the number of matches (`found`) and the sum of their values (`total`).
    """
    num_blocks = choose_bucket_count(
        documents.sparkSession, total_text_bytes(documents), _BLOCK_BYTES
    )
    block = F.pmod(F.hash("doc_id", "text"), F.lit(num_blocks)).alias("block")
    block_texts = documents.select(
        block, F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    lookup_results = [
        _look_up_block_tokens(block_texts, num_blocks, lookup).toDF(
            "block", f"{name}_token", name
        )
        for name, lookup in lookups.items()
    ]
    block_entries = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), lookup_results
    )
    tokenizers = {name: lookup.tokenizer.split for name, lookup in lookups.items()}

    def sum_block_values(texts: pa.Table, entries: pa.Table) -> pa.Table:
        sums = {
            name: _sum_values_per_text(
                texts,
                tokenize,
                unpack_column(entries, f"{name}_token"),
                unpack_column(entries, name).to_numpy(),
            )
            for name, tokenize in tokenizers.items()
        }
        return pa.table({"doc_id": texts["doc_id"], **sums})

    schema = ", ".join(
        f"{name} struct<tokens: bigint, found: bigint, total: double>"
        for name in lookups
    )
    blocks = group_by_bucket(block_texts, num_blocks, "block").cogroup(
        group_by_bucket(block_entries, num_blocks, "block")
    )
    return blocks.applyInArrow(sum_block_values, f"doc_id bigint, {schema}")


def _count_chunk_tokens(
    chunks: Iterator[pa.RecordBatch], tokenize: Callable
) -> pa.RecordBatch:
    """Return `(token, count)` over one or more chunks. Integers are counted by sorting, as hashing is slower."""
    token_arrays = (tokenize(chunk["text"]).flatten() for chunk in chunks)
    first = next(token_arrays)
    if not pa.types.is_integer(first.type):
        counts = pa.Table.from_struct_array(
            pa.chunked_array(map(pc.value_counts, chain([first], token_arrays)))
        )
        merged = (
            counts.group_by("values", use_threads=False)
            .aggregate([("counts", "sum")])
            .combine_chunks()
        )
        return merged.rename_columns(
            {"values": "token", "counts_sum": "count"}
        ).to_batches()[0]
    tokens = counts = np.empty(0, np.int64)
    for token_array in chain([first], token_arrays):
        tokens, counts = map(
            np.concatenate,
            zip((tokens, counts), np.unique_counts(token_array.to_numpy())),
        )
        order = np.argsort(tokens, kind="stable")
        starts = find_runs(tokens[order])[0]
        tokens = tokens[order[starts]]
        counts = np.add.reduceat(counts[order], starts)
    return pa.record_batch({"token": tokens, "count": counts})


def _assign_token_buckets(tokens: pa.Array, num_buckets: int) -> np.ndarray:
    if pa.types.is_integer(tokens.type):
        return assign_buckets(mix64(tokens.to_numpy().view(np.uint64)), num_buckets)
    buffers = (
        get_text_buffers(tokens[row_slice])
        for row_slice in text_slices(tokens, SMALL_CHUNK)
    )
    return assign_buckets(
        np.concatenate(
            [hash_spans(data, offsets[:-1], offsets[1:]) for data, offsets in buffers]
        ),
        num_buckets,
    )


def _look_up_block_tokens(
    block_texts: DataFrame, num_buckets: int, lookup: TokenLookup
) -> DataFrame:
    """Return the lookup entries that match each block's tokens, as packed `(block, token, value)` rows."""
    tokenize, token_type = lookup.tokenizer

    def build_requests(texts: pa.Table) -> pa.Table:
        tokens = _count_chunk_tokens(
            iter_text_chunks(texts.to_batches(), _CHUNK_BYTES), tokenize
        )["token"]
        block = np.full(len(tokens), texts["block"][0].as_py(), np.int32)
        return pa.table(
            pack_by_destination(
                {"bucket": _assign_token_buckets(tokens, num_buckets), "block": block},
                {"token": tokens},
            )
        )

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = {"token": batch["token"], "value": batch["value"]}
            yield pack_by_destination(
                {"bucket": _assign_token_buckets(batch["token"], num_buckets)}, entries
            )

    def resolve_requests(requests: pa.Table, entries: pa.Table) -> pa.Table:
        tokens = unpack_column(requests, "token")
        blocks = (
            requests["block"]
            .combine_chunks()
            .take(pc.list_parent_indices(requests["token"].combine_chunks()))
        )
        values = unpack_column(entries, "value").take(
            pc.index_in(tokens, unpack_column(entries, "token"))
        )
        matches = pa.record_batch(
            {"block": blocks, "token": tokens, "value": values}
        ).drop_null()
        return pa.table(
            pack_by_destination(
                {"block": matches["block"].to_numpy()},
                {"token": matches["token"], "value": matches["value"]},
            )
        )

    token_requests = group_by_bucket(block_texts, num_buckets, "block").applyInArrow(
        build_requests, f"bucket int, block int, token array<{token_type}>"
    )
    distinct_tokens = group_by_bucket(token_requests, num_buckets).applyInArrow(
        lambda requests: pa.table({"token": unpack_column(requests, "token").unique()}),
        f"token {token_type}",
    )
    entry_schema = f"token array<{token_type}>, value array<double>"
    packed_entries = lookup.table_for(distinct_tokens).mapInArrow(
        pack_entries, f"bucket int, {entry_schema}"
    )
    return (
        group_by_bucket(token_requests, num_buckets)
        .cogroup(group_by_bucket(packed_entries, num_buckets))
        .applyInArrow(resolve_requests, f"block int, {entry_schema}")
    )


def _sum_values_per_text(
    texts: pa.Table, tokenize: Callable, vocabulary: pa.Array, values: np.ndarray
) -> pa.ChunkedArray:
    release_memory()
    # Arrow rebuilds its hash table per call, which only large chunks amortise. Integer tokens reuse a pandas index.
    index = (
        pd.Index(mix64(vocabulary.to_numpy().view(np.uint64)))
        if pa.types.is_integer(vocabulary.type)
        else None
    )
    values, chunk_sums = np.append(values, 0.0), []
    for chunk in iter_text_chunks(
        texts.to_batches(), 4 * _CHUNK_BYTES if index is None else SMALL_CHUNK
    ):
        tokens = tokenize(chunk["text"])
        offsets = tokens.offsets.to_numpy().astype(np.int64)
        if index is None:
            positions = (
                pc.index_in(tokens.flatten(), vocabulary).fill_null(-1).to_numpy()
            )
        else:
            positions = index.get_indexer(
                mix64(tokens.flatten().to_numpy().view(np.uint64))
            )
        match_counts, totals = (
            np.add.reduceat(column, offsets[:-1])
            for column in (positions >= 0, values[positions])
        )
        chunk_sums.append(
            pa.StructArray.from_arrays(
                [np.diff(offsets), match_counts, totals], fields=list(_SUMS_TYPE)
            )
        )
    return pa.chunked_array(chunk_sums, _SUMS_TYPE)
