"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playmart.llm.arrays import sizes_to_offsets, concat_ranges, iter_text_chunks
from playmart.llm.corpus import text_or_empty
from playmart.llm.memory import release_memory, use_small_batches

_CHUNK_BYTES = 4 << 20
_MAX_CACHED_WORDS = 1 << 20
_WORDS_PER_CALL = 256
_TOKEN_ID_DTYPE = np.dtype("<u4")


def token_pieces(
    documents: DataFrame, tokenizer_file: str, eos_token_id: int, max_length: int
) -> DataFrame:
    """Return one row per piece with `doc_id`, `start`, `length`, `doc_tokens` and `ids` (little-endian uint32).

    Each document is encoded with the `tokenizers` definition in `tokenizer_file`, and `eos_token_id` is appended.
    Documents longer than `max_length` tokens are split into full-length pieces and a remainder. An empty text
    yields only `eos_token_id`, and invalid UTF-8 is decoded as replacement characters. Every input row yields its
    own pieces, even if its id is null or duplicated.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # A tokenizer's word cache is never freed, so broadcast it to load one instance per worker instead of per task.
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        Tokenizer.from_str(tokenizer_json)
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer.value)
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            token_ids, offsets = encoder.encode(chunk["text"])
            yield _split_into_pieces(
                chunk["doc_id"],
                np.insert(token_ids, offsets[1:], eos_token_id),
                np.diff(offsets) + 1,
                max_length,
            )
        del encoder
        release_memory()

    use_small_batches(documents.sparkSession)
    texts_df = documents.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_and_split,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * max_length
    lengths = np.minimum(doc_lengths[doc_indices] - starts, max_length)
    byte_offsets = sizes_to_offsets(lengths * _TOKEN_ID_DTYPE.itemsize).astype(np.int32)
    contents = pa.Array.from_buffers(
        pa.binary(),
        len(doc_indices),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)],
    )
    columns = {
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_lengths[doc_indices],
        "ids": contents,
    }
    return pa.record_batch({"doc_id": doc_ids.take(doc_indices), **columns})


class _Encoder:
    """Tokenizer wrapper that caches encodings per word, or encodes whole texts if whitespace affects the tokens."""

    def __init__(self, tokenizer: Tokenizer):
        # Disable tokenizer parallelism by default, since Spark allocates one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        probe = " One two,\tthree\n\n4 \x0b(five)\x0c\r six "
        self._by_word = self._ids(probe) == [
            token_id for word in probe.split() for token_id in self._ids(word)
        ]
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            encoded = [
                np.array(self._ids(text.as_py()), _TOKEN_ID_DTYPE) for text in texts
            ]
            return np.concatenate(encoded), sizes_to_offsets(
                [len(token_ids) for token_ids in encoded]
            )
        words = pc.ascii_split_whitespace(texts)
        distinct = words.flatten().dictionary_encode()
        encoded = self._encode_distinct(distinct.dictionary).take(distinct.indices)
        return encoded.flatten().to_numpy(), encoded.offsets.take(
            words.offsets
        ).to_numpy().astype(np.int64)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._words, self._encoded = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > _MAX_CACHED_WORDS:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        use_fast_path = (
            pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
            & self._ends_word.any()
        )
        for mask, encode in (
            (use_fast_path, self._encode_plain),
            (~use_fast_path, self._encode_words),
        ):
            uncached = words.filter(is_cache_miss := mask & (cache_indices < 0))
            cache_indices[is_cache_miss] = len(self._words) + np.arange(len(uncached))
            batches = (
                uncached.slice(start, _WORDS_PER_CALL)
                for start in range(0, len(uncached), _WORDS_PER_CALL)
            )
            self._encoded = pa.concat_arrays(
                [self._encoded, *(encode(batch.to_pylist()) for batch in batches)]
            )
            self._words = pa.concat_arrays([self._words, uncached])
        return self._encoded.take(cache_indices)

    def _encode_plain(self, words: list[str]) -> pa.ListArray:
        """Encode alphabetic words as one string, which is nearly twice as fast, then split on end-of-word tokens."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        token_ids = np.array(encoding.ids, _TOKEN_ID_DTYPE)
        offsets = np.flatnonzero(np.append(True, self._ends_word[token_ids]))
        return (
            pa.ListArray.from_arrays(offsets, token_ids)
            if len(offsets) == len(words) + 1
            else self._encode_words(words)
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(
            offsets, np.array(encoding.ids, _TOKEN_ID_DTYPE)
        )
