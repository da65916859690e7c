"""Array helpers for executor-side code. Memory use is bounded by the chunk size or the longest text."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from playmart.llm.memory import release_memory

# Small enough that eight bytes of working memory per byte of text fit in the CPU cache.
SMALL_CHUNK = 1 << 17
_HASH_BASE = 0x9E3779B97F4A7C15
_SPACE, _WORD, _PUNCTUATION = range(3)
_BYTE_CLASSES = np.array(
    [
        (
            _SPACE
            if bytes([byte]).isspace()
            else _WORD if bytes([byte]).isalnum() or byte > 127 else _PUNCTUATION
        )
        for byte in range(256)
    ],
    np.uint8,
)
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated text bytes and each text's start offset. The final offset is the total length."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def chunk_slices(offsets: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Split the items delimited by `offsets` into slices of at most `chunk_size`. A larger item gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def text_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Return slices that group whole texts into chunks of about `chunk_bytes` bytes."""
    return chunk_slices(get_text_buffers(texts)[1], chunk_bytes)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about `chunk_bytes` bytes in the `text` column."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in text_slices(batch["text"], chunk_bytes)
        )
        release_memory()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive items to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def find_key_indices(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in `sorted_keys`, or -1 if it is missing."""
    indices = np.searchsorted(sorted_keys, query_keys)
    found = indices < len(sorted_keys)
    found[found] = sorted_keys[indices[found]] == query_keys[found]
    return np.where(found, indices, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values so that all output bits are equally usable as a hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    return mix64(first * np.uint64(_HASH_BASE) + second)


def hash_spans(
    data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each byte span. Prefix sums make the cost independent of span length."""
    powers, inverses = (
        np.full(len(data) + 1, base, np.uint64).cumprod()
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(powers[:-1] * data, out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])


def find_tokens(
    texts: pa.Array, punctuation: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the ASCII-lowercased text bytes and each token's start offset, end offset and text index.

    A token is a run of letters, digits and non-ASCII characters or, if `punctuation` is set, a run of punctuation.
    """
    data, offsets = get_text_buffers(texts)
    byte_classes = _BYTE_CLASSES[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = (
        byte_classes[boundaries[:-1]] != _SPACE
        if punctuation
        else byte_classes[boundaries[:-1]] == _WORD
    )
    starts = boundaries[:-1][is_token]
    ends = boundaries[1:][is_token]
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    return _LOWERCASE_TABLE[data], starts, ends, text_indices
