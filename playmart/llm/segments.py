"""Split texts into overlapping segments so that identical windows always fall in segments with the same key.

A window is a fixed-length substring. Its key is its minimizer (Roberts et al., 2004): the minimum hash of its
k-mers. Adjacent windows usually share a minimizer, and a segment is a run of consecutive windows with the same key.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from playmart.llm.arrays import (
    SMALL_CHUNK,
    chunk_slices,
    find_key_indices,
    sizes_to_offsets,
    hash_pairs,
    concat_ranges,
    find_runs,
    hash_spans,
    get_text_buffers,
)

_MAX_WINDOWS = 240


class Segments(NamedTuple):
    """Parallel arrays of each segment's text index, start offset within that text, size in bytes, and key."""

    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray

    def where(self, selector: np.ndarray) -> "Segments":
        return Segments(*(column[selector] for column in self))

    @property
    def tags(self) -> np.ndarray:
        """The low 32 bits of each key, used to distinguish keys within a bucket. Collisions only affect performance."""
        return self.keys.astype(np.int32)

    def contents(self, texts: pa.Array) -> pa.Array:
        data, offsets = get_text_buffers(texts)
        starts = offsets[self.rows] + self.starts
        output_offsets = sizes_to_offsets(self.sizes)
        output_data = b"".join(
            data[concat_ranges(starts[chunk], self.sizes[chunk])]
            for chunk in chunk_slices(output_offsets, SMALL_CHUNK)
        )
        buffers = [
            None,
            pa.py_buffer(output_offsets.astype(np.int32)),
            pa.py_buffer(output_data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def split_into_segments(texts: pa.Array, length: int, hot_keys: np.ndarray) -> Segments:
    """Split the texts into segments that cover every `length`-byte window exactly once.

    A window whose minimizer is in `hot_keys` (which must be sorted) is keyed by its full content instead. This
    reduces skew by spreading the different contexts of a common phrase across many keys.
    """
    data, offsets = get_text_buffers(texts)
    block_runs = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    ]
    for block_start in range(0, len(data) - length + 1, SMALL_CHUNK):
        block = data[block_start : block_start + SMALL_CHUNK + length - 1]
        local_offsets = (
            offsets[
                slice(
                    *np.searchsorted(offsets, [block_start, block_start + len(block)])
                )
            ]
            - block_start
        )
        starts, window_counts, keys = _find_window_runs(
            block, np.concatenate([[0], local_offsets, [len(block)]]), length, hot_keys
        )
        block_runs.append((block_start + starts, window_counts, keys))
    starts, window_counts, keys = map(np.concatenate, zip(*block_runs))

    # Split long runs, since repetitive text can keep one key indefinitely. Identical pieces are deduplicated later.
    piece_counts = -(-window_counts // _MAX_WINDOWS)
    piece_offsets = (
        concat_ranges(np.zeros_like(piece_counts), piece_counts) * _MAX_WINDOWS
    )
    starts = np.repeat(starts, piece_counts) + piece_offsets
    sizes = (
        np.minimum(np.repeat(window_counts, piece_counts) - piece_offsets, _MAX_WINDOWS)
        + length
        - 1
    )
    rows = np.searchsorted(offsets, starts, "right") - 1
    return Segments(
        rows,
        (starts - offsets[rows]).astype(np.int32),
        sizes.astype(np.int32),
        np.repeat(keys, piece_counts),
    )


def _find_window_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, hot_keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the start position, window count and key of each run of windows with the same key."""
    kmers_per_window = (length + 1) // 2
    kmer_length = length - kmers_per_window + 1
    hashes = hash_spans(data, slice(0, -kmer_length), slice(kmer_length, None))
    keys, covered = hashes, 1
    while covered < kmers_per_window:
        step = min(covered, kmers_per_window - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step

    if len(hot_keys):
        run_starts, run_lengths = find_runs(keys)
        is_hot = find_key_indices(hot_keys, keys[run_starts]) >= 0
        hot_windows = concat_ranges(run_starts[is_hot], run_lengths[is_hot])
        keys[hot_windows] = hash_pairs(
            hashes[hot_windows], hashes[hot_windows + kmers_per_window - 1]
        )

    ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(keys)] = keys[1:] != keys[:-1]
    is_boundary[offsets] = is_boundary[ends] = True
    boundaries = np.flatnonzero(is_boundary)
    is_within_text = (
        boundaries[:-1] < ends[np.searchsorted(offsets, boundaries[:-1], "right") - 1]
    )
    return (
        boundaries[:-1][is_within_text],
        np.diff(boundaries)[is_within_text],
        keys[boundaries[:-1][is_within_text]],
    )
