"""Linear-time, non-recursive suffix array construction by grouping (GSACA; Baier, CPM 2016).

A suffix's previous-smaller pointer refers to the nearest lexicographically smaller suffix on its left. A group holds
the suffixes known to start with the same Lyndon word. Its id is its first index in the suffix array, so comparing
group ids gives the order of the groups.
"""

from itertools import chain

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from playmart.llm.arrays import sizes_to_offsets, concat_ranges, find_runs

_NO_GROUP = -1


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order of the suffixes."""
    return np.array(_order_within_groups(*_build_lyndon_groups(data)), np.int64)


def _build_lyndon_groups(data: np.ndarray) -> tuple[list[int], list[int]]:
    """Group suffixes by their longest Lyndon prefix, and return each one's group id and previous-smaller pointer.

    Suffixes are initially grouped by first byte, and groups are processed in descending order. Processing a group
    extends the prefix of every suffix it points to, which moves that suffix to a new group above its current one.
    """
    byte_counts = np.bincount(data, minlength=256)
    group_starts = sizes_to_offsets(byte_counts)
    by_first_byte = np.argsort(data, kind="stable")
    # The trailing sentinel is read at index -1 and terminates every pointer traversal.
    group_ids = [*group_starts[data].tolist(), _NO_GROUP]
    prev_smaller = [-1] * len(data)
    group_sizes = [0] * len(data)
    group_members = [None] * len(data)
    for start, count in zip(
        group_starts[:-1][byte_counts > 0].tolist(),
        byte_counts[byte_counts > 0].tolist(),
    ):
        group_sizes[start], group_members[start] = (
            count,
            by_first_byte[start : start + count].tolist(),
        )

    for group in range(len(data) - 1, -1, -1):
        members = group_members.pop()
        if members is None:
            continue
        pointer_counts = {}
        for suffix in members:
            if group_ids[suffix] == group:
                previous = suffix - 1
                while group_ids[previous] >= group:
                    previous = prev_smaller[previous]
                prev_smaller[suffix] = previous
                pointer_counts[previous] = pointer_counts.get(previous, 0) + 1
        pointer_counts.pop(-1, None)
        subgroups = {}
        for suffix, repeats in pointer_counts.items():
            subgroups.setdefault((-repeats, group_ids[suffix]), []).append(suffix)
        # Suffixes with more repeats of this group's prefix sort higher, so assign them the highest slots first.
        for (_, old_group), subgroup in sorted(subgroups.items()):
            group_sizes[old_group] -= len(subgroup)
            new_group = old_group + group_sizes[old_group]
            group_sizes[new_group], group_members[new_group] = len(subgroup), subgroup
            for suffix in subgroup:
                group_ids[suffix] = new_group
    return group_ids, prev_smaller


def _order_within_groups(group_ids: list[int], prev_smaller: list[int]) -> list[int]:
    """Fill the suffix array left to right. Each suffix induces those whose Lyndon prefix ends where it starts."""
    length = len(prev_smaller)
    suffix_array = [0] * length
    next_free_slot = list(range(length))
    for sorted_suffix in chain([length], suffix_array):
        suffix = sorted_suffix - 1
        while (group := group_ids[suffix]) != _NO_GROUP:
            suffix_array[next_free_slot[group]] = suffix
            next_free_slot[group] += 1
            group_ids[suffix] = _NO_GROUP
            suffix = prev_smaller[suffix]
    return suffix_array


def min_owner_per_window(
    data: np.ndarray, offsets: np.ndarray, owner_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return, for each `length`-byte window of each string, the minimum owner id of the strings containing it.

    `offsets` delimits the strings in `data`. Identical windows are adjacent in the suffix array after filtering out
    the suffixes whose window would cross a string boundary.
    """
    window_counts = np.diff(offsets) - length + 1
    position_to_window = np.full(len(data), -1)
    position_to_window[concat_ranges(offsets[:-1], window_counts)] = np.arange(
        window_counts.sum()
    )
    suffix_array = build_suffix_array(data)
    suffix_array = suffix_array[position_to_window[suffix_array] >= 0]
    windows = position_to_window[suffix_array]
    run_starts, run_lengths = find_runs(
        sliding_window_view(data, length)[suffix_array].view(f"S{length}").ravel()
    )
    min_ids = np.empty(len(windows), owner_ids.dtype)
    min_ids[windows] = np.repeat(
        np.minimum.reduceat(np.repeat(owner_ids, window_counts)[windows], run_starts),
        run_lengths,
    )
    return min_ids
