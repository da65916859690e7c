import random
from itertools import groupby
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import repeated_passages
from playmart.llm.repeated_passages import drop_repeated_passages, find_repeated_spans
from playmart.llm.segments import split_into_segments
from playmart.llm.suffix_array import build_suffix_array
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    generate_prose,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"abb", b"\x00", b"\xff"]), max_size=60
).map(b"".join)


@settings(max_examples=400, deadline=None)
@given(REPETITIVE_BYTES | st.binary())
def test_suffix_array_matches_naive_sort(data):
    assert build_suffix_array(np.frombuffer(data, np.uint8)).tolist() == sorted(
        range(len(data)), key=lambda i: data[i:]
    )


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.text("ab", max_size=300), max_size=5), st.integers(1, 12), st.booleans()
)
def test_segments_cover_each_window_once_with_consistent_keys(
    texts, length, with_hot_keys
):
    array = pa.array(texts, pa.string())
    with patch("playmart.llm.segments.SMALL_CHUNK", 37):
        segments = split_into_segments(array, length, np.empty(0, np.uint64))
        if with_hot_keys:
            segments = split_into_segments(array, length, np.unique(segments.keys)[::2])
    windows = [
        (row, start + i, key)
        for row, start, size, key in zip(*segments)
        for i in range(size - length + 1)
    ]
    assert [window[:2] for window in windows] == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - length + 1)
    ]
    window_key_pairs = {
        (texts[row][offset : offset + length], key) for row, offset, key in windows
    }
    assert len(window_key_pairs) == len(dict(window_key_pairs))


def compute_reference_removals(rows, length):
    texts = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_rank_by_window = {}
    for _, rank, data in sorted(texts, key=lambda row: row[1]):
        for start in range(len(data) - length + 1):
            first_rank_by_window.setdefault(data[start : start + length], rank)
    for doc_id, rank, data in texts:
        removal_mask = [False] * len(data)
        for start in range(len(data) - length + 1):
            if first_rank_by_window[data[start : start + length]] < rank:
                removal_mask[start : start + length] = [True] * length
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), [
            (run[0], run[-1] + 1) for run in removed_runs
        ], retained_bytes


def compute_actual_removals(spark, rows, length):
    span_rows = find_repeated_spans(make_documents_df(spark, rows), length).collect()
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in span_rows
    ]


def make_overlapping_texts(count):
    """Build texts from overlapping substrings of one source, with unordered IDs that include negative values."""
    rng = random.Random(count)
    source = generate_prose(5, 700)
    excerpts = [
        source[start : start + rng.randrange(30, 200)]
        for start in rng.choices(range(len(source)), k=count)
    ]
    texts = [
        rng.choice(["", "é", " "]).join(rng.choices(excerpts, k=rng.randrange(4)))
        for _ in range(count)
    ]
    return list(zip(rng.sample(range(-count, count), count), texts))


@pytest.mark.parametrize("length", [50, 13])
def test_removed_spans_match_brute_force(large, length):
    rows = make_overlapping_texts(200) + make_edge_case_rows()
    assert sort_rows(compute_actual_removals(large, rows, length)) == sort_rows(
        compute_reference_removals(rows, length)
    )


def test_hot_key_redistribution_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "_HOT_SAMPLE_RATE", 1.0)
    shared_passage = generate_prose(6, 14)
    rows = [
        (
            seed,
            f"{generate_prose(seed, 9)} {shared_passage} {generate_prose(-seed - 7, 9)}",
        )
        for seed in range(300)
    ]
    assert len(repeated_passages._estimate_hot_keys(make_documents_df(spark, rows), 50))
    assert sort_rows(compute_actual_removals(spark, rows, 50)) == sort_rows(
        compute_reference_removals(rows, 50)
    )


def test_drop_repeated_passages_preserves_schema_and_utf8_boundaries(spark):
    passage = "x" * 60
    # é and è share their first UTF-8 byte, so the repeated span ends mid-character.
    rows = [
        (1, f"{passage}é"),
        (2, f"a{passage}èb"),
        (3, f"{passage}é"),
        (4, None),
        (5, ""),
        (6, "x" * 49),
    ]
    documents_df = make_documents_df(spark, rows).selectExpr("*", "-1L AS n_chars")
    deduplicated_df = drop_repeated_passages(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert sort_rows(
        deduplicated_df.select("doc_id", "text", "n_chars", "cut").collect()
    ) == [
        (1, f"{passage}é", -1, "extra"),
        (2, "ab", 2, "extra"),
        (4, None, -1, "extra"),
        (5, "", -1, "extra"),
        (6, "x" * 49, -1, "extra"),
    ]
