import os
from collections import Counter, defaultdict
from pathlib import Path
from uuid import uuid4

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmart.llm.packing import assemble_sequences, pack_pieces, plan_patterns
from playmart.llm.token_pieces import _Encoder, token_pieces
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    generate_prose,
)


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12) | st.integers(1, 5)))
def test_patterns_cover_length_histogram_exactly(histogram):
    packed_counts = Counter()
    patterns = plan_patterns(histogram, 64)
    for pattern, num_sequences in patterns:
        assert 0 < sum(length * repeats for length, repeats in pattern) <= 64
        for length, repeats in pattern:
            packed_counts[length] += repeats * num_sequences
    assert packed_counts == histogram
    assert len(patterns) <= 3 * len(histogram)


def test_fills_shortest_pack_first():
    assert plan_patterns({8: 1, 6: 1, 2: 1}, 10) == [
        (((8, 1),), 1),
        (((6, 1), (2, 1)), 1),
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(large, name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    edge_case_texts = [
        "it's  <|endoftext|> <|ENDOFTEXT|>x",
        "e ́ é ΟΔΟΣ ΟΔΟΣ. 12,5 x\x85y\x1fz",
    ]
    rows = [
        *enumerate(edge_case_texts),
        *((seed, generate_prose(seed, seed)) for seed in range(2, 150)),
        *make_edge_case_rows(),
    ]
    packed = pack_pieces(
        token_pieces(make_documents_df(large, rows), path, 2, 256), 256
    )
    pieces = packed.collect()
    sequences = assemble_sequences(packed, 256, pad_id=7).collect()
    sequence_tokens = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequences
    }
    assert sorted(sequence_tokens) == list(range(len(sequence_tokens))) and {
        len(ids) for ids in sequence_tokens.values()
    } == {256}

    tokenizer = Tokenizer.from_file(path)
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, start, len(ids), ids[start : start + 256])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 256)
    ]
    actual = [
        (
            row.doc_id,
            row.start,
            row.doc_tokens,
            sequence_tokens[row.sequence_id][row.offset :][: row.length],
        )
        for row in pieces
    ]
    assert sort_rows(actual) == sort_rows(expected)

    unpadded_lengths = defaultdict(int)
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == unpadded_lengths[row.sequence_id]
        unpadded_lengths[row.sequence_id] += row.length
    assert all(
        set(sequence_tokens[sequence_id][length:]) <= {7}
        for sequence_id, length in unpadded_lengths.items()
    )
    assert sum(unpadded_lengths.values()) > 0.99 * 256 * len(sequence_tokens)


def test_tokenizer_is_loaded_once_per_worker(spark, monkeypatch, tmp_path):
    def encoder_spy(tokenizer):
        (
            tmp_path
            / f"{os.getpid()}.{vars(tokenizer).setdefault('mark', uuid4().hex)}"
        ).touch()
        return _Encoder(tokenizer)

    monkeypatch.setattr("playmart.llm.token_pieces._Encoder", encoder_spy)
    num_tasks = 8 * spark.sparkContext.defaultParallelism
    documents = spark.range(num_tasks, numPartitions=num_tasks).selectExpr(
        "id AS doc_id", "'one two' AS text"
    )
    pieces = token_pieces(
        documents, str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), 2, 256
    )
    assert len(pieces.collect()) == num_tasks
    assert set(
        Counter(marker_file.stem for marker_file in tmp_path.iterdir()).values()
    ) == {1}


def test_equal_length_pieces_fill_sequences_completely(large):
    pieces = large.range(3000).selectExpr(
        "id doc_id", "0 start", "100 length", "'mine' rank", "9 AS offset"
    )
    packed = pack_pieces(pieces, 1000).select("sequence_id", "offset", "rank").collect()
    assert sorted(packed) == [
        (sequence_id, offset, "mine")
        for sequence_id in range(300)
        for offset in range(0, 1000, 100)
    ]


@pytest.mark.parametrize("length", ["0", "11", "CAST(NULL AS int)"])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_pieces(
            spark.range(1).selectExpr(
                "id AS doc_id", "0 AS start", f"{length} AS length"
            ),
            10,
        )
