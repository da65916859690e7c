"""Run the jobs on full sample tables and compare the results with reference implementations."""

import hashlib
import os
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from playmart.cli import build_parser
from playmart.crosscheck import build_sql
from playmart.llm import queries
from tests.comparison import assert_rows_equal, collect_rows
from tests.failures import simulate_executor_loss
from tests.llm.test_language_model import compute_reference_scores
from tests.llm.test_repeated_passages import compute_reference_removals
from tests.llm.test_simhash import compute_reference_groups


@pytest.fixture(scope="module")
def data_dir(sample_dir):
    return str(Path(sample_dir).with_name("sf0.001"))


@pytest.fixture(scope="module")
def rows(data_dir):
    return collect_rows(
        pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    )


def test_simhash_components(spark, data_dir, rows):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in compute_reference_groups(rows)
    ]
    assert_rows_equal(queries.simhash_components(spark, data_dir), expected)


def test_repeated_bytes(spark, data_dir, rows):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in compute_reference_removals(rows, 50)
    ]
    assert_rows_equal(queries.repeated_bytes(spark, data_dir), expected)


def test_language_model_scores(spark, data_dir, rows):
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows}
    scores = compute_reference_scores(
        [row for row in rows if not held_out[row[0]]], rows, 5
    )
    expected = [(doc_id, held_out[doc_id], *metrics) for doc_id, *metrics in scores]
    assert_rows_equal(
        queries.language_model_scores(spark, data_dir).drop("bits_per_byte"), expected
    )


def test_packed_pieces(spark, data_dir, rows):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for doc_id, text in rows
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert all(
        zlib.crc32(ids[row.doc_id][row.start :][: row.length]) == row.ids_crc32
        for row in pieces
    )
    assert sum(row.length for row in pieces) == sum(map(len, ids.values()))
    assert (
        len({row.sequence_id for row in pieces})
        <= sum(row.length for row in pieces) // 4096 + 2
    )


def test_nearest_embeddings(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'"
        )
        expected = connection.sql(build_sql("nearest_embeddings")).fetchall()
    assert expected
    assert_rows_equal(queries.nearest_embeddings(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "job", [queries.repeated_bytes, queries.quality_selection, queries.packed_pieces]
)
def test_executor_loss_after_each_write_does_not_change_results(
    spark, data_dir, monkeypatch, job
):
    expected = collect_rows(job(spark, data_dir))
    original_write = DataFrameWriter.parquet

    def write_with_executor_loss(*args, **kwargs):
        original_write(*args, **kwargs)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
    result = job(spark, data_dir)
    for _ in range(2):
        assert_rows_equal(result, expected)
        simulate_executor_loss(spark)


def test_jobs_are_exposed_as_cli_commands():
    parser = build_parser({job.__name__: job for job in queries.JOBS})
    assert (
        parser.parse_args(
            ["packed_pieces", "in", "--tokenizer-dir", "files"]
        ).tokenizer_dir
        == "files"
    )
