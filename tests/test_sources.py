"""Tests for reading and writing files on disk, using synthetic data that is partly malformed on purpose."""

import json
import random
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from playmart.plans.catalog import land_catalog, read_keyed_json
from playmart.plans.catalog_quality import audit_csv_edition, profile_catalog
from playmart.plans.enrichment import score_responses
from playmart.sources.csv_files import (
    read_untrusted_csv,
    read_inferred_csv,
    read_trusted_csv,
    write_csv_tables,
)
from playmart.storage.tables import create_small_df
from playmart.warehouse.schema import TABLES
from tests.comparison import assert_rows_equal, collect_rows
from tests.conftest import new_session_with_settings
from tests.inputs import TEXTS, make_response_payload, write_inputs


def test_csv_round_trip_is_lossless_and_overwrites_existing_output(spark, tmp_path):
    rng = random.Random(3)
    fuzz_texts = [
        "".join(rng.choices(',"\\\r\n\t #a\0﻿ ', k=rng.randrange(1, 6)))
        for _ in range(3000)
    ]
    texts = [text for text in TEXTS if text != ""] + fuzz_texts
    rows = {
        "dim_games": [(key, text, None, texts[-key]) for key, text in enumerate(texts)],
        "dim_genres": list(enumerate(texts)),
        "dim_date": [
            (1, date(1582, 10, 10), 1, 1, 1),
            (2, date(1, 1, 1), None, None, None),
            (3, None, 0, 0, 0),
        ],
        "fact_achievements": [(2**63 - 1, 1e-7), (-1, 0.35000000000000003), (0, None)],
    }
    tables = {
        name: create_small_df(spark, rows[name], TABLES[name].ddl) for name in rows
    }
    for _ in range(2):
        write_csv_tables(spark, tables, str(tmp_path))
    for name in rows:
        assert_rows_equal(
            read_trusted_csv(spark, str(tmp_path), TABLES[name]), rows[name]
        )
        assert_rows_equal(
            read_untrusted_csv(spark, str(tmp_path / name), TABLES[name]),
            [(*row, False) for row in rows[name]],
        )


def test_untrusted_csv_columns_are_matched_by_name(spark, tmp_path):
    path = tmp_path / "games.csv"
    path.write_bytes(
        b'name,required_age,game_id\r\nNA,18.0,1\r\n"a,""b""",,2\r\nOld,x,3\r\nShort,4\r\nLong,0,5,6\r\n'
    )
    rows = collect_rows(read_untrusted_csv(spark, str(path), TABLES["dim_games"]))
    assert rows[:3] == [
        (1, "NA", 18, None, False),
        (2, 'a,"b"', None, None, False),
        (3, "Old", None, None, True),
    ]
    assert [row[-1] for row in rows[3:]] == [True, True]
    with pytest.raises(ValueError, match="required_age"):
        read_untrusted_csv(spark, str(path), TABLES["fact_achievements"])


def test_csv_reader_infers_schema_and_raises_on_missing_file(spark, tmp_path):
    (tmp_path / "any.csv").write_text(
        'id,date_id,note\n5000000000,17.0,"two\nlines"\n1,,NA\n'
    )
    df = read_inferred_csv(spark, str(tmp_path / "any.csv"))
    assert df.dtypes == [("id", "bigint"), ("date_id", "double"), ("note", "string")]
    assert collect_rows(df) == [(5_000_000_000, 17.0, "two\nlines"), (1, None, "NA")]
    with pytest.raises(AnalysisException):
        read_inferred_csv(spark, str(tmp_path / "absent.csv"))


def test_json_files_are_read_in_path_order(spark, empty_dir, tmp_path):
    (tmp_path / "b.json").write_text('{"1": {"name": "later"}, "2": {}}')
    (tmp_path / "a.json").write_text(
        '{\n"9": {},\n"1": {"name": "earlier"}}', encoding="utf-8-sig"
    )
    games_df = read_keyed_json(spark, empty_dir, json_path=str(tmp_path))
    assert_rows_equal(
        games_df.select("source_pos", "game_id", "name"),
        [(1, 9, None), (2, 1, "later"), (3, 2, None)],
    )


def test_json_lines_order_is_preserved_across_input_splits(spark, empty_dir, tmp_path):
    ids = random.Random(5).sample(range(1000), 400)
    (tmp_path / "games.jsonl").write_text(
        "".join(json.dumps({game_id: {"name": "x"}}) + "\n" for game_id in ids)
    )
    small_split_session = new_session_with_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "1000"}
    )
    games_df = read_keyed_json(
        small_split_session, empty_dir, json_path=str(tmp_path / "games.jsonl")
    )
    assert_rows_equal(games_df.select("source_pos", "game_id"), enumerate(ids, start=1))


def test_unreadable_documents_and_entries_are_quarantined(spark, tmp_path):
    bodies = ['{"1": {"genres": ["A", null]}, "x": {}, "2": 7}', '{"3": {', None, "{}"]
    data_dir = write_inputs(
        tmp_path / "in",
        catalog_files=[{"file_id": i, "body": body} for i, body in enumerate(bodies)],
    )
    read_keyed_json(spark, data_dir, str(tmp_path))
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "catalog")).select("game_id", "genres")
    ) == [(1, ["A", None])]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "catalog_quarantine")),
        [
            (0, "x", "{}", "key_is_no_id"),
            (0, "2", "7", "record_is_no_object"),
            (1, None, '{"3": {', "unreadable_document"),
            (2, None, None, "unreadable_document"),
        ],
    )


def test_malformed_catalog_csv_records_are_quarantined(spark, tmp_path):
    lines = ["1,Fine,,0,1.5,,", "1,Too few", "Shifted,1,,0,1.5,,"]
    data_dir = write_inputs(
        tmp_path / "in",
        catalog_csv=[{"line_id": i, "csv_text": line} for i, line in enumerate(lines)],
    )
    audit_csv_edition(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "csv_quarantine")),
        [(1, lines[1], "malformed"), (2, lines[2], "shifted")],
    )


def test_rejects_json_with_trailing_content_and_string_encoded_records(spark, tmp_path):
    bodies = [
        '{"1":{"name":"x"}}],"z":[0',
        r'{"\u0034": "{}", "5": "\u007b}", "\u0036": {}, "6": {"name": "last"}}',
    ]
    data_dir = write_inputs(
        tmp_path,
        catalog_files=[{"file_id": i, "body": body} for i, body in enumerate(bodies)],
        api_responses=[
            {
                "response_id": 1,
                "game_id": 1,
                "status": 200,
                "body": make_response_payload({"percent": 50}) + '],"z":[0',
            }
        ],
    )
    assert_rows_equal(
        read_keyed_json(spark, data_dir).select("game_id", "name"), [(6, "last")]
    )
    assert_rows_equal(score_responses(spark, data_dir).select("avg_ach_pct"), [(0.0,)])


def test_landed_json_preserves_all_fields_and_can_be_profiled(spark, tmp_path):
    (tmp_path / "games.json").write_text(
        '{"7": {"name": "A", "positive": "12", "notes": "n"}, "3": {"negative": 4}}'
    )
    landed_df = land_catalog(
        spark, str(tmp_path), str(tmp_path / "landing"), str(tmp_path / "games.json")
    )
    actual_df = landed_df.select(
        "game_id", "source_pos", "positive", "negative", "notes"
    )
    assert_rows_equal(actual_df, [(7, 1, 12, None, "n"), (3, 2, None, 4, None)])
    assert len(landed_df.columns) == 22
    profiled_columns = {
        row.column_name
        for row in profile_catalog(spark, str(tmp_path / "landing")).collect()
    }
    assert profiled_columns >= set(landed_df.columns[2:])
