"""Tests for the nightly refresh: output, crash recovery, reruns, and invalid input."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter

from playmart.plans.catalog import CorruptDownloadError
from playmart.plans.enrichment import load_recorded_service
from playmart.plans.refresh import STAGES, Download, refresh_all, refresh_warehouse
from playmart.storage import files
from playmart.warehouse.validation import InvalidExportError
from tests import small_store
from tests.comparison import assert_rows_equal, collect_rows
from tests.failures import Stopped, crash_on_nth_call
from tests.inputs import write_inputs


class CountingService:
    batch_size = None

    def __init__(self, service):
        self.service, self.asked = service, []

    def answer(self, requests_df):
        self.asked += [row.game_id for row in requests_df.collect()]
        return self.service.answer(requests_df)


@pytest.fixture
def store(tmp_path):
    return write_inputs(tmp_path / "inputs", **small_store.INPUTS)


@pytest.fixture
def service(spark, store):
    return CountingService(load_recorded_service(spark, store))


@pytest.fixture
def refresh(spark, store, service, tmp_path):
    def run_refresh(data_dir=store, download=None, **options):
        download = download or Download.at(spark, data_dir)
        return refresh_warehouse(
            spark,
            download,
            service,
            str(tmp_path / "out"),
            top=small_store.TOP,
            **options,
        )

    return run_refresh


def assert_matches_small_store(warehouse):
    for name, rows in small_store.EXPECTED_TABLES.items():
        assert_rows_equal(warehouse.read(name), rows)


def test_json_refresh_builds_expected_warehouse_visible_to_new_sessions(
    spark, store, tmp_path
):
    (tmp_path / "games.json").write_text(small_store.DOCUMENT)
    result_df = refresh_all(
        spark,
        store,
        str(tmp_path / "it's out"),
        str(tmp_path / "games.json"),
        "shop",
        top=small_store.TOP,
    )
    assert (
        collect_rows(result_df)
        == collect_rows(spark.sql("SELECT * FROM genre_view"))
        == small_store.EXPECTED_RANKINGS["genre_view"]
    )

    client_session = spark.newSession()
    for name, rows in small_store.EXPECTED_TABLES.items():
        assert_rows_equal(client_session.table(f"shop.{name}"), rows)
    assert_rows_equal(
        client_session.table("shop.dashboard_view"), small_store.EXPECTED_DASHBOARD
    )
    for name, rows in small_store.EXPECTED_RANKINGS.items():
        assert collect_rows(client_session.sql(f"SELECT * FROM shop.{name}")) == rows


def test_recovers_from_crashes_after_each_stage_and_during_load(
    refresh, service, monkeypatch
):
    for stage in STAGES:
        if stage == "load_dimensions":
            with monkeypatch.context() as patch, pytest.raises(Stopped):
                crash_on_nth_call(patch, DataFrameWriter, "insertInto", 3)
                refresh()
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            crash_on_nth_call(
                patch, files, "touch", 1, when=lambda _, path: path.endswith(stage)
            )
            refresh()
    assert_matches_small_store(refresh())
    assert sorted(service.asked) == [10, 20, 30, 60]


def test_resumes_without_rereading_source_after_catalog_tables_are_dropped(
    spark, refresh, store, service
):
    partial_warehouse = refresh(stop_after="load_dimensions")
    assert partial_warehouse.read("dim_games").count() == 6
    assert partial_warehouse.read("bridge_game_genres").isEmpty()
    for table in spark.catalog.listTables(partial_warehouse.database):
        if table.tableType == "EXTERNAL":
            spark.sql(f"DROP TABLE {partial_warehouse.database}.{table.name}")
    assert_matches_small_store(
        refresh(download=replace(Download.at(spark, store), read=None))
    )
    assert sorted(service.asked) == [10, 20, 30, 60]


def test_changed_download_starts_new_run(refresh, tmp_path):
    write_inputs(
        tmp_path / "nightly",
        catalog_files=[{"file_id": 1, "body": '{"7": {"genres": ["Yesterday"]}}'}],
    )
    refresh(str(tmp_path / "nightly"), stop_after="stage_catalog")
    assert_matches_small_store(
        refresh(write_inputs(tmp_path / "nightly", **small_store.INPUTS))
    )


def test_truncated_download_is_quarantined_and_warehouse_is_unchanged(
    spark, refresh, store, tmp_path
):
    warehouse = refresh()
    (tmp_path / "games.json").write_text(small_store.DOCUMENT[:300])
    with pytest.raises(CorruptDownloadError):
        refresh_all(spark, store, str(tmp_path / "out"), str(tmp_path / "games.json"))
    quarantine_df = spark.read.parquet(str(tmp_path / "out/catalog_quarantine"))
    assert_rows_equal(
        quarantine_df.select("text", "reason"),
        [(small_store.DOCUMENT[:300], "unreadable_document")],
    )
    assert_matches_small_store(warehouse)


def test_overwrites_existing_tables_only_when_validation_passes(refresh, tmp_path):
    refresh(
        write_inputs(
            tmp_path / "other",
            catalog_files=[{"file_id": 1, "body": '{"7": {"genres": ["Old"]}}'}],
        )
    )
    assert_matches_small_store(refresh())

    warehouse = refresh(stop_after="stage_achievements")
    (tmp_path / "out/staging/bridge_game_genres/stray.csv").write_text(
        "game_id,genre_id\n30,99\n"
    )
    with pytest.raises(InvalidExportError) as exc_info:
        refresh()
    assert exc_info.value.problems == {"bridge_game_genres": {"unknown_genre_id": 1}}
    assert_matches_small_store(warehouse)
    assert (tmp_path / "out/runs/3/closed").exists()


def test_start_over_discards_incomplete_run(refresh, service):
    refresh(stop_after="look_up")
    assert_matches_small_store(refresh(start_over=True))
    assert len(service.asked) == 2 * small_store.TOP


def test_rejects_unknown_stage(refresh):
    with pytest.raises(ValueError, match="none of the stages"):
        refresh(stop_after="lunch")
