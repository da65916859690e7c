"""Tests for streaming jobs with out-of-order input, duplicate records, and crashes before a batch commits."""

import os
import sys
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from playmart.crosscheck import build_sql
from playmart.streaming import games, players
from playmart.streaming.runner import run_stream
from tests.comparison import assert_matches_sql, assert_rows_equal, fetch_sql_rows
from tests.failures import Stopped
from tests.inputs import make_edge_case_tables, write_inputs

OLD_TIMESTAMP = 1_000_000_000

# Maps each job to its source tables and, if it has a quarantine table, that table's name,
# the column to check, and SQL for the column's expected values.
STREAMS = {
    games.stream_catalog_files: (
        ["catalog_files"],
        "live_games_quarantine",
        "file_id",
        "SELECT file_id FROM catalog_files WHERE json_type(if(json_valid(body), body, NULL)) IS DISTINCT FROM 'OBJECT'",
    ),
    games.stream_achievement_scores: (
        ["api_responses"],
        "live_achievements_quarantine",
        "response_id",
        """SELECT DISTINCT response_id FROM api_responses ANTI JOIN raw_games USING (game_id)
           WHERE status IS DISTINCT FROM 429""",
    ),
    players.stream_land_player_counts: (
        ["player_counts"],
        "readings_quarantine",
        "reading_id",
        """SELECT DISTINCT reading_id FROM player_counts LEFT JOIN raw_games USING (game_id)
           WHERE source_pos IS NULL OR coalesce(player_count, -1) < 0""",
    ),
    games.stream_genre_totals: (["game_updates"],),
    players.stream_sliding_peaks: (["player_counts"],),
    players.stream_busy_periods: (["player_counts"],),
    players.stream_hourly_price_players: (["player_counts", "game_updates"],),
}


def stop_after_second_batch(stream, handle, *arguments):
    """Crash after the second batch is written but before its checkpoint commit, so a restart replays it."""

    def handle_then_crash(batch_df, batch_id):
        handle(batch_df, batch_id)
        if batch_id == 1:
            raise Stopped("after the batch")

    run_stream(stream, handle_then_crash, *arguments)


@pytest.mark.parametrize("job", STREAMS)
def test_output_is_unaffected_by_batching_duplicates_and_restart(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    (first_source, *other_sources), *quarantine_spec = STREAMS[job]
    tables = make_edge_case_tables()
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    data_dir = write_inputs(
        input_dir,
        raw_games=tables["raw_games"],
        **{first_source: tables[first_source][::3]},
    )
    write_inputs(
        input_dir,
        "part-1",
        **{source: tables[source][::2] for source in (first_source, *other_sources)},
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="after the batch"
    ):
        patch.setattr(
            sys.modules[job.__module__], "run_stream", stop_after_second_batch
        )
        job(spark, data_dir, str(output_dir), files_per_batch=1)

    write_inputs(
        input_dir,
        "part-2",
        **{source: tables[source][1::2] for source in (first_source, *other_sources)},
    )
    for late_file in input_dir.glob("*/part-2.parquet"):
        os.utime(late_file, (OLD_TIMESTAMP, OLD_TIMESTAMP))
    assert_matches_sql(
        job(spark, data_dir, str(output_dir)), odd_dir, build_sql(job.__name__)
    )
    if quarantine_spec:
        table_name, column, query = quarantine_spec
        quarantine_df = spark.read.parquet(str(output_dir / table_name))
        documents_df = (
            quarantine_df.where("key IS NULL")
            if "key" in quarantine_df.columns
            else quarantine_df
        )
        assert_rows_equal(documents_df.select(column), fetch_sql_rows(odd_dir, query))


def test_polling_stream_ingests_new_files_until_stopped(spark, odd_dir, tmp_path):
    readings = make_edge_case_tables()["player_counts"]
    input_dir = tmp_path / "in"
    data_dir = write_inputs(input_dir, player_counts=readings[::2])
    write_inputs(tmp_path / "later", player_counts=readings[1::2])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            players.stream_sliding_peaks, spark, data_dir, poll_seconds=1
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            new_file = input_dir / "player_counts.parquet/part-1.parquet"
            new_file.hardlink_to(
                tmp_path / "later/player_counts.parquet/part-0.parquet"
            )
            query.processAllAvailable()
            # The previous call may have returned after a poll that started before the file arrived.
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), odd_dir, build_sql("stream_sliding_peaks"))
