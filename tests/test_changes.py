"""Test repeated runs of incremental jobs against the same output directory."""

import pytest

from playmart.crosscheck import build_sql
from playmart.plans.audience import daily_player_stats
from playmart.plans.changes import (
    backfill_genre_totals,
    extend_developer_keys,
    genre_links,
    sync_genre_bridge,
    upsert_achievement_scores,
    upsert_game_statistics,
)
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    fetch_sql_rows,
)
from tests.inputs import make_edge_case_tables, write_inputs


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (upsert_game_statistics, "game_updates"),
        (upsert_achievement_scores, "api_responses"),
    ],
)
def test_upsert_handles_out_of_order_and_replayed_batches(
    spark, odd_dir, tmp_path, job, feed
):
    tables = make_edge_case_tables()
    for batch in (1, 0, 1):
        data_dir = write_inputs(
            tmp_path / f"in{batch}",
            raw_games=tables["raw_games"],
            **{feed: tables[feed][batch::2]},
        )
        result_df = job(spark, data_dir, str(tmp_path / "out"))
    assert_matches_sql(result_df, odd_dir, build_sql(job.__name__))


def test_sync_genre_bridge_persists_links_and_is_idempotent(spark, odd_dir, tmp_path):
    tables = make_edge_case_tables()
    partial_dir = write_inputs(
        tmp_path / "in",
        raw_games=tables["raw_games"],
        game_updates=tables["game_updates"][::3],
    )
    assert not sync_genre_bridge(spark, partial_dir, str(tmp_path)).isEmpty()
    assert not sync_genre_bridge(spark, odd_dir, str(tmp_path)).isEmpty()
    assert sync_genre_bridge(spark, odd_dir, str(tmp_path)).isEmpty()
    assert sync_genre_bridge(spark, partial_dir, str(tmp_path)).isEmpty()
    stored_df = (
        genre_links(spark, str(tmp_path))
        .read()
        .where("linked")
        .select("game_id", "genre_name")
    )
    assert_rows_equal(
        stored_df,
        fetch_sql_rows(
            odd_dir, "SELECT game_id, unnest(genres) FROM {games}", games="listed_games"
        ),
    )


def test_extend_developer_keys_is_idempotent(spark, odd_dir, tmp_path):
    initial_rows = collect_rows(extend_developer_keys(spark, odd_dir, str(tmp_path)))
    assert any(is_new for _, _, is_new, _ in initial_rows)
    rerun_df = extend_developer_keys(spark, odd_dir, str(tmp_path))
    assert_rows_equal(
        rerun_df,
        [(key, name, False, game_count) for key, name, _, game_count in initial_rows],
    )


@pytest.mark.parametrize("job", [daily_player_stats, backfill_genre_totals])
def test_rerunning_a_day_overwrites_only_its_partition(spark, odd_dir, tmp_path, job):
    job(spark, odd_dir, str(tmp_path))
    initial_files = set(tmp_path.glob("*/*/*.parquet"))
    assert_matches_sql(
        job(spark, odd_dir, str(tmp_path), day="2025-03-05"),
        odd_dir,
        build_sql(job.__name__),
    )
    changed_files = initial_files ^ set(tmp_path.glob("*/*/*.parquet"))
    assert {path.parent.name.partition("=")[2] for path in changed_files} == {
        "2025-03-05"
    }
