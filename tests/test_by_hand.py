"""Test reports against hand-computed results for small synthetic datasets."""

from datetime import date, timedelta

import pytest

from playmart.plans import export_checks
from playmart.plans.lookup_reports import lookup_retry_queue
from playmart.plans.market import dashboard_cube
from playmart.plans.pricing import players_at_price, price_history, sale_uplift
from tests.comparison import assert_rows_equal
from tests.inputs import START, make_staging_tables, write_inputs


def hour(offset):
    return START + timedelta(hours=offset)


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    """Write two staged exports. Genres are records 1-7 of their input table; other rows are records 1-10 of theirs."""
    first_export = {
        "dim_genres": [
            "Action,1",
            "Action,2",
            "action,1.0",
            ",3",
            "NA,x",
            "Lost,4,extra",
        ],
        "dim_games": ["17,A,0,", "18,B,1.5,", None],
        "bridge_game_genres": ["17,1", "17.0,1", "17,4", ",1", "99,2"],
    }
    second_export = {"dim_genres": ["Action,5"], "bridge_game_genres": ["18,5", "18,1"]}
    return write_inputs(
        tmp_path_factory.mktemp("exports"),
        **make_staging_tables(first_export, second_export)
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    {
        export_checks.check_staged_types: [
            (1, "dim_genres", 5, "genre_id", "x"),
            (1, "dim_genres", 6, "*", "Lost,4,extra"),
            (1, "dim_games", 2, "required_age", "1.5"),
            (1, "dim_games", 3, "*", None),
        ],
        export_checks.check_primary_keys: [
            (1, "dim_genres", "1", "repeated", 2),
            (1, "dim_genres", "null", "null_key", 1),
            (1, "bridge_game_genres", "17,1", "repeated", 2),
            (1, "bridge_game_genres", "null,1", "null_key", 1),
        ],
        export_checks.check_unique_names: [(1, "dim_genres", "Action", 2, 1)],
        export_checks.check_not_null: [
            (1, "dim_genres", 4, "genre_name"),
            (1, "dim_genres", 5, "genre_id"),
            (1, "bridge_game_genres", 7, "game_id"),
        ],
        export_checks.check_foreign_keys: [
            (1, "bridge_game_genres", 6, "genre_id", "dim_genres", 4),
            (1, "bridge_game_genres", 8, "game_id", "dim_games", 99),
            (2, "bridge_game_genres", 10, "genre_id", "dim_genres", 1),
        ],
    }.items(),
)
def test_export_checks(spark, exports, job, expected):
    assert_rows_equal(job(spark, exports), expected)


@pytest.fixture(scope="module")
def feeds(tmp_path_factory):
    """Write feeds where game 1 is discounted at hours 10 and 20, returns to full price at 30 and is delisted at 50."""
    updates = rows(
        "update_id game_id changed_at delisted price discount",
        (9, 1, hour(10), False, 8.0, 20.0),
        (9, 1, hour(10), False, 8.0, 20.0),
        (2, 1, hour(20), True, None, None),
        (3, 1, hour(20), False, 5.0, 50.0),
        (4, 1, hour(30), False, 10.0, None),
        (5, 1, hour(40), False, 10.0, None),
        (6, 1, hour(50), True, None, None),
        (7, 1, hour(60), False, 8.0, 20.0),
    )
    readings = rows(
        "reading_id game_id observed_at player_count",
        (1, 1, hour(-159), 999),
        (2, 1, hour(-158), 10),
        (3, 1, hour(10), 20),
        (3, 1, hour(10), 20),
        (4, 1, hour(25), 40),
        (5, 1, hour(26), -1),
        (6, 1, hour(30), 7),
        (7, 1, hour(55), 0),
        (8, 2, hour(1), 3),
    )
    games = rows("game_id source_pos price discount", (1, 1, 10.0, 0.0))
    return write_inputs(
        tmp_path_factory.mktemp("feeds"),
        raw_games=games,
        game_updates=updates,
        player_counts=readings,
    )


def test_price_history(large, feeds):
    assert_rows_equal(
        price_history(large, feeds),
        [
            (1, 1, hour(10), hour(20), False, 8.0, 20.0),
            (1, 2, hour(20), hour(30), False, 5.0, 50.0),
            (1, 3, hour(30), hour(50), False, 10.0, None),
            (1, 4, hour(50), hour(60), True, None, None),
            (1, 5, hour(60), None, False, 8.0, 20.0),
        ],
    )


def test_players_at_price(large, feeds):
    assert_rows_equal(
        players_at_price(large, feeds),
        [
            (1, 1, hour(-159), 999, "catalog", 10.0, 0.0),
            (2, 1, hour(-158), 10, "catalog", 10.0, 0.0),
            (3, 1, hour(10), 20, "update", 8.0, 20.0),
            (4, 1, hour(25), 40, "update", 5.0, 50.0),
            (6, 1, hour(30), 7, "update", 10.0, None),
            (7, 1, hour(55), 0, "delisted", None, None),
            (8, 2, hour(1), 3, "none", None, None),
        ],
    )


def test_sale_uplift(large, feeds):
    expected = [
        (1, hour(10), hour(30), 50.0, 10.0, 30.0, 3.0),
        (1, hour(60), None, 20.0, 16.75, None, None),
    ]
    assert_rows_equal(sale_uplift(large, feeds), expected)


def test_dashboard_cube_counts_each_game_once_per_group(spark, tmp_path):
    games = rows(
        "game_id source_pos genres publishers release_date price peak_ccu",
        (1, 1, ["A", "B", "A"], ["P", "Q"], "2020-01-01", 4.0, None),
        (2, 2, ["A"], ["P"], "soon", None, 6),
    )
    game1_metrics = (1, 4.0, None)
    game2_metrics = (1, None, 6)
    combined_metrics = (2, 4.0, 6)
    by_genre_and_year = [
        (0, "A", 2020, game1_metrics),
        (0, "A", None, game2_metrics),
        (0, "B", 2020, game1_metrics),
        (1, "A", None, combined_metrics),
        (1, "B", None, game1_metrics),
        (4, None, 2020, game1_metrics),
        (4, None, None, game2_metrics),
        (5, None, None, combined_metrics),
    ]
    expected = [
        (grouping_id + publisher_bit, genre, publisher, year, *metrics)
        for grouping_id, genre, year, metrics in by_genre_and_year
        for publisher_bit, publisher in [(0, "P"), (2, None)]
    ]
    assert_rows_equal(
        dashboard_cube(spark, write_inputs(tmp_path, raw_games=games)), expected
    )


def test_retry_queue_contains_games_whose_latest_lookups_failed(spark, tmp_path):
    games = rows(
        "game_id source_pos peak_ccu", (1, 1, None), (2, 2, 5), (3, 3, 9), (4, 4, 9)
    )
    responses = rows(
        "response_id game_id fetched_at status",
        (1, 1, hour(1), 500),
        (2, 1, hour(2), 200),
        (4, 1, hour(3), 429),
        (4, 1, hour(3), 429),
        (3, 1, hour(4), None),
        (5, 2, hour(1), 503),
        (6, 3, hour(1), 429),
        (7, 3, hour(1), 403),
        (8, 99, hour(1), 500),
    )
    queue_df = lookup_retry_queue(
        spark, write_inputs(tmp_path, raw_games=games, api_responses=responses)
    )
    assert_rows_equal(queue_df, [(2, 1, 1, hour(1), 503), (1, 2, 2, hour(3), None)])
