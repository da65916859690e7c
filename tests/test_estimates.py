"""Test that sketch estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from playmart.plans.estimates import (
    approx_developers_per_genre,
    approx_games_on_sale,
    approx_player_quantiles,
)
from tests.comparison import collect_rows, fetch_sql_rows
from tests.inputs import START, write_inputs


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write inputs with high enough cardinality to push the sketches from exact into estimation mode."""
    games = [
        {"game_id": n, "source_pos": n, "developers": [f"Studio {n}", f"Team {n // 3}"]}
        for n in range(30_000)
    ]
    updates = [
        {
            "update_id": n,
            "game_id": n % 50_000,
            "changed_at": START + timedelta(days=n % 9),
            "delisted": False,
            "discount": 5.0,
        }
        for n in range(90_000)
    ]
    readings = [
        {
            "reading_id": n,
            "game_id": n % 9,
            "observed_at": START,
            "player_count": n * n % 99_991,
        }
        for n in range(90_000)
    ]
    return write_inputs(
        tmp_path_factory.mktemp("crowded"),
        raw_games=games,
        game_updates=updates,
        player_counts=readings,
    )


@pytest.fixture(params=["odd_dir", "crowded_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_estimate(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_developers_per_genre(spark, data_dir):
    query = """SELECT genre_name, year(release_date), count(DISTINCT game_id),
                      count(DISTINCT nullif(developer, 'Unknown'))
               FROM (SELECT *, unnest(developers) AS developer FROM {games}) GROUP BY ALL"""
    expected = {
        (genre, year): (game_count, approx_estimate(developer_count))
        for genre, year, game_count, developer_count in fetch_sql_rows(
            data_dir, query, games="game_genres"
        )
    }
    assert {
        row[:2]: row[2:]
        for row in collect_rows(approx_developers_per_genre(spark, data_dir))
    } == expected


def test_games_on_sale(spark, data_dir):
    query = "SELECT changed_at::DATE, list(game_id) FROM game_updates WHERE NOT delisted AND discount > 0 GROUP BY 1"
    daily_ids = {
        day: set(game_ids) for day, game_ids in fetch_sql_rows(data_dir, query)
    }
    rolling_7d_ids = {
        day: set().union(*(daily_ids.get(day - timedelta(lag), ()) for lag in range(7)))
        for day in daily_ids
    }
    expected = {
        day: (
            approx_estimate(len(daily_ids[day])),
            approx_estimate(len(rolling_7d_ids[day])),
        )
        for day in daily_ids
    }
    assert {
        row[0]: row[1:] for row in collect_rows(approx_games_on_sale(spark, data_dir))
    } == expected


def test_player_quantiles(large, data_dir):
    query = """SELECT genre_name, list(player_count ORDER BY player_count)
               FROM {polls} JOIN {games} USING (game_id) GROUP BY 1"""
    values_by_genre = dict(
        fetch_sql_rows(data_dir, query, polls="readings", games="game_genres")
    )
    rows = collect_rows(approx_player_quantiles(large, data_dir))
    assert {row[0]: row[1] for row in rows} == {
        genre: len(values) for genre, values in values_by_genre.items()
    }
    for genre, count, *estimates in rows:
        for p, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            lower_rank = bisect_left(values_by_genre[genre], estimate)
            upper_rank = bisect_right(values_by_genre[genre], estimate)
            assert (
                lower_rank < upper_rank
                and lower_rank <= (p + 0.005) * count
                and upper_rank >= (p - 0.005) * count
            )
