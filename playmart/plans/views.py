"""Build the four views directly from the landed inputs, without loading a warehouse first.

Each job materializes only the tables its view reads, and registers a temporary view over them.
"""

from pyspark.sql import DataFrame, SparkSession

from playmart.games.achievements import build_achievement_facts, select_most_played
from playmart.games.catalog import read_games
from playmart.games.star import CATALOG_TABLES, build_star, select_game_measures
from playmart.operators.frames import row_counts
from playmart.plans.enrichment import load_recorded_service
from playmart.registry import job
from playmart.sources.lookup_service import URL_TEMPLATE, build_request_url
from playmart.warehouse.schema import TABLES
from playmart.warehouse.views import VIEWS, register_temp_view, materialize_view_inputs


def build_star_schema(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, DataFrame]:
    """Build the requested warehouse tables from the raw catalogue and the landed responses.

    `fact_game_statistics` is always included. Unless requested explicitly, it omits its three surrogate keys
    to avoid the cost of assigning them.
    """
    games = read_games(spark, data_dir)
    tables = {"fact_game_statistics": select_game_measures(games)}
    if "fact_achievements" in table_names:
        requests = select_most_played(games).select(
            "game_id", build_request_url(URL_TEMPLATE).alias("url")
        )
        tables["fact_achievements"] = build_achievement_facts(
            load_recorded_service(spark, data_dir).answer(requests)
        )
    return tables | build_star(
        games, [name for name in table_names if name in CATALOG_TABLES]
    )


def _materialize_star_schema(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, DataFrame]:
    return materialize_view_inputs(
        spark, build_star_schema(spark, data_dir, *table_names)
    )


@job
def dashboard_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema into the dashboard's wide table, with each game's genres in one string.

    Games without a release date are excluded. Games that match on every other column are merged into one row
    with all their genres.
    """
    return register_temp_view(
        spark, "dashboard_view", _materialize_star_schema(spark, data_dir, *TABLES)
    )


@job
def genre_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate player counts, prices and achievement completion by genre.

    `avg_price` includes free games. `avg_achievement_pct` covers only the games that were looked up, and
    failed lookups count as 0. `sort_pos` starts at 1 and orders by `total_peak_ccu` descending, nulls first.
    """
    tables = _materialize_star_schema(
        spark, data_dir, "dim_genres", "bridge_game_genres", "fact_achievements"
    )
    return register_temp_view(spark, "genre_view", tables)


@job
def popularity_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every game by peak concurrent players, and include its play time and price.

    Null peaks sort first, and ties go to the lower id.
    """
    return register_temp_view(
        spark, "popularity_view", _materialize_star_schema(spark, data_dir, "dim_games")
    )


@job
def achievements_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the enriched games by mean achievement completion, and include their statistics.

    Only the most played games are enriched. Failed lookups count as 0, and games with rate-limited lookups
    are excluded.
    """
    return register_temp_view(
        spark,
        "achievements_view",
        _materialize_star_schema(spark, data_dir, "dim_games", "fact_achievements"),
    )


@job
def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all four temporary views over a shared star schema, and return their row counts."""
    tables = _materialize_star_schema(spark, data_dir, *TABLES)
    return row_counts(
        {name: register_temp_view(spark, name, tables) for name in VIEWS}, "view_name"
    )
