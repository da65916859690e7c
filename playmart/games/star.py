"""Build the star schema from a cleaned catalogue.

Developer, publisher and date keys are assigned in order of first appearance in the snapshot; genre keys are
assigned in name order. Genres use a bridge table because the source lists them alphabetically: keeping only
the first, as for developers, would bias results towards the start of the alphabet.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.concurrency import map_concurrently
from playmart.functions.dates import date_parts
from playmart.functions.numbers import percent_to_fraction
from playmart.games.catalog import SOURCE_ORDER, explode_genres
from playmart.operators.dimensions import (
    assign_first_seen_keys,
    look_up_keys,
    assign_sorted_keys,
)
from playmart.warehouse.schema import MEASURES, TABLES

# Maps each surrogate key to its natural key column in the catalogue.
NATURAL_KEYS = {
    "developer_id": "developer_name",
    "publisher_id": "publisher_name",
    "date_id": "release_date",
    "genre_id": "genre_name",
}
FACT_KEYS = ("developer_id", "publisher_id", "date_id")

# All tables except `fact_achievements`, which requires the lookup service.
CATALOG_TABLES = tuple(name for name in TABLES if name != "fact_achievements")


def build_key_table(games: DataFrame, surrogate_key: str) -> DataFrame:
    """Build the lookup table for one of the four surrogate keys."""
    if surrogate_key == "genre_id":
        return assign_sorted_keys(
            explode_genres(games), NATURAL_KEYS[surrogate_key], surrogate_key
        )
    return assign_first_seen_keys(
        games, NATURAL_KEYS[surrogate_key], surrogate_key, SOURCE_ORDER
    )


def select_game_measures(games: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `game_id`, the five measures in the fact table's units, and `extra_cols`."""
    return games.select("game_id", *MEASURES, *extra_cols).withColumn(
        "discount", percent_to_fraction(F.col("discount"))
    )


def build_star(
    games: DataFrame, table_names: Iterable[str] = CATALOG_TABLES
) -> dict[str, DataFrame]:
    """Build the requested tables. Only the required surrogate keys are assigned, once each and concurrently."""
    tables = [TABLES[name] for name in table_names]
    required_keys = [
        key for key in NATURAL_KEYS if any(key in table.columns for table in tables)
    ]
    key_tables = map_concurrently(
        games.sparkSession, lambda key: build_key_table(games, key), required_keys
    )
    return {
        table.name: _build_table(table.name, games, key_tables).select(*table.columns)
        for table in tables
    }


def _build_table(
    table_name: str, games: DataFrame, key_tables: Mapping[str, DataFrame]
) -> DataFrame:
    match table_name:
        case "dim_games":
            return games
        case "dim_genres" | "dim_publishers" | "dim_developers":
            return key_tables[TABLES[table_name].primary_key[0]]
        case "dim_date":
            return key_tables["date_id"].withColumns(
                date_parts("release_date", prefix="release_")
            )
        case "bridge_game_genres":
            return look_up_keys(
                explode_genres(games, "game_id"), key_tables["genre_id"], "genre_name"
            )
        case "fact_game_statistics":
            fact = select_game_measures(
                games, *(NATURAL_KEYS[key] for key in FACT_KEYS)
            )
            for key in FACT_KEYS:
                fact = look_up_keys(fact, key_tables[key], NATURAL_KEYS[key])
            return fact
    raise ValueError(f"{table_name} isn't built from the catalogue")
