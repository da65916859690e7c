"""Read and clean catalogue snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.dates import parse_date
from playmart.functions.text import clean_list
from playmart.operators.cleaning import (
    fill_unknown,
    placeholders_to_null,
    zeros_to_null,
)
from playmart.sources.inputs import read_input
from playmart.sources.keyed_json import parse_document_entries, parse_game_records

LIST_COLUMNS = ("developers", "publishers", "genres")
SCORE_COLUMNS = ("metacritic_score", "user_score")
SOURCE_ORDER = ("source_pos", "game_id")


def clean_games(raw_games: DataFrame) -> DataFrame:
    """Apply row-level cleaning rules without a shuffle; columns unused downstream are pruned.

    Fills missing strings with `Unknown`, removes placeholders from arrays, and extracts the first developer and
    publisher as `developer_name` and `publisher_name`. Parses `release_date` as a date. A score of 0 means
    "not rated" and becomes null; both score columns are optional.
    """
    return (
        raw_games.transform(placeholders_to_null)
        .withColumn("release_date", parse_date(F.col("release_date")))
        .transform(fill_unknown)
        .withColumns({name: clean_list(name) for name in LIST_COLUMNS})
        .withColumns(
            {
                "developer_name": F.get("developers", 0),
                "publisher_name": F.get("publishers", 0),
            }
        )
        .transform(zeros_to_null, SCORE_COLUMNS)
    )


def read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw catalogue."""
    return clean_games(read_input(spark, data_dir, "raw_games"))


def clean_entries(entries: DataFrame) -> DataFrame:
    """Parse keyed JSON document entries into cleaned game records."""
    return clean_games(parse_game_records(entries))


def read_later_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the later catalogue snapshot, which was landed as JSON documents."""
    return clean_entries(
        parse_document_entries(read_input(spark, data_dir, "catalog_files"))
    )


def explode_genres(games: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode each game's cleaned `genres` into one row per distinct `genre_name`, keeping `columns`."""
    return games.select(
        *columns, F.explode(F.array_distinct("genres")).alias("genre_name")
    )


def popularity_order() -> list[Column]:
    """Return the popularity sort order: `peak_ccu` descending with nulls last, then `game_id` ascending."""
    return [F.desc_nulls_last("peak_ccu"), F.asc("game_id")]


def with_lists_as_text(games: DataFrame) -> DataFrame:
    """Convert the array columns to `|`-delimited strings for flat reports, skipping null elements."""
    return games.withColumns(
        {
            name: F.array_join(name, "|")
            for name in LIST_COLUMNS
            if name in games.columns
        }
    )
