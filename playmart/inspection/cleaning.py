"""Inspect the effect of each cleaning rule on the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from playmart.functions.dates import date_parts, parse_date
from playmart.functions.text import clean_list, is_placeholder_element
from playmart.games.catalog import (
    LIST_COLUMNS,
    SCORE_COLUMNS,
    read_games,
    with_lists_as_text,
)
from playmart.games.star import select_game_measures
from playmart.operators.cleaning import (
    columns_of_type,
    fill_unknown,
    placeholders_to_null,
    zeros_to_null,
)
from playmart.operators.profiling import drop_sparse_columns
from playmart.registry import job
from playmart.sources.inputs import read_input
from playmart.warehouse.schema import MEASURES


def _read_raw_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_games")


def _read_raw_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_raw_games(spark, data_dir).unpivot(
        "game_id", list(LIST_COLUMNS), "list_name", "elements"
    )


@job
def texts_without_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each game's string columns with placeholders replaced by null."""
    games = placeholders_to_null(_read_raw_games(spark, data_dir))
    return games.select("game_id", *columns_of_type(games, StringType))


@job
def catalog_with_gaps_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the catalogue with missing strings and arrays filled with Unknown; missing numbers stay null."""
    return with_lists_as_text(
        fill_unknown(placeholders_to_null(_read_raw_games(spark, data_dir)))
    )


@job
def game_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each game's critic and user scores, with 0 ("not rated") replaced by null."""
    return zeros_to_null(_read_raw_games(spark, data_dir), SCORE_COLUMNS).select(
        "game_id", *SCORE_COLUMNS
    )


@job
def price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show raw prices and discounts, with columns renamed to make their units explicit."""
    prices = _read_raw_games(spark, data_dir).select(
        "game_id", "name", "price", "discount"
    )
    return prices.withColumnsRenamed(
        {"name": "game_name", "price": "list_price", "discount": "discount_percent"}
    )


@job
def sale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each game's discount fraction, as stored in the fact table, and its discounted price."""
    return select_game_measures(_read_raw_games(spark, data_dir)).selectExpr(
        "game_id", "discount", "price * (1 - discount) AS sale_price"
    )


@job
def numeric_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the catalogue's numeric columns, which are the candidate measures."""
    games = _read_raw_games(spark, data_dir)
    return games.select(*columns_of_type(games, NumericType))


@job
def dense_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the catalogue, dropping columns where at least half of the values are missing."""
    return with_lists_as_text(drop_sparse_columns(_read_raw_games(spark, data_dir)))


@job
def fully_measured_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the games that have a release date and all five measures."""
    return (
        read_games(spark, data_dir)
        .select("game_id", "release_date", *MEASURES)
        .dropna()
    )


@job
def placeholder_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the array elements removed by cleaning, grouped by column and raw value."""
    elements = _read_raw_lists(spark, data_dir).select(
        "list_name", F.explode("elements").alias("element")
    )
    placeholders = elements.where(is_placeholder_element(F.col("element")))
    return placeholders.groupBy("list_name", "element").agg(
        F.count("*").alias("element_count")
    )


@job
def changed_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each array modified by cleaning, with its raw length and cleaned value."""
    arrays = _read_raw_lists(spark, data_dir).withColumn(
        "cleaned", clean_list("elements")
    )
    return arrays.where("NOT cleaned <=> elements").selectExpr(
        "game_id",
        "list_name",
        "array_size(elements) AS raw_length",
        "array_join(cleaned, '|') AS cleaned",
    )


@job
def main_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each game's primary developer and publisher, and how many others the star schema omits."""
    return read_games(spark, data_dir).selectExpr(
        "game_id",
        "developer_name",
        "size(developers) - 1 AS further_developers",
        "publisher_name",
        "size(publishers) - 1 AS further_publishers",
    )


@job
def listed_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each raw genre and its position, including duplicates; games without genres get one null-genre row."""
    entries = _read_raw_games(spark, data_dir).select(
        "game_id", F.posexplode_outer("genres")
    )
    return entries.selectExpr("game_id", "pos + 1 AS place", "col AS genre_name")


@job
def release_date_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each distinct raw release date string with its parsed date, or null if it is unparseable."""
    raw_dates = (
        _read_raw_games(spark, data_dir)
        .groupBy(F.col("release_date").alias("raw_text"))
        .agg(F.count("*").alias("game_count"))
    )
    return raw_dates.withColumn("release_date", parse_date(F.col("raw_text")))


@job
def release_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count releases per day. Dates with only a month and year are counted on the first of the month."""
    parts = date_parts("release_date", prefix="release_")
    releases = (
        read_games(spark, data_dir).where("release_date IS NOT NULL").withColumns(parts)
    )
    return releases.groupBy(*parts).agg(F.count("*").alias("game_count"))
