"""Profile the inputs: schemas, row counts, missing values and keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.games.catalog import read_games
from playmart.operators.constraints import find_orphans, find_duplicate_keys
from playmart.operators.frames import union_all
from playmart.operators.profiling import profile_missing_values
from playmart.registry import job
from playmart.sources.inputs import SCHEMAS, read_input
from playmart.sources.keyed_json import (
    RECORD_FIELDS,
    parse_document_entries,
    parse_game_records,
)
from playmart.sources.staged_exports import read_staged, parse_typed_records
from playmart.warehouse.schema import TABLES

# Maps each feed to its row ID column.
FEED_ID_COLUMNS = {
    "api_responses": "response_id",
    "game_updates": "update_id",
    "player_counts": "reading_id",
}


def _read_catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_document_entries(read_input(spark, data_dir, "catalog_files"))


def _read_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all(
        read_input(spark, data_dir, feed).selectExpr(
            f"'{feed}' AS feed", f"{id_col} AS row_id", "game_id"
        )
        for feed, id_col in FEED_ID_COLUMNS.items()
    )


def _read_staged_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    records = parse_typed_records(read_staged(spark, data_dir, table_name)).where(
        "NOT malformed"
    )
    return records.select(
        "record_id", "export_no", *TABLES[table_name].columns, "misfit"
    )


@job
def profile_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each input table's row and column counts, and each column's data type and non-null count."""
    profiles = []
    for table_name in SCHEMAS:
        df = read_input(spark, data_dir, table_name)
        profiles.append(
            profile_missing_values(df).selectExpr(
                f"'{table_name}' AS table_name",
                "row_count",
                f"{len(df.columns)} AS column_count",
                "column_name",
                "data_type",
                "row_count - null_count AS value_count",
            )
        )
    return union_all(profiles)


@job
def nulls_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the cleaned catalogue, including those introduced by cleaning."""
    return profile_missing_values(read_games(spark, data_dir)).select(
        "column_name", "null_count"
    )


@job
def document_null_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the fraction of games with a missing or unparseable value for each field of the JSON snapshot."""
    fields = parse_game_records(_read_catalog_entries(spark, data_dir)).select(
        *RECORD_FIELDS
    )
    return profile_missing_values(fields).selectExpr(
        "column_name", "try_divide(null_count, row_count) AS null_share"
    )


@job
def preview_documents(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Show the first games in the JSON snapshot, in document order."""
    games = parse_game_records(_read_catalog_entries(spark, data_dir)).select(
        "source_pos", "game_id", "name", "release_date", "price"
    )
    return games.orderBy("source_pos").limit(rows).drop("source_pos")


@job
def document_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each key in the parseable JSON documents with its parsed `game_id`, if any."""
    return (
        _read_catalog_entries(spark, data_dir)
        .where("key IS NOT NULL")
        .selectExpr("file_id", "place + 1 AS place", "key", "game_id")
    )


@job
def staged_genre_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the staged bridge table records with both keys parsed as numbers."""
    return _read_staged_table(spark, data_dir, "bridge_game_genres").drop("misfit")


@job
def staged_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the staged game records cast to their declared types, flagging rows where a value fails to convert."""
    return _read_staged_table(spark, data_dir, "dim_games")


@job
def redelivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the row IDs that a feed delivered more than once."""
    return find_duplicate_keys(_read_feed_rows(spark, data_dir), ["feed", "row_id"])


@job
def shared_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the titles shared by multiple games, which the views can't distinguish by name."""
    return find_duplicate_keys(read_games(spark, data_dir), ["name"])


@job
def unknown_games_in_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the games referenced by a feed but missing from the catalogue."""
    row_counts = (
        _read_feed_rows(spark, data_dir)
        .groupBy("feed", "game_id")
        .agg(F.count("*").alias("row_count"))
    )
    return find_orphans(
        row_counts, read_input(spark, data_dir, "raw_games"), ["game_id"]
    ).select(*row_counts.columns)
