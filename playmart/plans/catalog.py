"""Jobs that ingest the downloaded catalog and build the star schema tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.concurrency import run_concurrently
from playmart.games.catalog import (
    LIST_COLUMNS,
    SCORE_COLUMNS,
    SOURCE_ORDER,
    clean_entries,
    read_games,
    with_lists_as_text,
)
from playmart.games.star import CATALOG_TABLES, FACT_KEYS, build_star
from playmart.operators.skew import join_lookup
from playmart.registry import job
from playmart.sources.csv_files import read_trusted_csv, write_csv_tables
from playmart.sources.inputs import SCHEMAS, get_input_path, read_input
from playmart.sources.keyed_json import (
    parse_document_entries,
    parse_numbered_game_records,
    read_document_files,
    get_rejected_entries,
)
from playmart.storage.scratch import checkpoint, materialize, resolve_output_folder
from playmart.storage.tables import replace_table
from playmart.warehouse.schema import MEASURES, TABLES

log = logging.getLogger(__name__)


class CorruptDownloadError(ValueError):
    """A catalog document is truncated or not a JSON object, so an unknown number of games are missing."""


def is_strict(strict: bool | None, json_path: str | None) -> bool:
    """Resolve strict mode, which defaults to on for a download (`json_path`) and off for the landed table."""
    return json_path is not None if strict is None else strict


def read_documents(
    spark: SparkSession, data_dir: str, json_path: str | None = None
) -> DataFrame:
    """Read catalog documents from the JSON files at `json_path` if given, otherwise from the landed table."""
    return (
        read_document_files(spark, json_path)
        if json_path
        else read_input(spark, data_dir, "catalog_files")
    )


def _quarantine_unreadable(
    entries_df: DataFrame, output_folder: str, strict: bool
) -> None:
    """Write what can't be read to `catalog_quarantine`. If `strict`, a whole unreadable document is an error."""
    path = f"{output_folder}/catalog_quarantine"
    if reason_counts := dict(
        replace_table(get_rejected_entries(entries_df), path)
        .groupBy("reason")
        .count()
        .collect()
    ):
        log.warning("Set aside in %s: %s", path, reason_counts)
    if strict and (corrupt_count := reason_counts.get("unreadable_document")):
        raise CorruptDownloadError(
            f"{corrupt_count} of the catalogue's documents can't be read; see {path}"
        )


def stage_star(
    documents_df: DataFrame, output_folder: str, strict: bool = False
) -> None:
    """Write the seven catalog tables to `staging` as CSV, parsing and cleaning the documents only once."""
    spark = documents_df.sparkSession
    entries_df = checkpoint(parse_document_entries(documents_df))
    games_df = clean_entries(entries_df).drop(
        "file_id", "developers", "publishers", *SCORE_COLUMNS
    )
    materialized_df, _ = run_concurrently(
        spark,
        lambda: materialize(games_df),
        lambda: _quarantine_unreadable(entries_df, output_folder, strict),
    )
    write_csv_tables(spark, build_star(materialized_df), f"{output_folder}/staging")


def _build_star_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return build_star(read_games(spark, data_dir), [table_name])[table_name]


@job
def read_keyed_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    json_path: str | None = None,
) -> DataFrame:
    """Read ID-keyed JSON documents into a typed catalog in document order.

    Games are written to the `catalog` table, and rejected entries to `catalog_quarantine`.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    entries_df = materialize(
        parse_document_entries(read_documents(spark, data_dir, json_path))
    )
    games_df, _ = run_concurrently(
        spark,
        lambda: replace_table(
            parse_numbered_game_records(entries_df), f"{output_folder}/catalog"
        ),
        lambda: _quarantine_unreadable(entries_df, output_folder, strict=False),
    )
    return with_lists_as_text(games_df)


@job
def land_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    json_path: str | None = None,
    strict: bool | None = None,
) -> DataFrame:
    """Land every field of the JSON catalog in `raw_games`, so other jobs can use the output folder as input.

    Rejected entries are written to `catalog_quarantine`. With `strict`, the default when `json_path` is set, an
    unreadable document fails the job and leaves the existing table unchanged.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    entries_df = materialize(
        parse_document_entries(read_documents(spark, data_dir, json_path))
    )
    _quarantine_unreadable(entries_df, output_folder, is_strict(strict, json_path))
    schema = StructType.fromDDL(SCHEMAS["raw_games"])
    field_types = {
        field.name: field.dataType.simpleString()
        for field in schema
        if field.name not in SOURCE_ORDER
    }
    return replace_table(
        parse_numbered_game_records(entries_df, field_types).select(*schema.names),
        get_input_path(output_folder, "raw_games"),
    )


@job
def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw catalog: placeholders, lists, primary companies, zero scores and release dates.

    Returns one row per game, with lists joined by `|`. See `clean_games` for the cleaning rules.
    """
    return with_lists_as_text(read_games(spark, data_dir)).select(
        *TABLES["dim_games"].columns,
        "release_date",
        *LIST_COLUMNS,
        "developer_name",
        "publisher_name",
        *MEASURES,
        *SCORE_COLUMNS,
    )


@job
def dim_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the game dimension, using the store's game ID as the natural key."""
    return _build_star_table(spark, data_dir, "dim_games")


@job
def dim_developers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the primary developer dimension, with surrogate keys 1..N in order of first appearance."""
    return _build_star_table(spark, data_dir, "dim_developers")


@job
def dim_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the primary publisher dimension, with surrogate keys 1..N in order of first appearance."""
    return _build_star_table(spark, data_dir, "dim_publishers")


@job
def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the release date dimension, with surrogate keys in order of first appearance, not date order."""
    return _build_star_table(spark, data_dir, "dim_date")


@job
def dim_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the genre dimension from all listed genres, with surrogate keys in code-point order."""
    return _build_star_table(spark, data_dir, "dim_genres")


@job
def bridge_game_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the game-genre bridge table, deduplicating each game's genres."""
    return _build_star_table(spark, data_dir, "bridge_game_genres")


@job
def fact_game_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main fact table, with three surrogate keys and five measures per game.

    `date_id` is null for games without a release date. The discount becomes a fraction; missing measures stay null.
    """
    return _build_star_table(spark, data_dir, "fact_game_statistics")


@job
def catalog_to_star(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    json_path: str | None = None,
    strict: bool | None = None,
) -> DataFrame:
    """Write the JSON catalog to `staging` as seven CSV tables, and read them back as one denormalized row per game.

    This runs only the first stage of the refresh, for use with an external loader. A rerun overwrites the
    CSV files. `genre_ids` lists the game's bridge keys. Unreadable documents are handled as in `land_catalog`.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    stage_star(
        read_documents(spark, data_dir, json_path),
        output_folder,
        is_strict(strict, json_path),
    )
    staged_tables = {
        name: read_trusted_csv(spark, f"{output_folder}/staging", TABLES[name])
        for name in CATALOG_TABLES
    }
    genre_ids = F.array_join(
        F.sort_array(F.collect_list("genre_id")).cast("array<string>"), ","
    )
    games_df = fact_df = staged_tables["fact_game_statistics"]
    for key in FACT_KEYS:
        games_df = join_lookup(
            games_df,
            staged_tables[TABLES["fact_game_statistics"].foreign_keys[key]],
            [key],
            "left",
            key_sample=fact_df,
        )
    genres_df = (
        staged_tables["bridge_game_genres"]
        .groupBy("game_id")
        .agg(genre_ids.alias("genre_ids"))
    )
    games_df = games_df.join(staged_tables["dim_games"], "game_id").join(
        genres_df, "game_id"
    )
    return games_df.select(
        *TABLES["dim_games"].columns,
        *TABLES["dim_developers"].columns,
        *TABLES["dim_publishers"].columns,
        "date_id",
        "release_date",
        "genre_ids",
        *MEASURES,
    )
