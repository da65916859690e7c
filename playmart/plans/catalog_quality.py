"""Data profiling and quality checks on the raw catalogue, to assess which data is reliable enough to model."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.dates import parse_date
from playmart.functions.numbers import parse_id
from playmart.functions.records import csv_fields
from playmart.functions.text import UNKNOWN, is_full_match
from playmart.games.catalog import SOURCE_ORDER, read_games
from playmart.operators.cleaning import fill_unknown, placeholders_to_null
from playmart.operators.frames import global_aggregate, with_column_evaluated_once
from playmart.operators.profiling import (
    drop_sparse_columns,
    profile_missing_values,
    numeric_summary,
    profile_unknown_values,
)
from playmart.operators.skew import join_summary, join_lookup
from playmart.registry import job
from playmart.sources.inputs import read_inferred_input, read_input
from playmart.storage.scratch import materialize, resolve_output_folder
from playmart.storage.tables import replace_table
from playmart.warehouse.schema import MEASURES

# The columns of the catalogue's CSV edition.
CSV_EDITION_HEADER = (
    "AppID",
    "Name",
    "Release date",
    "Peak CCU",
    "Price",
    "Publishers",
    "Genres",
)


@job
def preview_catalog(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first `rows` raw catalogue records in source order."""
    preview_df = (
        read_input(spark, data_dir, "raw_games").orderBy(*SOURCE_ORDER).limit(rows)
    )
    row_no = F.row_number().over(Window.orderBy(*SOURCE_ORDER)).alias("row_no")
    return preview_df.select(
        row_no, "game_id", "name", "release_date", "price", "peak_ccu"
    )


@job
def profile_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type category, nulls and placeholder values of each raw catalogue column.

    `missing_share` includes both nulls and placeholder strings. Empty arrays do not count as missing.
    """
    return profile_missing_values(
        read_inferred_input(spark, data_dir, "raw_games")
    ).drop("data_type")


@job
def profile_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every int and double column, to choose measures and to spot zeros that mean "missing"."""
    return numeric_summary(read_inferred_input(spark, data_dir, "raw_games"))


@job
def prune_sparse_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    missing_limit: float = 0.5,
) -> DataFrame:
    """Drop sparse columns, fill missing values and write the result to `narrowed_catalog`.

    A column is dropped if its share of nulls and placeholders is at least `missing_limit`. Returns a profile
    of the written table: each column's position, remaining null count and count of Unknown values.
    """
    pruned_df = drop_sparse_columns(
        read_inferred_input(spark, data_dir, "raw_games"), missing_limit
    )
    filled_df = fill_unknown(placeholders_to_null(pruned_df))
    return profile_unknown_values(
        replace_table(
            filled_df, f"{resolve_output_folder(spark, output_dir)}/narrowed_catalog"
        )
    )


@job
def audit_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparseable release dates, with the game and player counts they exclude from the dashboard.

    Null is treated as an empty string. `top_game_id` is the most played game per value, to prioritise fixes.
    """
    games_df = read_input(spark, data_dir, "raw_games")
    undated_df = games_df.where(parse_date(F.col("release_date")).isNull())
    summary_df = undated_df.groupBy(
        F.coalesce("release_date", F.lit("")).alias("raw_text")
    ).agg(
        F.count("*").alias("game_count"),
        F.zeroifnull(F.sum("peak_ccu")).alias("total_peak_ccu"),
        F.max_by("game_id", F.struct("peak_ccu", F.bitwise_not("game_id"))).alias(
            "top_game_id"
        ),
    )
    game_share = (F.col("game_count") / global_aggregate(games_df, F.count("*"))).alias(
        "game_share"
    )
    return summary_df.select(
        "raw_text", "game_count", game_share, "total_peak_ccu", "top_game_id"
    )


@job
def audit_csv_edition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each record of the CSV edition as `malformed`, `shifted`, `unknown_game`, `differs` or `ok`.

    Malformed and column-shifted records are written to `csv_quarantine` with their raw text.
    """
    lines_df = with_column_evaluated_once(
        read_input(spark, data_dir, "catalog_csv"),
        "fields",
        csv_fields(F.col("csv_text")),
    )
    game_id, name, peak_ccu, price = (
        F.get("fields", CSV_EDITION_HEADER.index(column))
        for column in ("AppID", "Name", "Peak CCU", "Price")
    )
    is_shifted = (
        parse_id(game_id).isNull()
        | ~is_full_match(peak_ccu, "[0-9]++")
        | ~is_full_match(price, r"[0-9]++(?:\.[0-9]++)?")
    )
    is_malformed = ~F.array_size("fields").eqNullSafe(len(CSV_EDITION_HEADER))
    lines_df = lines_df.withColumn(
        "verdict", F.when(is_malformed, "malformed").when(is_shifted, "shifted")
    )
    quarantined_df = replace_table(
        lines_df.where("verdict IS NOT NULL").drop("fields"),
        f"{resolve_output_folder(spark, output_dir)}/csv_quarantine",
    )

    valid_df = lines_df.where("verdict IS NULL").select(
        "line_id",
        parse_id(game_id).alias("game_id"),
        name.alias("csv_name"),
        price.try_cast("double").alias("csv_price"),
    )
    games_df = read_input(spark, data_dir, "raw_games").selectExpr(
        "game_id", "name", "price", "true AS known"
    )
    compared_df = join_lookup(valid_df, games_df, ["game_id"], "left").selectExpr(
        "line_id",
        "game_id",
        """CASE WHEN known IS NULL THEN 'unknown_game'
                WHEN csv_name <=> nullif(name, '') AND csv_price <=> price THEN 'ok'
                ELSE 'differs' END AS verdict""",
    )
    return compared_df.unionByName(
        quarantined_df.select("line_id", "verdict"), allowMissingColumns=True
    )


@job
def find_twin_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate listings with different ids, which inflate totals and can be merged on the dashboard.

    Duplicates share a known title, primary developer, primary publisher and release date. `same_measures` is
    true if all listings in the group also match on all five measures.
    """
    listing_key = F.struct(
        "name", "developer_name", "publisher_name", "release_date"
    ).alias("listing")
    games_df = (
        read_games(spark, data_dir)
        .where(F.col("name") != UNKNOWN)
        .select("game_id", listing_key, *MEASURES)
    )
    measures = F.struct(*MEASURES)
    groups_df = games_df.groupBy("listing").agg(
        F.min("game_id").alias("first_game_id"),
        F.count("*").alias("group_size"),
        (F.min(measures) == F.max(measures)).alias("same_measures"),
    )
    duplicates_df = materialize(groups_df.where("group_size > 1"))
    return join_summary(
        games_df.select("game_id", "listing"), duplicates_df, ["listing"], "group_size"
    ).drop("listing")
