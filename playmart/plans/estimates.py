"""Approximate aggregations using sketches, which have a bounded size and merge before the shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.dates import is_on_utc_date, utc_date
from playmart.functions.text import distinct_known_names
from playmart.games.catalog import explode_genres, read_games
from playmart.games.feeds import is_on_sale, deduplicate_readings
from playmart.operators.skew import join_lookup
from playmart.registry import job
from playmart.sources.inputs import read_input
from playmart.storage.scratch import resolve_output_folder
from playmart.storage.tables import overwrite_daily_partitions

# HyperLogLog with 2^14 registers has a standard error of 0.8%, so a 5% error is six standard deviations.
_SKETCH_BITS = 14

# Bounds the relative rank error of each quantile at 1/2,000.
_QUANTILE_ACCURACY = 2_000


@job
def approx_developers_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct developers per genre and release year.

    Includes all credited developers, not just the primary ones. `game_count` is exact, and undated games have a
    null `release_year`.
    """
    release_year = F.year("release_date").alias("release_year")
    developers = distinct_known_names("developers").alias("developers")
    games_df = explode_genres(
        read_games(spark, data_dir).select("genres", release_year, developers),
        "release_year",
        "developers",
    )
    credits_df = games_df.select(
        "genre_name",
        "release_year",
        F.posexplode_outer("developers").alias("place", "developer"),
    )
    return credits_df.groupBy("genre_name", "release_year").agg(
        F.count_if(F.zeroifnull("place") == 0).alias("game_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("developer", _SKETCH_BITS)).alias(
            "developer_estimate"
        ),
    )


@job
def approx_player_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 player counts per genre across all polls.

    Quantiles are computed over readings, so frequently polled games have more weight.
    """
    polls_df = read_input(spark, data_dir, "player_counts")
    games_df = read_games(spark, data_dir).select("game_id", "genres")
    readings_df = join_lookup(
        deduplicate_readings(polls_df).drop("observed_at"),
        games_df,
        ["game_id"],
        key_sample=polls_df,
    )
    quantiles = F.percentile_approx(
        "player_count", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    ).alias("at")
    genre_stats_df = (
        explode_genres(readings_df, "player_count")
        .groupBy("genre_name")
        .agg(F.count("*").alias("reading_count"), quantiles)
    )
    return genre_stats_df.selectExpr(
        "genre_name",
        "reading_count",
        "at[0] AS p50_players",
        "at[1] AS p90_players",
        "at[2] AS p99_players",
    )


@job
def approx_games_on_sale(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: str | None = None,
) -> DataFrame:
    """Estimate the number of distinct discounted games per day and over a trailing 7-day window.

    Writes daily sketches to `sale_sketches`, for all days or only `day`, and unions them for the 7-day estimates.
    """
    discounted_df = read_input(spark, data_dir, "game_updates").where(
        is_on_sale() & is_on_utc_date("changed_at", day)
    )
    sketches_df = discounted_df.groupBy(utc_date("changed_at").alias("sale_date")).agg(
        F.hll_sketch_agg("game_id", _SKETCH_BITS).alias("sketch")
    )
    stored_df = overwrite_daily_partitions(
        sketches_df,
        f"{resolve_output_folder(spark, output_dir)}/sale_sketches",
        "sale_date",
        day,
    )
    return (
        stored_df.selectExpr("sale_date", "sketch", "explode(sequence(0, 6)) AS age")
        .groupBy(F.date_add("sale_date", "age").alias("stat_date"))
        .agg(
            F.expr(
                "max(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0) AS day_estimate"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_estimate"),
        )
        .where("day_estimate IS NOT NULL")
    )
