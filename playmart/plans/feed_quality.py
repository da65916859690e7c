"""Data quality checks on the feeds: polling gaps, false readings and ingestion latency."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.dates import HOUR, period_number, seconds_between, utc_date
from playmart.games.feeds import deduplicate_readings, filter_valid_readings
from playmart.operators.frames import union_all
from playmart.operators.sequences import SlicedSequences, first_after, last_before
from playmart.operators.statistics import exact_quantiles
from playmart.registry import job
from playmart.sources.inputs import read_input


@job
def polling_gaps(
    spark: SparkSession, data_dir: str, longer_than_hours: int = 24
) -> DataFrame:
    """Find gaps in each game's valid readings, during which its daily metrics are missing or forward-filled.

    Readings are bucketed by `longer_than_hours`. A longer gap must cross a bucket boundary, so only each
    bucket's first and last readings are compared.
    """
    buckets_df = (
        filter_valid_readings(read_input(spark, data_dir, "player_counts"))
        .groupBy(
            "game_id",
            period_number("observed_at", longer_than_hours * HOUR).alias("step"),
        )
        .agg(F.min("observed_at").alias("gap_end"), F.max("observed_at").alias("last"))
    )
    gap_start = (
        F.lag("last")
        .over(Window.partitionBy("game_id").orderBy("step"))
        .alias("gap_start")
    )
    gaps_df = buckets_df.select("game_id", gap_start, "gap_end").withColumn(
        "gap_hours", seconds_between("gap_start", "gap_end") / HOUR
    )
    return gaps_df.where(F.col("gap_hours") > longer_than_hours)


@job
def false_zero_readings(
    spark: SparkSession, data_dir: str, min_players: int = 20
) -> DataFrame:
    """Find zero readings between two readings of at least `min_players`, which indicate failed polls."""
    polls_df = read_input(spark, data_dir, "player_counts")
    player_count = F.col("player_count")
    sequences = SlicedSequences.by_time(
        deduplicate_readings(polls_df),
        "game_id",
        ["observed_at", "reading_id"],
        key_sample=polls_df,
    )
    with_adjacent_df = sequences.scan(
        players_before=last_before(player_count),
        players_after=first_after(player_count),
    ).rows
    is_false_zero = (
        (player_count == 0)
        & (F.col("players_before") >= min_players)
        & (F.col("players_after") >= min_players)
    )
    return with_adjacent_df.where(is_false_zero).select(
        "reading_id", "game_id", "observed_at", "players_before", "players_after"
    )


@job
def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion latency in whole seconds per feed and day, to size the reprocessing window for late data."""
    feed_columns = {
        "game_updates": ("update_id", "changed_at"),
        "player_counts": ("reading_id", "observed_at"),
    }
    delays_df = union_all(
        read_input(spark, data_dir, feed).select(
            F.lit(feed).alias("feed"),
            F.col(id_col).alias("row_id"),
            utc_date(event_time_col).alias("stat_date"),
            F.floor(seconds_between(event_time_col, "received_at")).alias("delay"),
        )
        for feed, (id_col, event_time_col) in feed_columns.items()
    )
    quantiles = {"median_seconds": 0.5, "p99_seconds": 0.99, "max_seconds": 1.0}
    return exact_quantiles(
        delays_df.distinct(), ["feed", "stat_date"], "delay", quantiles
    )
