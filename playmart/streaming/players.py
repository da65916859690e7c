"""Streaming jobs over the polled player counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.concurrency import run_concurrently
from playmart.functions.dates import (
    HOUR,
    period_number,
    period_start,
    seconds_between,
    utc_date,
)
from playmart.games.feeds import filter_valid_readings
from playmart.operators.skew import join_lookup
from playmart.registry import job
from playmart.sources.inputs import SCHEMAS, read_input, stream_input
from playmart.storage.merged_table import MergedTable
from playmart.storage.scratch import checkpoint, resolve_output_folder
from playmart.storage.tables import get_partition_values
from playmart.streaming.runner import PartitionedEventLog, run_stream

BUSY_PLAYER_THRESHOLD = 100
BUSY_SESSION_GAP = 6 * HOUR
LATENESS_THRESHOLD = HOUR


@job
def stream_land_player_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Write each reading exactly once to `readings`, and return total and late counts per day and outcome.

    Failed polls and readings of unknown games go to `readings_quarantine`, with the reason in `outcome`.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/readings"
    schema = f"{SCHEMAS['player_counts']}, outcome string"
    landed_log, quarantine_log = (
        PartitionedEventLog(spark, folder, schema, ["reading_id"])
        for folder in (path, f"{path}_quarantine")
    )
    outcome_sql = """CASE WHEN player_count IS NULL OR player_count < 0 THEN 'failed_poll'
                      WHEN known IS NULL THEN 'unknown_game' ELSE 'landed' END"""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dates = get_partition_values(batch_df, "stat_date")
        new_readings = quarantine_log.unseen(
            landed_log.unseen(batch_df.distinct(), dates, batch_id), dates, batch_id
        )
        games = read_input(spark, data_dir, "raw_games").selectExpr(
            "game_id", "true AS known"
        )
        joined = join_lookup(
            new_readings, games, ["game_id"], "left", key_sample=batch_df
        )
        classified = checkpoint(
            joined.withColumn("outcome", F.expr(outcome_sql)).drop("known")
        )
        run_concurrently(
            spark,
            lambda: landed_log.store(classified.where("outcome = 'landed'"), batch_id),
            lambda: quarantine_log.store(
                classified.where("outcome <> 'landed'"), batch_id
            ),
        )

    stream = stream_input(spark, data_dir, "player_counts", files_per_batch).withColumn(
        "stat_date", utc_date("observed_at")
    )
    run_stream(stream, process_batch, f"{path}_progress", poll_seconds)
    is_late = seconds_between("observed_at", "received_at") > LATENESS_THRESHOLD
    all_readings = landed_log.read().unionByName(quarantine_log.read())
    return all_readings.groupBy("stat_date", "outcome").agg(
        F.count("*").alias("reading_count"), F.count_if(is_late).alias("late_count")
    )


def _merge_window_aggregates(parts: DataFrame) -> DataFrame:
    return parts.groupBy("game_id", "window_start").agg(
        F.max("peak_players").alias("peak_players"),
        F.min("min_players").alias("min_players"),
        F.max("last_observed_at").alias("last_observed_at"),
    )


@job
def stream_sliding_peaks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain each game's max and min player count in `sliding_peaks`, over 24-hour windows sliding by six hours.

    Readings are pre-aggregated into six-hour buckets before being expanded to their four windows. Max and
    min are unaffected by duplicates, so no deduplication state is needed.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/sliding_peaks"
    schema = "game_id bigint, window_start timestamp, peak_players int, min_players int, last_observed_at timestamp"
    table = MergedTable(spark, path, schema, combine=_merge_window_aggregates)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        buckets = _merge_window_aggregates(batch_df)
        table.merge(
            buckets.withColumn(
                "window_start", F.window("window_start", "24 hours", "6 hours").start
            ),
            batch_id,
        )

    stream = filter_valid_readings(
        stream_input(spark, data_dir, "player_counts", files_per_batch)
    ).select(
        "game_id",
        period_start("observed_at", 6 * HOUR).alias("window_start"),
        F.col("player_count").alias("peak_players"),
        F.col("player_count").alias("min_players"),
        F.col("observed_at").alias("last_observed_at"),
    )
    run_stream(stream, process_batch, f"{path}_progress", poll_seconds)
    return table.read()


def join_periods(periods: DataFrame) -> DataFrame:
    """Merge each game's periods that overlap or are at most `BUSY_SESSION_GAP` apart."""
    game_window = Window.partitionBy("game_id").orderBy("period_start")
    prev_max_end = F.max("period_end").over(
        game_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = periods.withColumn(
        "after_gap", seconds_between(prev_max_end, "period_start") > BUSY_SESSION_GAP
    )
    return (
        flagged.withColumn("period_no", F.count_if("after_gap").over(game_window))
        .groupBy("game_id", "period_no")
        .agg(
            F.min("period_start").alias("period_start"),
            F.max("period_end").alias("period_end"),
            F.sum("reading_count").alias("reading_count"),
            F.max("peak_players").alias("peak_players"),
        )
        .drop("period_no")
    )


@job
def stream_busy_periods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Sessionize readings with 100 or more players into `busy_periods`, allowing gaps of up to six hours.

    Readings in the same six-hour bucket always share a session, so they are pre-aggregated by bucket. Even
    the hottest game then contributes only four rows a day to the window that merges periods.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/busy_periods"
    reading_schema = (
        "reading_id bigint, game_id bigint, observed_at timestamp, player_count int"
    )
    event_log = PartitionedEventLog(
        spark, f"{path}_readings", reading_schema, ["reading_id"]
    )
    schema = "game_id bigint, period_start timestamp, period_end timestamp, reading_count bigint, peak_players int"
    table = MergedTable(spark, path, schema, combine=join_periods)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        buckets = event_log.admit(batch_df, batch_id).groupBy(
            "game_id", period_number("observed_at", BUSY_SESSION_GAP).alias("step")
        )
        periods = buckets.agg(
            F.min("observed_at").alias("period_start"),
            F.max("observed_at").alias("period_end"),
            F.count("*").alias("reading_count"),
            F.max("player_count").alias("peak_players"),
        )
        table.merge(periods.drop("step"), batch_id)

    stream = filter_valid_readings(
        stream_input(spark, data_dir, "player_counts", files_per_batch)
    )
    busy_readings = stream.where(
        F.col("player_count") >= BUSY_PLAYER_THRESHOLD
    ).withColumn("stat_date", utc_date("observed_at"))
    run_stream(busy_readings, process_batch, f"{path}_progress", poll_seconds)
    return table.read()


def _merge_hourly_aggregates(parts: DataFrame) -> DataFrame:
    return parts.groupBy("game_id", "hour_start").agg(
        F.sum("update_count").alias("update_count"),
        F.min("min_price").alias("min_price"),
        F.sum("reading_count").alias("reading_count"),
        F.max("peak_players").alias("peak_players"),
    )


@job
def stream_hourly_price_players(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Join the price update and player count streams into `hourly_price_players`, by game and UTC hour.

    Both streams merge into the same aggregate row, so arrival order doesn't matter, and individual updates
    are never joined to individual readings. Return only the hours with events from both streams.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/hourly_price_players"
    event_schema = "feed string, id bigint, game_id bigint, hour_start timestamp, price double, player_count int"
    event_log = PartitionedEventLog(
        spark, f"{path}_events", event_schema, ["feed", "id"]
    )
    schema = """game_id bigint, hour_start timestamp, update_count bigint, min_price double,
                reading_count bigint, peak_players int"""
    table = MergedTable(spark, path, schema, combine=_merge_hourly_aggregates)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_aggregates = event_log.admit(batch_df, batch_id).selectExpr(
            "game_id",
            "hour_start",
            "bigint(feed = 'update') AS update_count",
            "price AS min_price",
            "bigint(feed = 'reading') AS reading_count",
            "player_count AS peak_players",
        )
        table.merge(partial_aggregates, batch_id)

    updates = stream_input(spark, data_dir, "game_updates", files_per_batch).where(
        "NOT delisted AND price IS NOT NULL"
    )
    readings = filter_valid_readings(
        stream_input(spark, data_dir, "player_counts", files_per_batch)
    )
    updates = updates.selectExpr(
        "'update' AS feed", "update_id AS id", "game_id", "changed_at AS at", "price"
    )
    reading_events = readings.selectExpr(
        "'reading' AS feed",
        "reading_id AS id",
        "game_id",
        "observed_at AS at",
        "player_count",
    )
    events = updates.unionByName(reading_events, allowMissingColumns=True)
    hourly_events = events.withColumns(
        {"hour_start": period_start("at", HOUR), "stat_date": utc_date("at")}
    ).drop("at")
    run_stream(hourly_events, process_batch, f"{path}_progress", poll_seconds)
    return table.read().where("update_count > 0 AND reading_count > 0")
