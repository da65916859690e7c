"""Analytics jobs on polled player counts.

The data is skewed: one game may account for a third of all readings. Readings are therefore aggregated
by day or week before any window partitioned by game.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.dates import (
    HOUR,
    week_start_date,
    is_on_utc_date,
    period_number,
    utc_date,
)
from playmart.games.catalog import explode_genres, read_games
from playmart.games.feeds import (
    daily_peaks,
    deduplicate_readings,
    filter_valid_readings,
)
from playmart.operators.ranking import latest_per_key, number_rows, top_per_group
from playmart.operators.temporal import expand_spans_to_days
from playmart.registry import job
from playmart.sources.inputs import read_input
from playmart.storage.scratch import checkpoint, resolve_output_folder
from playmart.storage.tables import overwrite_daily_partitions


@job
def current_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank games by their latest polled player count, with price and share of the catalog peak.

    Latest is by event time, not arrival time; failed polls are ignored. `share_of_peak` can exceed 1.
    """
    latest_df = latest_per_key(
        filter_valid_readings(read_input(spark, data_dir, "player_counts")),
        ["game_id"],
        ["observed_at", "reading_id"],
    )
    games_df = latest_df.join(read_games(spark, data_dir), "game_id").selectExpr(
        "game_id",
        "name AS game_name",
        "price",
        "player_count AS current_players",
        "observed_at",
        "IF(peak_ccu > 0, player_count / peak_ccu, NULL) AS share_of_peak",
    )
    ranked_df = number_rows(games_df, [F.desc("current_players"), "game_id"], "rank_no")
    return ranked_df.select("game_id", "rank_no", *games_df.columns[1:])


@job
def daily_player_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: str | None = None,
) -> DataFrame:
    """Write per-game player statistics for every UTC day, or only for `day`, to `daily_player_stats`.

    A late-arriving reading belongs to the day it was observed, so that day needs a rerun, which overwrites only
    its partition. `peak_at` is when the peak was first reached.
    """
    readings_df = deduplicate_readings(
        read_input(spark, data_dir, "player_counts").where(
            is_on_utc_date("observed_at", day)
        )
    )
    stats_df = readings_df.groupBy(
        "game_id", utc_date("observed_at").alias("stat_date")
    ).agg(
        F.count("*").alias("reading_count"),
        F.min("player_count").alias("min_players"),
        F.max("player_count").alias("peak_players"),
        F.avg("player_count").alias("avg_players"),
        F.min_by("observed_at", F.struct(-F.col("player_count"), "observed_at")).alias(
            "peak_at"
        ),
    )
    return overwrite_daily_partitions(
        stats_df,
        f"{resolve_output_folder(spark, output_dir)}/daily_player_stats",
        "stat_date",
        day,
    )


@job
def weekly_trending_games(
    spark: SparkSession, data_dir: str, count: int = 20, min_previous_peak: int = 10
) -> DataFrame:
    """List each week's top games by week-over-week growth in peak players.

    Weeks start on Monday in UTC. `min_previous_peak` excludes very small games, whose ratios are mostly noise.
    """
    weekly_peaks_df = (
        filter_valid_readings(read_input(spark, data_dir, "player_counts"))
        .groupBy(
            "game_id", week_start_date(utc_date("observed_at")).alias("week_start")
        )
        .agg(F.max("player_count").alias("peak_players"))
    )
    previous_week_window = (
        Window.partitionBy("game_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    growth_df = (
        weekly_peaks_df.withColumn(
            "previous_peak", F.max("peak_players").over(previous_week_window)
        )
        .where(F.col("previous_peak") >= min_previous_peak)
        .withColumn("growth_ratio", F.try_divide("peak_players", "previous_peak"))
    )
    trending_df = top_per_group(
        growth_df, ["week_start"], [F.desc("growth_ratio"), "game_id"], count
    )
    return trending_df.select(
        "week_start",
        "rank_no",
        "game_id",
        "peak_players",
        "previous_peak",
        "growth_ratio",
    )


@job
def genre_daily_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily players per genre, forward-filling a game's last peak on days it wasn't polled.

    `total_players` is the sum of the games' daily peaks, and `carried_count` is the number of those peaks
    that were forward-filled.
    """
    peaks_df = daily_peaks(
        read_input(spark, data_dir, "player_counts")
    ).withColumnRenamed("stat_date", "since")
    game_spans_df = peaks_df.withColumn(
        "until", F.lead("since").over(Window.partitionBy("game_id").orderBy("since"))
    )
    genre_spans_df = checkpoint(
        explode_genres(
            game_spans_df.join(read_games(spark, data_dir), "game_id"),
            "since",
            "until",
            "peak_players",
        )
        .groupBy("genre_name", "since", "until")
        .agg(F.count("*").alias("games"), F.sum("peak_players").alias("players"))
    )
    daily_df = expand_spans_to_days(
        genre_spans_df,
        genre_spans_df.selectExpr("since AS stat_date"),
        "since",
        "until",
    )
    return daily_df.groupBy("stat_date", "genre_name").agg(
        F.sum("games").alias("game_count"),
        F.expr("sum(IF(stat_date > since, games, 0)) AS carried_count"),
        F.sum("players").alias("total_players"),
    )


@job
def player_surges(
    spark: SparkSession,
    data_dir: str,
    factor: float = 3.0,
    min_players: int = 20,
    min_baseline_days: int = 4,
) -> DataFrame:
    """Flag days on which a game's peak reached `factor` times its median peak over the previous seven days.

    The median, `baseline`, requires at least `min_baseline_days` polled days in that window, and the peak must
    be at least `min_players`.
    """
    baseline_window = (
        Window.partitionBy("game_id")
        .orderBy(F.unix_date("stat_date"))
        .rangeBetween(-7, -1)
    )
    peaks_df = daily_peaks(read_input(spark, data_dir, "player_counts"))
    baseline_df = peaks_df.withColumn(
        "earlier", F.sort_array(F.collect_list("peak_players").over(baseline_window))
    ).selectExpr(
        *peaks_df.columns,
        "(double(get(earlier, int((size(earlier) - 1) / 2))) + get(earlier, int(size(earlier) / 2))) / 2 AS baseline",
        "size(earlier) AS baseline_days",
    )
    threshold = F.greatest(F.col("baseline") * factor, F.lit(min_players))
    return baseline_df.where(
        (F.col("baseline_days") >= min_baseline_days)
        & (F.col("peak_players") >= threshold)
    )


@job
def weekly_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's audience index by UTC hour of the week, where 1 is an average hour.

    Each game is first normalized by its own hourly mean, so that large games don't dominate the index.
    `weekday` starts at 1 for Monday.
    """
    weekday = (F.weekday(utc_date("observed_at")) + 1).alias("weekday")
    hour = (
        F.pmod(period_number("observed_at", HOUR), F.lit(24)).cast("int").alias("hour")
    )
    readings_df = deduplicate_readings(read_input(spark, data_dir, "player_counts"))
    hourly_df = readings_df.groupBy("game_id", weekday, hour).agg(
        F.avg("player_count").alias("players")
    )
    normalized_df = hourly_df.withColumn(
        "level",
        F.try_divide("players", F.avg("players").over(Window.partitionBy("game_id"))),
    )
    active_games_df = normalized_df.where("level IS NOT NULL").join(
        read_games(spark, data_dir), "game_id"
    )
    by_genre_hour = explode_genres(active_games_df, "weekday", "hour", "level").groupBy(
        "genre_name", "weekday", "hour"
    )
    return by_genre_hour.agg(
        F.count("*").alias("game_count"), F.avg("level").alias("audience_index")
    )
