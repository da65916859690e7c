"""Seven-day forecast of daily peak player counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.games.feeds import daily_peaks
from playmart.registry import job
from playmart.sources.inputs import read_input
from playmart.storage.scratch import checkpoint

HORIZON_DAYS = 7
MIN_HISTORY_DAYS = 7


@job
def forecast_daily_peaks(
    spark: SparkSession, data_dir: str, half_life_days: float = 14.0
) -> DataFrame:
    """Forecast each game's daily peaks for the last polled week from earlier data, and return them with the actuals.

    On a log scale, a peak is modelled as a per-game level plus a weekday effect shared by all games. The
    level is an exponentially weighted mean with a half-life of `half_life_days`.
    """
    peaks = checkpoint(daily_peaks(read_input(spark, data_dir, "player_counts")))
    forecast_end = F.lit(peaks.agg(F.max("stat_date")).first()[0]).cast("date")
    forecast_start = F.date_sub(forecast_end, HORIZON_DAYS - 1)
    weight = F.greatest(
        F.pow(0.5, F.datediff(forecast_start, "stat_date") / half_life_days),
        F.lit(1e-12),
    )
    history = peaks.where(F.col("stat_date") < forecast_start).select(
        "game_id",
        F.weekday("stat_date").alias("weekday"),
        F.log1p("peak_players").alias("height"),
        weight.alias("weight"),
    )
    deviations = history.withColumn(
        "swing", F.col("height") - F.avg("height").over(Window.partitionBy("game_id"))
    )
    weekday_effects = F.broadcast(
        checkpoint(deviations.groupBy("weekday").agg(F.avg("swing").alias("effect")))
    )
    levels = (
        history.join(weekday_effects, "weekday")
        .groupBy("game_id")
        .agg(
            F.expr("sum(weight * (height - effect)) / sum(weight) AS level"),
            F.count("*").alias("days"),
        )
        .where(F.col("days") >= MIN_HISTORY_DAYS)
    )
    return (
        levels.withColumn(
            "forecast_date", F.explode(F.sequence(forecast_start, forecast_end))
        )
        .withColumn("weekday", F.weekday("forecast_date"))
        .join(weekday_effects, "weekday", "left")
        .join(
            peaks.toDF("game_id", "forecast_date", "actual_peak"),
            ["game_id", "forecast_date"],
            "left",
        )
        .selectExpr(
            "game_id",
            "forecast_date",
            "actual_peak",
            "greatest(expm1(level + coalesce(effect, 0D)), 0D) AS forecast_peak",
        )
    )
