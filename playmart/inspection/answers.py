"""Inspect each step of the achievement pipeline, from game selection to scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.numbers import parse_double, round_two_places
from playmart.games.achievements import (
    HTTP_TOO_MANY_REQUESTS,
    mean_percent,
    select_most_played,
    parse_achievements,
    with_scores,
)
from playmart.plans.views import build_star_schema
from playmart.registry import job
from playmart.sources.inputs import read_input
from playmart.sources.lookup_service import URL_TEMPLATE, build_request_url


def _read_usable_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_achievements(read_input(spark, data_dir, "api_responses")).where(
        "elements IS NOT NULL"
    )


@job
def games_to_look_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 500 most played games, for which the refresh queries the achievement service."""
    return select_most_played(read_input(spark, data_dir, "raw_games"))


@job
def lookup_urls(
    spark: SparkSession, data_dir: str, url_template: str = URL_TEMPLATE
) -> DataFrame:
    """Show each game's lookup URL without sending any requests."""
    return read_input(spark, data_dir, "raw_games").select(
        "game_id", build_request_url(url_template).alias("url")
    )


@job
def status_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses by HTTP status and outcome: dropped, defaulted to zero, or scored."""
    responses = with_scores(read_input(spark, data_dir, "api_responses")).select(
        "response_id", "status", "element_count"
    )
    effect = (
        F.when(F.col("status") == HTTP_TOO_MANY_REQUESTS, "dropped")
        .when(F.isnull("element_count"), "zero")
        .otherwise("scored")
    )
    return (
        responses.distinct()
        .groupBy("status", effect.alias("effect"))
        .agg(F.count("*").alias("answer_count"))
    )


@job
def achievement_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each usable response into one row per achievement."""
    responses = (
        _read_usable_responses(spark, data_dir)
        .select("response_id", "game_id", "elements")
        .distinct()
    )
    return responses.select("response_id", "game_id", F.posexplode("elements")).select(
        "response_id",
        "game_id",
        (F.col("pos") + 1).alias("place"),
        F.col("col.name").alias("achievement_name"),
        parse_double(F.col("col.percent")).alias("earned_pct"),
    )


@job
def unreadable_percents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unparseable percent values, which count as 0, with the number of affected responses."""
    unparseable = F.filter(
        F.col("elements.percent"), lambda text: parse_double(text).isNull()
    )
    percents = _read_usable_responses(spark, data_dir).select(
        "response_id", F.explode(unparseable).alias("raw_percent")
    )
    return percents.groupBy("raw_percent").agg(
        F.count_distinct("response_id").alias("answer_count")
    )


@job
def exact_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each usable response's mean completion before rounding."""
    return (
        _read_usable_responses(spark, data_dir)
        .select("response_id", mean_percent("elements").alias("mean_pct"))
        .distinct()
    )


@job
def rounded_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the exact and rounded means for responses where rounding to two decimals changes the value."""
    means = exact_means(spark, data_dir).withColumn(
        "avg_ach_pct", round_two_places(F.col("mean_pct"))
    )
    return means.where("avg_ach_pct <> mean_pct")


@job
def fact_achievements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the achievement fact table from the landed responses, without landing or staging any data."""
    return build_star_schema(spark, data_dir, "fact_achievements")["fact_achievements"]
