"""Reports on the landed responses from the achievement service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.dates import utc_date
from playmart.functions.numbers import parse_double
from playmart.games.achievements import (
    RESPONSE_ORDER,
    HTTP_OK,
    HTTP_FORBIDDEN,
    HTTP_TOO_MANY_REQUESTS,
    last_answers,
    drop_throttled,
    parse_achievements,
    with_scores,
)
from playmart.games.catalog import popularity_order, explode_genres, read_games
from playmart.operators.ranking import number_rows
from playmart.operators.skew import join_summary
from playmart.registry import job
from playmart.sources.inputs import read_input
from playmart.storage.scratch import materialize

_OUTCOMES = ("usable", "unusable", "throttled", "refused", "failed")


@job
def lookup_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily lookups by outcome: usable, unusable, throttled, refused or failed.

    Responses are deduplicated and grouped by UTC date. `unusable` is HTTP 200 without a parseable achievement
    list, `throttled` is 429, `refused` is 403, and `failed` covers all other errors.
    """
    status = F.col("status")
    outcome = (
        F.when(F.isnotnull("elements"), "usable")
        .when(status == HTTP_OK, "unusable")
        .when(status == HTTP_TOO_MANY_REQUESTS, "throttled")
        .when(status == HTTP_FORBIDDEN, "refused")
        .otherwise("failed")
    )
    responses_df = parse_achievements(read_input(spark, data_dir, "api_responses"))
    outcomes_df = responses_df.select(
        "response_id",
        "game_id",
        utc_date("fetched_at").alias("fetch_date"),
        outcome.alias("outcome"),
    )
    return (
        outcomes_df.distinct()
        .groupBy("fetch_date")
        .agg(
            F.count("*").alias("request_count"),
            F.count_distinct("game_id").alias("game_count"),
            *(
                F.count_if(F.col("outcome") == name).alias(f"{name}_count")
                for name in _OUTCOMES
            ),
        )
    )


@job
def achievement_failure_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the downward bias in each genre's mean completion caused by storing failed lookups as zeros.

    Uses each game's latest response, excluding the game if that response was throttled. `avg_with_failures`
    includes failures as zeros, as the warehouse does, while `avg_usable` excludes them.
    """
    scores_df = with_scores(
        drop_throttled(last_answers(read_input(spark, data_dir, "api_responses")))
    )
    games_df = explode_genres(
        scores_df.join(read_games(spark, data_dir), "game_id"),
        "element_count",
        "avg_ach_pct",
    )
    return games_df.groupBy("genre_name").agg(
        F.count("*").alias("scored_count"),
        F.count("element_count").alias("usable_count"),
        F.avg("avg_ach_pct").alias("avg_with_failures"),
        F.expr(
            "avg(avg_ach_pct) FILTER (WHERE element_count IS NOT NULL) AS avg_usable"
        ),
    )


@job
def lookup_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a retry queue of games whose latest lookup was throttled or hit a transient error, most played first.

    A game's current failure streak is every response after its latest non-retryable one, so no window is needed.
    """
    responses_df = read_input(spark, data_dir, "api_responses").select(
        "game_id",
        F.struct(*RESPONSE_ORDER, "status").alias("answer"),
        F.expr(
            f"status IS NULL OR status = {HTTP_TOO_MANY_REQUESTS} OR status BETWEEN 500 AND 599"
        ).alias("retryable"),
    )
    retry_state_df = responses_df.groupBy("game_id").agg(
        F.expr("max(answer) FILTER (WHERE NOT retryable) AS settled"),
        F.max_by("retryable", "answer").alias("failing"),
        F.count_if("retryable").alias("failures"),
    )
    peak_ccu_df = read_input(spark, data_dir, "raw_games").select("game_id", "peak_ccu")
    failing_games_df = materialize(
        retry_state_df.where("failing").join(peak_ccu_df, "game_id")
    )
    failure_streaks_df = (
        join_summary(
            responses_df.where("retryable").distinct(),
            failing_games_df,
            ["game_id"],
            "failures",
        )
        .where("settled IS NULL OR answer > settled")
        .groupBy("game_id", "peak_ccu")
        .agg(
            F.count("*").alias("failure_count"),
            F.min("answer.fetched_at").alias("failing_since"),
            F.max("answer")["status"].alias("last_status"),
        )
    )
    queue_df = number_rows(failure_streaks_df, popularity_order(), "queue_pos")
    return queue_df.select(
        "game_id", "queue_pos", "failure_count", "failing_since", "last_status"
    )


@job
def rarest_achievements(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """List the `count` rarest achievements in each game's latest usable response, to supplement mean completion."""
    usable_df = parse_achievements(read_input(spark, data_dir, "api_responses")).where(
        "elements IS NOT NULL"
    )
    achievements = F.transform(
        "elements",
        lambda item, index: F.struct(
            parse_double(item.percent).alias("pct"), index, item["name"].alias("name")
        ),
    )
    rarest = F.slice(
        F.sort_array(F.filter(achievements, lambda item: item.pct.isNotNull())),
        1,
        count,
    )
    latest_responses_df = last_answers(
        usable_df.select("game_id", *RESPONSE_ORDER, rarest.alias("rarest"))
    )
    return latest_responses_df.select(
        "game_id", F.posexplode("rarest").alias("place", "item")
    ).selectExpr(
        "game_id",
        "place + 1 AS rank_no",
        "item.name AS achievement_name",
        "item.pct AS earned_pct",
    )


@job
def reconcile_achievement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each game's achievement count in the catalogue with the count in its latest usable response."""
    usable_df = parse_achievements(read_input(spark, data_dir, "api_responses")).where(
        "elements IS NOT NULL"
    )
    service_counts_df = last_answers(
        usable_df.selectExpr(
            "game_id", *RESPONSE_ORDER, "size(elements) AS service_count"
        )
    )
    catalog_counts_df = read_input(spark, data_dir, "raw_games").selectExpr(
        "game_id", "achievements AS catalog_count"
    )
    verdict_sql = """CASE WHEN service_count IS NULL THEN 'unconfirmed' WHEN catalog_count IS NULL THEN 'only_in_service'
                      WHEN catalog_count = service_count THEN 'agrees' ELSE 'differs' END AS verdict"""
    return catalog_counts_df.join(service_counts_df, "game_id", "left").selectExpr(
        *catalog_counts_df.columns, "service_count", verdict_sql
    )
