"""Parse and score responses from the achievement service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import parse_double, round_two_places
from playmart.functions.records import parse_json
from playmart.games.catalog import popularity_order
from playmart.operators.frames import with_column_evaluated_once
from playmart.operators.ranking import latest_per_key

HTTP_OK = 200
HTTP_FORBIDDEN = 403
HTTP_TOO_MANY_REQUESTS = 429

TOP_GAMES = 500
RESPONSE_ORDER = ("fetched_at", "response_id")

# Percentages are read as strings because the service quotes some of them.
_PAYLOAD_SCHEMA = "struct<achievementpercentages: struct<achievements: array<struct<name: string, percent: string>>>>"


def select_most_played(games: DataFrame, limit: int = TOP_GAMES) -> DataFrame:
    """Return the ID and peak CCU of the top games to look up. Each task emits only its local top `limit` rows."""
    return games.select("game_id", "peak_ccu").orderBy(*popularity_order()).limit(limit)


def last_answers(answers: DataFrame) -> DataFrame:
    """Return the latest response for each game."""
    return latest_per_key(answers, ["game_id"], RESPONSE_ORDER)


def drop_throttled(answers: DataFrame) -> DataFrame:
    """Drop rate-limited (HTTP 429) responses, which carry no information about the game."""
    return answers.where(~F.col("status").eqNullSafe(HTTP_TOO_MANY_REQUESTS))


def parse_achievements(answers: DataFrame) -> DataFrame:
    """Replace `body` with `elements`, the parsed achievements array, which is null for unusable responses.

    A usable response has status 200 and valid JSON with a non-empty array containing only objects.
    """
    payload = parse_json(
        F.when(F.col("status") == HTTP_OK, F.col("body")), _PAYLOAD_SCHEMA
    )
    parsed = with_column_evaluated_once(
        answers, "elements", payload["achievementpercentages"]["achievements"]
    ).drop("body")
    is_usable = (F.size("elements") > 0) & F.forall("elements", F.isnotnull)
    return parsed.withColumn("elements", F.when(is_usable, F.col("elements")))


def mean_percent(achievements: Column | str) -> Column:
    """Compute the mean percentage, summing in array order. Missing or non-numeric percentages count as 0."""

    def add_percent(acc: Column, achievement: Column) -> Column:
        return acc + F.coalesce(parse_double(achievement.percent), F.lit(0.0))

    return F.try_divide(
        F.aggregate(achievements, F.lit(0.0), add_percent), F.array_size(achievements)
    )


def with_scores(answers: DataFrame, failure_score: float | None = 0.0) -> DataFrame:
    """Replace `body` with `element_count` and `avg_ach_pct`, the mean completion rounded to two decimals.

    Unusable responses get a null `element_count` and a score of `failure_score`.
    """
    scored = parse_achievements(answers).withColumns(
        {
            "element_count": F.array_size("elements"),
            "avg_ach_pct": mean_percent("elements"),
        }
    )
    score = F.coalesce(round_two_places(F.col("avg_ach_pct")), F.lit(failure_score))
    return scored.withColumn("avg_ach_pct", score).drop("elements")


def build_achievement_facts(
    answers: DataFrame, failure_score: float | None = 0.0
) -> DataFrame:
    """Build `fact_achievements` from one response per game. Games with a rate-limited response are excluded."""
    return with_scores(drop_throttled(answers), failure_score).select(
        "game_id", "avg_ach_pct"
    )
