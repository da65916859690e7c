"""Transformations shared by the batch and streaming jobs for catalogue updates and polled player counts.

Both feeds contain duplicate and late-arriving rows, so the logic relies on event time and IDs, not arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import utc_date
from playmart.operators.ranking import latest_per_key

UPDATE_ORDER = ("changed_at", "update_id")


def filter_valid_readings(player_counts: DataFrame) -> DataFrame:
    """Keep readings with a non-negative count. Duplicates remain, but don't affect max, min or latest values."""
    return player_counts.where("player_count >= 0").select(
        "reading_id", "game_id", "observed_at", "player_count"
    )


def deduplicate_readings(player_counts: DataFrame) -> DataFrame:
    """Return the distinct valid readings. The shuffle key includes `reading_id`, so popular games don't cause skew."""
    return filter_valid_readings(player_counts).distinct()


def daily_peaks(player_counts: DataFrame) -> DataFrame:
    """Compute `peak_players` per game and UTC `stat_date` from the valid readings."""
    by_day = filter_valid_readings(player_counts).groupBy(
        "game_id", utc_date("observed_at").alias("stat_date")
    )
    return by_day.agg(F.max("player_count").alias("peak_players"))


def to_initial_updates(games: DataFrame) -> DataFrame:
    """Convert catalogue rows to updates with a null timestamp and ID, so any real update supersedes them."""
    return games.withColumns(
        {
            "delisted": F.lit(False),
            "changed_at": F.lit(None).cast("timestamp"),
            "update_id": F.lit(None).cast("bigint"),
        }
    )


def last_updates(updates: DataFrame, *within: str) -> DataFrame:
    """Return the latest update for each game, optionally also grouped by the `within` columns."""
    return latest_per_key(updates, ["game_id", *within], UPDATE_ORDER)


def is_on_sale() -> Column:
    """Check whether an update marks its game as listed and discounted. The result is never null."""
    return F.expr("NOT delisted AND coalesce(discount > 0, false)")
