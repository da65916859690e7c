"""Price history and its effect on player counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.dates import HOUR, MICROS_PER_SECOND, seconds_between
from playmart.functions.numbers import percent_to_fraction
from playmart.games.catalog import explode_genres, read_games
from playmart.games.feeds import (
    UPDATE_ORDER,
    to_initial_updates,
    last_updates,
    is_on_sale,
    deduplicate_readings,
)
from playmart.operators.frames import global_aggregate
from playmart.operators.sequences import (
    SlicedSequences,
    first_after,
    last_before,
    sum_before,
)
from playmart.operators.temporal import as_of_join, with_prior_totals
from playmart.registry import job
from playmart.sources.inputs import read_input
from playmart.storage.scratch import checkpoint, resolve_output_folder
from playmart.storage.tables import replace_table

PRICING_COLUMNS = ("delisted", "price", "discount")

_MAX_TIMESTAMP = f"timestamp_micros({2**63 - 1})"


def _build_pricing_history(updates: DataFrame) -> SlicedSequences:
    """Return each game's pricing states in chronological order, keeping the last update per timestamp."""
    states = last_updates(
        updates.select("game_id", *UPDATE_ORDER, *PRICING_COLUMNS), "changed_at"
    )
    return SlicedSequences.by_time(
        states, "game_id", ["changed_at"], key_sample=updates
    )


@job
def price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `price_history`: an SCD Type 2 table of each game's price, discount and listing status.

    A version is valid from `valid_from` until the next starts; the current one has a null `valid_to`. Updates that
    change no tracked column create no version. The discount remains a percentage.
    """
    versions = (
        _build_pricing_history(read_input(spark, data_dir, "game_updates"))
        .scan(previous=last_before(F.struct(*PRICING_COLUMNS)))
        .where(~F.struct(*PRICING_COLUMNS).eqNullSafe(F.col("previous")))
        .scan(earlier=sum_before(F.lit(1)), valid_to=first_after(F.col("changed_at")))
        .rows.selectExpr(
            "game_id",
            "earlier + 1 AS version_no",
            "changed_at AS valid_from",
            "valid_to",
            *PRICING_COLUMNS,
        )
    )
    return replace_table(
        versions, f"{resolve_output_folder(spark, output_dir)}/price_history"
    )


@job
def time_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's time-weighted average price after discounts, and its share of time on sale.

    Covers the intervals in which the game was listed with a price, from its first update to the feed's last.
    """
    updates = read_input(spark, data_dir, "game_updates")
    intervals = (
        _build_pricing_history(updates)
        .scan(until=first_after(F.col("changed_at")))
        .rows
    )
    hours = (
        seconds_between(
            "changed_at",
            F.coalesce("until", global_aggregate(updates, F.max("changed_at"))),
        )
        / HOUR
    )
    priced_intervals = intervals.where("NOT delisted AND price IS NOT NULL").withColumn(
        "hours", hours
    )

    def time_weighted_avg(value: Column) -> Column:
        return F.try_divide(F.sum(value * F.col("hours")), F.sum("hours"))

    return priced_intervals.groupBy("game_id").agg(
        F.sum("hours").alias("listed_hours"),
        time_weighted_avg(
            F.col("price") * (1 - percent_to_fraction(F.zeroifnull("discount")))
        ).alias("avg_paid_price"),
        time_weighted_avg(is_on_sale().cast("int")).alias("sale_share"),
    )


@job
def players_at_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each player count reading to the price and discount in effect as of its timestamp.

    `price_source` is `update` for the game's latest update or `catalog` for the fallback to its catalogue row.
    It is `delisted` or `none` when no price applies.
    """
    raw_readings = read_input(spark, data_dir, "player_counts")
    updates = read_input(spark, data_dir, "game_updates")
    catalog_prices = to_initial_updates(
        read_input(spark, data_dir, "raw_games")
    ).selectExpr(
        "game_id", *UPDATE_ORDER, "'catalog' AS price_source", "price", "discount"
    )
    price_updates = updates.selectExpr(
        "game_id",
        *UPDATE_ORDER,
        "IF(delisted, 'delisted', 'update') AS price_source",
        "IF(delisted, NULL, price) AS price",
        "IF(delisted, NULL, discount) AS discount",
    )
    prices = catalog_prices.unionByName(price_updates.distinct())
    key_sample = raw_readings.select("game_id").union(updates.select("game_id"))
    readings = deduplicate_readings(raw_readings)
    priced_readings = as_of_join(
        readings, prices, "game_id", "observed_at", UPDATE_ORDER, key_sample
    )
    return priced_readings.select(*readings.columns, "state.*").fillna(
        {"price_source": "none"}
    )


def find_sale_periods(updates: DataFrame) -> DataFrame:
    """Return `game_id`, `sale_start`, `sale_end` and `max_discount` for each run of consecutive discounted updates.

    Updates belong to the same sale if they share the same next non-discounted update.
    """
    history = _build_pricing_history(updates).scan(
        sale_end=first_after(F.when(~is_on_sale(), F.col("changed_at")))
    )
    sale_groups = history.rows.where(is_on_sale()).groupBy("game_id", "sale_end")
    sales = sale_groups.agg(
        F.min("changed_at").alias("sale_start"), F.max("discount").alias("max_discount")
    )
    return sales.select("game_id", "sale_start", "sale_end", "max_discount")


@job
def sale_uplift(
    spark: SparkSession, data_dir: str, hours_before: int = 168
) -> DataFrame:
    """Compare a game's mean player count during each sale with a baseline, by default the preceding week.

    A sale is a run of consecutive discounted updates; `sale_end` is null while it is ongoing. `uplift` is the
    sale mean divided by the baseline mean. Both use running totals, avoiding a range join of readings to sales.
    """
    raw_readings = read_input(spark, data_dir, "player_counts")
    updates = read_input(spark, data_dir, "game_updates")
    sales = checkpoint(find_sale_periods(updates))
    boundaries_sql = f"""map('lead_in', timestamp_micros(unix_micros(sale_start) - {hours_before * HOUR * MICROS_PER_SECOND}),
                    'start', sale_start, 'end', coalesce(sale_end, {_MAX_TIMESTAMP}))"""
    boundaries = sales.selectExpr("*", f"explode({boundaries_sql}) AS (mark, instant)")
    key_sample = raw_readings.select("game_id").union(updates.select("game_id"))
    totals = with_prior_totals(
        boundaries,
        deduplicate_readings(raw_readings),
        "game_id",
        "instant",
        "observed_at",
        "player_count",
        key_sample,
    )

    def mean_between(start_label: str, end_label: str) -> Column:
        sign = F.expr(
            f"CASE mark WHEN '{end_label}' THEN 1 WHEN '{start_label}' THEN -1 END"
        )
        return F.try_divide(
            F.sum(sign * F.col("sum_before")), F.sum(sign * F.col("count_before"))
        )

    means = totals.groupBy(*sales.columns).agg(
        mean_between("lead_in", "start").alias("avg_before"),
        mean_between("start", "end").alias("avg_during"),
    )
    return means.withColumn("uplift", F.try_divide("avg_during", "avg_before"))


@job
def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log player count on discount for each genre, with game fixed effects.

    `slope` is the change in ln(1 + players) from a 0% to a 100% discount. Only within-game variation is
    used, so it doesn't matter that popular games are discounted differently from others.
    """
    readings = players_at_price(spark, data_dir).where("discount IS NOT NULL")
    discount = percent_to_fraction(F.col("discount"))
    log_players = F.log1p("player_count")
    count = F.count("*")
    game_stats = readings.groupBy("game_id").agg(
        (F.min(discount) < F.max(discount)).alias("varied"),
        (F.covar_pop(discount, log_players) * count).alias("co_movement"),
        (F.var_pop(discount) * count).alias("movement"),
    )
    games_with_variation = game_stats.where("varied").join(
        read_games(spark, data_dir), "game_id"
    )
    by_genre = explode_genres(games_with_variation, "co_movement", "movement").groupBy(
        "genre_name"
    )
    return by_genre.agg(
        count.alias("game_count"),
        F.try_divide(F.sum("co_movement"), F.sum("movement")).alias("slope"),
    )
