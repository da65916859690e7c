"""Temporal joins. Each makes one ordered pass over both inputs instead of generating row pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.frames import global_aggregate
from playmart.operators.sequences import SlicedSequences, last_before, sum_before

_TIMELINE_ORDER = ("_at", "_side", "_tie")


def _build_timeline(
    first_df: DataFrame, second_df: DataFrame, key: str, key_sample: DataFrame
) -> SlicedSequences:
    """Union both inputs, ordered by `_at` within each key. On equal timestamps, `first_df` rows sort first."""
    first_df = first_df.withColumn("_side", F.lit(1))
    second_df = second_df.withColumn("_side", F.lit(2))
    union_df = first_df.unionByName(second_df, allowMissingColumns=True)
    return SlicedSequences.by_time(
        union_df,
        key,
        [name for name in _TIMELINE_ORDER if name in union_df.columns],
        key_sample,
    )


def as_of_join(
    df: DataFrame,
    states_df: DataFrame,
    key: str,
    time_col: str,
    state_order: Sequence[str],
    key_sample: DataFrame,
) -> DataFrame:
    """Add a `state` struct with the key's latest state at or before `time_col`, or null if there is none.

    `state_order` is an effective timestamp followed by any tie-breakers; a null timestamp means an
    unbounded start. Hot keys are counted in `key_sample`.
    """
    valid_from_col, *tie_breakers = state_order
    payload_cols = [
        name for name in states_df.columns if name != key and name not in state_order
    ]
    changes_df = states_df.select(
        key,
        F.col(valid_from_col).alias("_at"),
        F.struct(*tie_breakers).alias("_tie"),
        F.struct(*payload_cols).alias("_state"),
    )
    timeline = _build_timeline(
        changes_df, df.withColumnRenamed(time_col, "_at"), key, key_sample
    )
    joined_df = timeline.scan(state=last_before(F.col("_state"))).rows.where(
        "_side = 2"
    )
    return joined_df.withColumnRenamed("_at", time_col).select(*df.columns, "state")


def with_prior_totals(
    df: DataFrame,
    events_df: DataFrame,
    key: str,
    time_col: str,
    event_time_col: str,
    value_col: str,
    key_sample: DataFrame,
) -> DataFrame:
    """Add `count_before` and `sum_before`, aggregated over the key's events strictly before `time_col`.

    To aggregate a time range, subtract the totals at its two endpoints, regardless of range length or overlap.
    """
    event_values_df = events_df.select(
        key, F.col(event_time_col).alias("_at"), F.col(value_col).alias("_value")
    )
    timeline = _build_timeline(
        df.withColumnRenamed(time_col, "_at"), event_values_df, key, key_sample
    )
    running_totals = timeline.scan(
        count_before=sum_before(F.isnotnull("_value").cast("int")),
        sum_before=sum_before(F.col("_value")),
    )
    return (
        running_totals.rows.where("_side = 1")
        .withColumnRenamed("_at", time_col)
        .select(*df.columns, "count_before", "sum_before")
    )


def expand_spans_to_days(
    spans_df: DataFrame, days_df: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Explode each span into one row per date of `days_df` in [`start_col`, `end_col`); a null bound is open-ended.

    `days_df` has one date column, whose name is used in the output. Its distinct values are collected into
    a single array, whose size is bounded by the number of calendar days.
    """
    (date_col,) = days_df.columns
    with_days_df = spans_df.withColumn(
        "_days", global_aggregate(days_df, F.collect_set(date_col))
    )
    days_in_span = F.expr(
        f"filter(_days, day -> coalesce(day >= {start_col}, true) AND coalesce(day < {end_col}, true))"
    )
    return with_days_df.select(
        *spans_df.columns, F.explode(days_in_span).alias(date_col)
    )
