"""Window functions for skewed keys that are too large for one task.

A standard window sends all rows of a key to one task. Here a key's rows are split into consecutive slices.
Each slice is scanned independently, then combined with one partial aggregate row per slice of the same key.
The result equals that of the standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.dates import MINUTE, period_number
from playmart.operators.ranking import SortOrder, range_partition_and_sort
from playmart.operators.skew import find_hot_keys

_FIRST_SLICE = -(2**63)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over the rows strictly before the current row or, if `backwards`, strictly after it.

    `fold` aggregates values in window order, and `join` merges the partial result from the row's own slice
    with that from the other slices. For order-dependent aggregates, `pick` selects each slice's value.
    """

    value: Column
    fold: Callable[[Column], Column]
    join: Callable[[Column, Column], Column]
    pick: Callable[[Column, Column], Column] | None = None
    backwards: bool = False

    def over(self, value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        window = Window.partitionBy(*keys).orderBy(
            *map(F.desc if self.backwards else F.asc, order)
        )
        return self.fold(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def of_slice(self, order: Sequence[str]) -> Column:
        if self.pick is None:
            return self.fold(self.value)
        return self.pick(self.value, F.when(self.value.isNotNull(), F.struct(*order)))


def sum_before(value: Column) -> RunningAggregate:
    """Sum the preceding rows, defaulting to 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry)
    )


def sum_after(value: Column) -> RunningAggregate:
    """Sum the following rows, defaulting to 0 if there are none."""
    return replace(sum_before(value), backwards=True)


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum of the preceding rows."""
    return RunningAggregate(value, F.max, F.greatest)


def last_before(value: Column) -> RunningAggregate:
    """Take the last non-null value of the preceding rows."""
    return RunningAggregate(value, _last_non_null, F.coalesce, pick=F.max_by)


def first_after(value: Column) -> RunningAggregate:
    """Take the first non-null value of the following rows."""
    return RunningAggregate(
        value, _last_non_null, F.coalesce, pick=F.min_by, backwards=True
    )


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


@dataclass(frozen=True)
class SlicedSequences:
    """Rows ordered within each key and split into slices. Keys must not be null.

    `is_cut` selects the keys that may span multiple slices; other keys need no partial aggregates.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_cut: Column

    @classmethod
    def by_order(
        cls, df: DataFrame, keys: Sequence[str], order: SortOrder
    ) -> SlicedSequences:
        """Split into balanced slices with a global sort. `keys` may be empty; `order` must have no ties."""
        return cls(
            range_partition_and_sort(df, [*keys, *order]), keys, ["_place"], F.lit(True)
        )

    @classmethod
    def by_time(
        cls,
        df: DataFrame,
        key: str,
        order: Sequence[str],
        key_sample: DataFrame,
        slice_seconds: int = 10 * MINUTE,
    ) -> SlicedSequences:
        """Split only the hot keys into time buckets, which avoids materializing a global sort of a large feed.

        `order` starts with a timestamp, with nulls sorting first. Hot keys are counted in
        `key_sample`, usually the feed's raw table; it affects partition balance but never the result.
        """
        hot_keys_df = find_hot_keys(key_sample.groupBy(key).count(), [key], "count")
        is_hot = F.col(key).isin([row[key] for row in hot_keys_df.collect()])
        time_bucket = F.when(is_hot, period_number(order[0], slice_seconds))
        return cls(
            df.withColumn("_slice", F.coalesce(time_bucket, F.lit(_FIRST_SLICE))),
            [key],
            order,
            is_hot,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows, including columns added by `scan` and excluding the internal slice columns."""
        return self.sliced.drop("_slice", "_place")

    def where(self, condition: Column | str) -> SlicedSequences:
        """Filter the rows, preserving their slice assignments."""
        return replace(self, sliced=self.sliced.where(condition))

    def scan(self, **aggregates: RunningAggregate) -> SlicedSequences:
        """Add running aggregates as columns with the given names."""
        slice_keys = [*self.keys, "_slice"]
        local_exprs = {}
        carry_exprs = {}
        merged_exprs = {}
        for name, aggregate in aggregates.items():
            local_exprs[name] = aggregate.over(aggregate.value, slice_keys, self.order)
            carry_exprs[f"_far_{name}"] = aggregate.over(
                F.col(name), self.keys, ["_slice"]
            )
            merged_exprs[name] = aggregate.join(F.col(name), F.col(f"_far_{name}"))
        multi_slice_df = self.sliced.where(self.is_cut)
        partials_df = multi_slice_df.groupBy(*slice_keys).agg(
            *(agg.of_slice(self.order).alias(name) for name, agg in aggregates.items())
        )
        carry_df = (
            partials_df.withColumns(carry_exprs)
            .drop(*aggregates)
            .dropna("all", subset=list(carry_exprs))
        )
        scanned_df = self.sliced.withColumns(local_exprs).join(
            carry_df, slice_keys, "left"
        )
        return replace(
            self, sliced=scanned_df.withColumns(merged_exprs).drop(*carry_exprs)
        )
