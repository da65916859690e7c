"""Exact order statistics per group, computed from histograms to avoid holding whole groups in memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.concurrency import map_concurrently
from playmart.operators.sequences import SlicedSequences, sum_after, sum_before
from playmart.operators.skew import join_summary
from playmart.storage.scratch import materialize


def _build_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> SlicedSequences:
    counts_df = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_ties"))
    )
    return SlicedSequences.by_order(counts_df, keys, [value_col])


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles of each group's non-null values, interpolating linearly at index p * (n - 1)."""
    tie_count = F.col("_ties")
    count_below = F.col("_below")
    count_above = F.col("_above")
    cumulative_df = (
        _build_histogram(df, keys, value_col)
        .scan(_below=sum_before(tie_count), _above=sum_after(tie_count))
        .rows
    )

    def build_quantile_expr(p: float) -> Column:
        position = (count_below + tie_count + count_above - 1) * p
        lower = F.max(
            F.when(count_below <= F.floor(position), F.col(value_col).cast("double"))
        )
        upper = F.max(
            F.when(count_below <= F.ceil(position), F.col(value_col).cast("double"))
        )
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return cumulative_df.groupBy(*keys).agg(
        *(build_quantile_expr(p).alias(name) for name, p in quantiles.items())
    )


def with_mean_ranks(
    df: DataFrame, keys: Sequence[str], rank_cols: Mapping[str, str]
) -> DataFrame:
    """Add ascending ranks within each group, averaging ties. `rank_cols` maps output names to input columns."""

    def build_rank_lookup(name: str) -> DataFrame:
        cumulative_df = (
            _build_histogram(df, keys, rank_cols[name])
            .scan(_below=sum_before(F.col("_ties")))
            .rows
        )
        return materialize(
            cumulative_df.selectExpr(
                *keys, rank_cols[name], "_ties", f"_below + (_ties + 1) / 2 AS {name}"
            )
        )

    ranked_df = df
    for name, lookup_df in map_concurrently(
        df.sparkSession, build_rank_lookup, rank_cols
    ).items():
        ranked_df = join_summary(
            ranked_df, lookup_df, [*keys, rank_cols[name]], "_ties", "left"
        ).drop("_ties")
    return ranked_df


def correlation(x: str, y: str) -> Column:
    """Return a Pearson correlation aggregate that is null for a constant column, where `corr` would raise."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
