"""Small helpers for composing DataFrame queries."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def row_counts(dfs: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return one row per DataFrame, with its name in `name_col` and its `row_count`."""
    return union_all(
        df.agg(F.lit(name).alias(name_col), F.count("*").alias("row_count"))
        for name, df in dfs.items()
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that uses it, but does not inline generator output.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of `df` as a scalar subquery that any DataFrame can use."""
    return df.agg(aggregate).scalar()


def any_null(columns: Iterable[str]) -> Column:
    """Return whether any of the given columns is null."""
    return reduce(or_, map(F.isnull, columns))


def column(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots and spaces are treated literally."""
    return F.col(f"`{name.replace('`', '``')}`")
