"""Column profiling for any DataFrame. Each profile takes a single scan and returns one row per column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    NumericType,
    StringType,
    StructField,
)

from playmart.functions.text import UNKNOWN, is_placeholder_cell, unknown_list
from playmart.operators.cleaning import columns_of_type, text_list_columns
from playmart.operators.frames import column
from playmart.storage.tables import create_small_df

_TYPE_CATEGORIES = {StringType: "text", ArrayType: "list", NumericType: "number"}


def _get_type_category(field: StructField) -> str:
    return next(
        (
            category
            for data_type, category in _TYPE_CATEGORIES.items()
            if isinstance(field.dataType, data_type)
        ),
        "other",
    )


def _aggregate_to_rows(df: DataFrame, agg_exprs: list[Column]) -> DataFrame:
    return df.agg(F.array(*agg_exprs).alias("summaries")).select(F.inline("summaries"))


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Return each column's data type, type category, and counts of null, placeholder and populated values."""

    def build_profile_expr(field: StructField) -> Column:
        value = column(field.name)
        category = _get_type_category(field)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(category).alias("kind"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(
                is_placeholder_cell(value) if category == "text" else F.lit(False)
            ).alias("placeholder_count"),
        )

    missing_count = F.col("null_count") + F.col("placeholder_count")
    return _aggregate_to_rows(
        df, [build_profile_expr(field) for field in df.schema]
    ).withColumns(
        {
            "filled_count": F.col("row_count") - missing_count,
            "missing_share": F.try_divide(missing_count, "row_count"),
        }
    )


def profile_unknown_values(df: DataFrame) -> DataFrame:
    """Return each column's position, null count, and count of `Unknown` or `["Unknown"]` values."""
    fill_values = dict.fromkeys(columns_of_type(df, StringType), F.lit(UNKNOWN))
    fill_values.update(dict.fromkeys(text_list_columns(df), unknown_list()))
    agg_exprs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.count_if(column(name).isNull()).alias("null_count"),
            F.count_if(
                column(name) == fill_values[name]
                if name in fill_values
                else F.lit(False)
            ).alias("unknown_count"),
        )
        for position, name in enumerate(df.columns, start=1)
    ]
    return _aggregate_to_rows(df, agg_exprs)


def numeric_summary(df: DataFrame) -> DataFrame:
    """Return counts, range, mean and sample standard deviation for each int or double column.

    Values are counted before the shuffle, and every statistic, including the exact distinct count, is
    derived from that histogram.
    """
    numeric_cols = columns_of_type(df, IntegerType, DoubleType)
    values = F.array(*(column(name).cast("double") for name in numeric_cols)).cast(
        "array<double>"
    )
    unpivoted_df = df.select(F.posexplode(values).alias("place", "value")).where(
        "value IS NOT NULL"
    )
    histogram_df = unpivoted_df.groupBy("place", "value").agg(F.count("*").alias("n"))
    stats_df = histogram_df.groupBy("place").agg(
        F.sum("n").alias("value_count"),
        F.expr("sum(n) FILTER (WHERE value = 0) AS zero_count"),
        F.count("*").alias("distinct_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.expr("IF(count(*) = 1, min(value), sum(value * n) / sum(n)) AS mean_value"),
    )
    # `stats_df` has one row per column. Squaring deviations from the mean avoids catastrophic cancellation.
    summary_df = (
        histogram_df.join(F.broadcast(stats_df), "place")
        .groupBy(*stats_df.columns)
        .agg(
            F.expr(
                "sqrt(try_divide(sum(n * pow(value - mean_value, 2)), sum(n) - 1)) AS stddev_value"
            )
        )
    )
    columns_df = create_small_df(
        df.sparkSession, enumerate(numeric_cols), "place int, column_name string"
    )
    return (
        columns_df.join(summary_df, "place", "left")
        .fillna(0, ["value_count", "zero_count", "distinct_count"])
        .drop("place")
    )


def drop_sparse_columns(df: DataFrame, missing_threshold: float = 0.5) -> DataFrame:
    """Drop columns whose fraction of nulls and placeholders reaches the threshold; a no-op for empty input."""
    sparse_columns_df = (
        profile_missing_values(df)
        .where(F.col("missing_share") >= missing_threshold)
        .select("column_name")
    )
    return df.drop(*(row.column_name for row in sparse_columns_df.collect()))
