"""Type and integrity constraint checks, expressed as queries that return the violations.

Parquet tables do not enforce key constraints, so loaders run these checks before writing.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import ISO_FORMAT, parse_date
from playmart.functions.numbers import parse_double, parse_integer
from playmart.operators.skew import join_lookup


def parse_as(text: Column, data_type: str) -> Column:
    """Parse a string column as `data_type`, returning null for invalid values."""
    match data_type:
        case "string":
            return text
        case "int" | "bigint":
            return parse_integer(text, data_type)
        case "double":
            return parse_double(text)
        case "date":
            return parse_date(text, ISO_FORMAT)
    raise ValueError(f"No rule to read text as {data_type}")


def cast_and_validate(
    df: DataFrame, column_types: Mapping[str, str], is_malformed: Column
) -> DataFrame:
    """Cast string columns to `column_types`, and flag rows that are malformed or fail a cast as `misfit`."""
    raw_cols = {
        name: f"_text_{name}"
        for name, data_type in column_types.items()
        if data_type != "string"
    }
    typed_df = df.withColumnsRenamed(raw_cols).withColumns(
        {
            name: parse_as(F.col(raw_col), column_types[name])
            for name, raw_col in raw_cols.items()
        }
    )
    cast_failures = (
        F.expr(f"{raw_col} IS NOT NULL AND {name} IS NULL")
        for name, raw_col in raw_cols.items()
    )
    return typed_df.select(
        *df.columns, reduce(or_, cast_failures, is_malformed).alias("misfit")
    )


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with their `record_count` and any extra aggregates. Keys containing a null are ignored."""
    key_counts = (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(F.count("*").alias("record_count"), *extra_aggs)
    )
    return key_counts.where("record_count > 1")


def find_orphans(
    child_df: DataFrame, parent_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return child rows whose foreign key contains no null and matches no parent. Parent keys should be unique."""
    return join_lookup(
        child_df.dropna(subset=list(key_cols)),
        parent_df.select(*key_cols),
        key_cols,
        "left_anti",
    )
