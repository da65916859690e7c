"""Assign and look up dense surrogate keys for dimension tables.

A key table holds the surrogate key, the dimension member and `use_count`, the number of rows with that member.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.ranking import SortOrder, number_rows
from playmart.operators.skew import join_summary


def find_first_occurrences(
    df: DataFrame, member_col: str, order_by: SortOrder
) -> DataFrame:
    """Return each distinct non-null member with `first_seen` (its minimum `order_by` value) and `use_count`."""
    non_null_df = df.where(F.col(member_col).isNotNull())
    return non_null_df.groupBy(member_col).agg(
        F.min(F.struct(*order_by)).alias("first_seen"), F.count("*").alias("use_count")
    )


def assign_first_seen_keys(
    df: DataFrame, member_col: str, key_col: str, order_by: SortOrder
) -> DataFrame:
    """Build a key table that numbers the members 1..N in order of first occurrence."""
    members = find_first_occurrences(df, member_col, order_by)
    return number_rows(members, ["first_seen", member_col], key_col).select(
        key_col, member_col, "use_count"
    )


def assign_sorted_keys(df: DataFrame, member_col: str, key_col: str) -> DataFrame:
    """Build a key table that numbers the members 1..N in ascending order. Strings sort by code point."""
    members = (
        df.where(F.col(member_col).isNotNull())
        .groupBy(member_col)
        .agg(F.count("*").alias("use_count"))
    )
    return number_rows(members, [member_col], key_col).select(
        key_col, member_col, "use_count"
    )


def assign_incremental_keys(
    dimension: DataFrame, first_occurrences: DataFrame, member_col: str, key_col: str
) -> DataFrame:
    """Assign keys to new members in a `find_first_occurrences` result, starting after the dimension's maximum key."""
    max_key = dimension.agg(F.max(key_col)).first()[0] or 0
    new_members = first_occurrences.join(dimension, member_col, "left_anti")
    return number_rows(
        new_members, ["first_seen", member_col], key_col, start=max_key + 1
    ).select(key_col, member_col)


def look_up_keys(df: DataFrame, key_table: DataFrame, member_col: str) -> DataFrame:
    """Replace the member column with its surrogate key, which is null for unmatched members."""
    return join_summary(df, key_table, [member_col], "use_count", "left").drop(
        member_col, "use_count"
    )
