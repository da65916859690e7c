"""Read and write path-based Parquet tables."""

from collections.abc import Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.storage import files


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a status report, that can be read without a Python worker."""
    struct_type = _to_struct_type(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table with its columns in schema order. Return an empty DataFrame if it doesn't exist."""
    struct_type = _to_struct_type(schema)
    if not files.exists(spark, path):
        return create_small_df(spark, [], struct_type)
    return spark.read.schema(struct_type).parquet(path).select(*struct_type.names)


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partition_column: str,
    values: Iterable,
) -> DataFrame:
    """Read the partitions for the given date or numeric values, without listing files in other partitions."""
    struct_type = _to_struct_type(schema)
    folders = sorted(
        {f"{partition_column}={value}" for value in values}.intersection(
            files.list_names(spark, path)
        )
    )
    if not folders:
        return create_small_df(spark, [], struct_type)
    reader = spark.read.schema(struct_type).option("basePath", path)
    return reader.parquet(*(f"{path}/{folder}" for folder in folders)).select(
        *struct_type.names
    )


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(
    df: DataFrame, path: str, *partition_by: str, rebalance: bool = True
) -> None:
    """Write `df` with dynamic partition overwrite, leaving partitions it has no rows for unchanged.

    Rebalancing writes a small partition as one file and splits a large one across tasks. With only a
    few partitions the shuffle isn't worth its cost, as every task can simply write to each partition.
    """
    output_df = df.hint("rebalance", *partition_by) if rebalance else df
    output_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", list(partition_by)
    )


def overwrite_daily_partitions(
    df: DataFrame, path: str, day_column: str, day: str | None = None
) -> DataFrame:
    """Overwrite the partition for every day in `df`, or only for the ISO date `day`, and return the full table."""
    if day is None:
        overwrite_partitions(df, path, day_column)
    else:
        target_date = date.fromisoformat(day)
        replace_table(
            df.where(F.col(day_column) == target_date).drop(day_column),
            f"{path}/{day_column}={target_date}",
        )
    return read_table(df.sparkSession, path, df.schema)


def get_partition_values(df: DataFrame, partition_column: str) -> list:
    """Collect the distinct partition values in `df`. The result grows with the partition count, not the row count."""
    return [row[0] for row in df.select(partition_column).distinct().collect()]
