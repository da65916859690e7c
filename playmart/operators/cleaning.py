"""Column-level cleaning for any DataFrame. None of these transformations cause a shuffle."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType

from playmart.functions.text import CELL_PLACEHOLDERS, UNKNOWN, unknown_list
from playmart.operators.frames import column


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the columns that have one of the given types."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def text_list_columns(df: DataFrame) -> list[str]:
    """Return the names of the `array<string>` columns."""
    array_cols = columns_of_type(df, ArrayType)
    return [
        name
        for name in array_cols
        if isinstance(df.schema[name].dataType.elementType, StringType)
    ]


def placeholders_to_null(df: DataFrame) -> DataFrame:
    """Replace placeholder values with null in every string column. Arrays are not inspected."""
    return df.replace(list(CELL_PLACEHOLDERS), None)


def fill_unknown(df: DataFrame) -> DataFrame:
    """Fill null strings with `Unknown` and null string arrays with `["Unknown"]`. Numeric nulls are unchanged."""
    filled_arrays = {
        name: F.coalesce(column(name), unknown_list()) for name in text_list_columns(df)
    }
    return df.fillna(UNKNOWN).withColumns(filled_arrays)


def zeros_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace 0 with null in the given columns, skipping any that are not in `df`."""
    return df.withColumns(
        {name: F.nullifzero(column(name)) for name in columns if name in df.columns}
    )
