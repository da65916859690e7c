"""Read and write warehouse tables as CSV with a header, the exchange format between jobs and with other systems.

A table is stored in the folder `<folder>/<table>`, or in the single file `<folder>/<table>.csv`. Quotes are
escaped by doubling, backslashes and surrounding whitespace are preserved, and only an empty field is null.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.concurrency import map_concurrently
from playmart.operators.constraints import cast_and_validate
from playmart.storage import files
from playmart.warehouse.schema import TABLES, TableSchema

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # The default is NUL, which would cause a NUL character before a quote to be dropped.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable (one task reads each file), so limit the file size.
_RECORDS_PER_FILE = 1_000_000


class CsvHeaderError(ValueError):
    """Raised when a CSV header is missing or doesn't match the table schema, so no records can be read."""


def write_csv_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> None:
    """Write each table as CSV with its columns in export order, overwriting any existing output."""

    def write_table(name: str) -> None:
        writer = tables[name].select(*TABLES[name].csv_columns).write.mode("overwrite")
        writer.options(**CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE).csv(
            f"{folder}/{name}"
        )

    map_concurrently(spark, write_table, tables)


def find_csv(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of a table's CSV in `folder`, or None if it doesn't exist."""
    return next(
        (
            path
            for path in (f"{folder}/{name}", f"{folder}/{name}.csv")
            if files.exists(spark, path)
        ),
        None,
    )


def read_trusted_csv(spark: SparkSession, folder: str, table: TableSchema) -> DataFrame:
    """Read a table written by `write_csv_tables`, failing on a header mismatch or malformed record."""
    schema = ", ".join(f"{name} {table.types[name]}" for name in table.csv_columns)
    reader = spark.read.options(
        **CSV_OPTIONS,
        multiLine=_has_string_columns(table),
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.schema(schema).csv(f"{folder}/{table.name}").select(*table.columns)


def read_untrusted_csv(spark: SparkSession, path: str, table: TableSchema) -> DataFrame:
    """Read an unvalidated CSV, cast it to the table's types, and flag invalid records in the `misfit` column.

    Columns are matched by header name, in any order. Missing columns are filled with null.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No CSV for {table.name} at {path}")
    options = {**CSV_OPTIONS, "multiLine": _has_string_columns(table)}
    header = (
        spark.read.options(**options).csv(path).columns
        if files.size(spark, path)
        else []
    )
    if not header:
        raise CsvHeaderError(f"{path} has no header")
    if unexpected_columns := [name for name in header if name not in table.columns]:
        raise CsvHeaderError(
            f"{path} has columns that {table.name} lacks: {', '.join(unexpected_columns)}"
        )
    schema = ", ".join(f"{name} string" for name in (*header, "_malformed"))
    raw_df = spark.read.options(
        **options, enforceSchema=False, columnNameOfCorruptRecord="_malformed"
    ).csv(path, schema)
    raw_df = raw_df.withColumns(
        {
            name: F.lit(None).cast("string")
            for name in table.columns
            if name not in header
        }
    )
    return cast_and_validate(raw_df, table.types, F.isnotnull("_malformed")).select(
        *table.columns, "misfit"
    )


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read any CSV with a header, inferring the schema from all rows. A missing path raises an error."""
    return spark.read.options(**CSV_OPTIONS, multiLine=True, inferSchema=True).csv(path)


def _has_string_columns(table: TableSchema) -> bool:
    return "string" in table.types.values()
