"""Exports staged for loading as `(record_id, export_no, table_name, csv_text)` rows.

Records from all eight tables are interleaved. They are read in a single scan rather than one scan
per table, with each record's schema looked up by `table_name`.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.records import csv_fields
from playmart.operators.constraints import cast_and_validate
from playmart.operators.frames import union_all, with_column_evaluated_once
from playmart.sources.inputs import read_input
from playmart.storage.scratch import materialize
from playmart.warehouse.schema import COLUMN_TYPES, TABLES, TableSchema

# The tables that are staged in `staged_lookups`; all others are in `staged_records`.
LOOKUP_TABLES = ("dim_genres", "dim_date")

RECORD_KEY_COLUMNS = ("export_no", "table_name", "record_id")


def read_staged(spark: SparkSession, data_dir: str, *table_names: str) -> DataFrame:
    """Read the staged records for the given tables, or for all eight by default."""
    sources: dict[str, list[str]] = {}
    for name in table_names or TABLES:
        sources.setdefault(
            "staged_lookups" if name in LOOKUP_TABLES else "staged_records", []
        ).append(name)
    return union_all(
        read_input(spark, data_dir, src).where(F.col("table_name").isin(sources[src]))
        for src in sources
    )


def build_per_table_expr(
    sql_for_table: Callable[[TableSchema], object | None],
) -> Column:
    """Build a CASE expression on `table_name` from `sql_for_table`. Tables for which it returns None get null."""
    cases = {table.name: sql_for_table(table) for table in TABLES.values()}
    branches = " ".join(
        f"WHEN '{name}' THEN {sql}" for name, sql in cases.items() if sql is not None
    )
    return F.expr(f"CASE table_name {branches} END")


def primary_key() -> Column:
    """Return the primary key of a typed record from any table as the array column `key`."""
    return build_per_table_expr(
        lambda table: f"array({', '.join(table.primary_key)})"
    ).alias("key")


def split_records(staged: DataFrame) -> DataFrame:
    """Split `csv_text` into `fields`, and flag records that are null or have the wrong field count as `malformed`."""
    split = with_column_evaluated_once(staged, "fields", csv_fields(F.col("csv_text")))
    return split.withColumn(
        "malformed",
        ~F.array_size("fields").eqNullSafe(
            build_per_table_expr(lambda table: len(table.columns))
        ),
    )


def explode_record_fields(staged: DataFrame) -> DataFrame:
    """Explode records into one row per field, with its `column_name`, `declared_type` and unquoted `raw_value`.

    A malformed record produces a single row instead, with the column name `*` and its full text.
    """
    fields = F.posexplode_outer(F.expr("IF(malformed, NULL, fields)")).alias(
        "place", "field"
    )
    column_names = build_per_table_expr(lambda table: f"array{table.csv_columns}")
    column_types = build_per_table_expr(
        lambda table: f"array{tuple(table.types[name] for name in table.csv_columns)}"
    )
    malformed_text = F.expr("IF(malformed, csv_text, NULL) AS text")
    exploded = split_records(staged).select(
        *RECORD_KEY_COLUMNS, "malformed", malformed_text, fields
    )
    return exploded.select(
        *RECORD_KEY_COLUMNS,
        "malformed",
        F.coalesce(F.get(column_names, "place"), F.lit("*")).alias("column_name"),
        F.get(column_types, "place").alias("declared_type"),
        F.coalesce("text", "field").alias("raw_value"),
    )


def _place(table: TableSchema, column: str) -> int:
    return table.csv_columns.index(column) if column in table.columns else -1


def parse_typed_records(staged: DataFrame) -> DataFrame:
    """Add every warehouse column, cast to its declared type, plus the `malformed` and `misfit` flags.

    A column is null if it isn't in the record's table, or if its field is empty or invalid for the type.
    """
    # Plain array lookups keep the generated code small enough for the JVM to compile.
    field_indexes = build_per_table_expr(
        lambda table: f"array{tuple(_place(table, name) for name in COLUMN_TYPES)}"
    )
    split = split_records(staged).withColumn("places", field_indexes)
    fields = {
        name: F.get("fields", F.get("places", index))
        for index, name in enumerate(COLUMN_TYPES)
    }
    untyped = split.withColumns(fields).drop("fields", "places")
    return cast_and_validate(untyped, COLUMN_TYPES, F.col("malformed"))


@dataclass(frozen=True)
class StagedExport:
    """The typed records and record counts of one export, keyed by table name."""

    number: int
    tables: dict[str, DataFrame]
    record_counts: dict[str, int]


def split_exports(staged: DataFrame) -> list[StagedExport]:
    """Split staged records into exports, oldest first.

    The CSV text is parsed once and materialized, partitioned by export and table, so a load scans only its own records.
    """
    typed = materialize(
        parse_typed_records(staged).drop("csv_text"), "export_no", "table_name"
    )
    exports: dict[int, StagedExport] = {}
    for export_no, table_name, count in sorted(
        typed.groupBy("export_no", "table_name").count().collect()
    ):
        export = exports.setdefault(export_no, StagedExport(export_no, {}, {}))
        records = typed.where(
            f"export_no = {export_no} AND table_name = '{table_name}'"
        )
        export.tables[table_name] = records.select(
            *TABLES[table_name].columns, "misfit"
        )
        export.record_counts[table_name] = count
    return list(exports.values())
