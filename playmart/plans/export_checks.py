"""Record-level validation of staged exports, reporting violations that would fail a load.

Except for the type check, these jobs skip malformed records and treat unparseable fields as null.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.numbers import INTEGER, parse_double
from playmart.functions.text import is_full_match
from playmart.operators.constraints import find_orphans, parse_as, find_duplicate_keys
from playmart.operators.skew import join_lookup
from playmart.registry import job
from playmart.sources.staged_exports import (
    RECORD_KEY_COLUMNS,
    build_per_table_expr,
    primary_key,
    read_staged,
    explode_record_fields,
    parse_typed_records,
)
from playmart.storage.scratch import materialize
from playmart.warehouse.schema import COLUMN_TYPES, DIMENSIONS, TABLES, TableSchema

# Inferred types from narrowest to widest; a column gets the widest type required by any of its values.
_INFERRED_TYPES = ("empty", "bigint", "double", "string")


def _read_well_formed(
    spark: SparkSession, data_dir: str, *table_names: str
) -> DataFrame:
    return parse_typed_records(read_staged(spark, data_dir, *table_names)).where(
        "NOT malformed"
    )


@job
def read_staged_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read staged `fact_game_statistics` records using the warehouse's types and column order.

    An unparseable field becomes null without affecting other fields. Games are not deduplicated.
    """
    table = TABLES["fact_game_statistics"]
    return _read_well_formed(spark, data_dir, table.name).select(
        "record_id", "export_no", *table.columns
    )


@job
def infer_staged_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each staged column's type from all its values, to detect schema drift between exports.

    The declared type is ignored. Inference tries bigint, then double, then string, so a single `17.0` or `NA`
    widens the column. An all-null column is reported as `empty`.
    """
    value = F.col("raw_value")
    type_index = (
        F.when(value.isNull(), 0)
        .when(
            F.when(is_full_match(value, INTEGER), value).try_cast("bigint").isNotNull(),
            1,
        )
        .when(parse_double(value).isNotNull(), 2)
        .otherwise(3)
    )
    fields_df = explode_record_fields(read_staged(spark, data_dir)).where(
        "NOT malformed"
    )
    return fields_df.groupBy("export_no", "table_name", "column_name").agg(
        F.get(F.lit(list(_INFERRED_TYPES)), F.max(type_index)).alias("inferred_type"),
        F.count(value).alias("value_count"),
        F.count_if(value.isNull()).alias("null_count"),
    )


@job
def check_staged_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed records and fields that can't be parsed as their declared type.

    A record that is null or has the wrong number of fields is reported once, under the column name `*`.
    Numbers and dates must not be padded. Integers may end in `.0`.
    """
    value = F.col("raw_value")
    is_invalid = F.when(F.col("malformed"), True).when(value.isNull(), False)
    for data_type in sorted(set(COLUMN_TYPES.values())):
        is_invalid = is_invalid.when(
            F.col("declared_type") == data_type, parse_as(value, data_type).isNull()
        )
    return (
        explode_record_fields(read_staged(spark, data_dir))
        .where(is_invalid)
        .select(*RECORD_KEY_COLUMNS, "column_name", "raw_value")
    )


@job
def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report primary keys that contain a null or are duplicated within an export.

    Keys are compared numerically, so `17` and `17.0` are duplicates. The same key may appear in another export.
    """
    key_counts_df = (
        _read_well_formed(spark, data_dir)
        .groupBy("export_no", "table_name", primary_key())
        .count()
    )
    return key_counts_df.selectExpr(
        "export_no",
        "table_name",
        "array_join(CAST(key AS array<string>), ',', 'null') AS key_value",
        "CASE WHEN exists(key, part -> part IS NULL) THEN 'null_key' WHEN count > 1 THEN 'repeated' END AS problem",
        "count AS record_count",
    ).where("problem IS NOT NULL")


@job
def check_unique_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate genre, publisher and developer names within an export."""
    records_df = _read_well_formed(
        spark, data_dir, *(name for name, table in TABLES.items() if table.unique_name)
    )
    members_df = records_df.withColumn(
        "member_name", build_per_table_expr(lambda table: table.unique_name)
    )
    return find_duplicate_keys(
        members_df,
        ["export_no", "table_name", "member_name"],
        F.min("record_id").alias("first_record_id"),
    )


@job
def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records with a null in a primary key or unique name column."""

    def build_null_columns_sql(table: TableSchema) -> str:
        return "array({})".format(
            ", ".join(f"IF({name} IS NULL, '{name}', NULL)" for name in table.required)
        )

    null_checks_df = _read_well_formed(spark, data_dir).select(
        *RECORD_KEY_COLUMNS,
        F.explode(build_per_table_expr(build_null_columns_sql)).alias("column_name"),
    )
    return null_checks_df.where("column_name IS NOT NULL")


@job
def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bridge and fact records that reference a missing dimension row.

    An export that lacks a dimension is checked against the most recent earlier export that includes it.
    """

    def build_foreign_keys_sql(table: TableSchema) -> str | None:
        structs_sql = ", ".join(
            f"struct('{column}' AS column_name, '{parent}' AS parent_table, {column} AS id)"
            for column, parent in table.foreign_keys.items()
        )
        return f"array({structs_sql})" if structs_sql else None

    dimension_keys = {table.name: table.primary_key[0] for table in DIMENSIONS}
    records_df = materialize(
        _read_well_formed(spark, data_dir).select(
            *RECORD_KEY_COLUMNS, *dimension_keys.values()
        )
    )
    parents_df = records_df.where(F.col("table_name").isin(*dimension_keys)).select(
        F.col("table_name").alias("parent_table"),
        F.col("export_no").alias("parent_export"),
        build_per_table_expr(lambda table: dimension_keys.get(table.name)).alias("id"),
    )
    parent_export_no = F.when(
        F.array_contains("tables", F.col("parent_table")), F.col("export_no")
    )
    parent_exports_df = (
        records_df.groupBy("export_no")
        .agg(F.collect_set("table_name").alias("tables"))
        .withColumn("parent_table", F.explode(F.lit(list(dimension_keys))))
        .withColumn(
            "parent_export",
            F.max(parent_export_no).over(
                Window.partitionBy("parent_table").orderBy("export_no")
            ),
        )
        .drop("tables")
    )
    children_df = records_df.select(
        *RECORD_KEY_COLUMNS, F.inline(build_per_table_expr(build_foreign_keys_sql))
    ).where("id IS NOT NULL")
    children_df = join_lookup(
        children_df, materialize(parent_exports_df), ["export_no", "parent_table"]
    )
    orphans_df = find_orphans(
        children_df, parents_df.distinct(), ["parent_table", "parent_export", "id"]
    )
    orphans_df = orphans_df.unionByName(children_df.where("parent_export IS NULL"))
    return orphans_df.selectExpr(
        *RECORD_KEY_COLUMNS, "column_name", "parent_table", "id AS missing_id"
    )
