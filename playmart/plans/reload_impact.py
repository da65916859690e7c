"""Impact analysis for deciding whether to run a full reload."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.concurrency import map_concurrently
from playmart.games.catalog import SOURCE_ORDER, read_games, read_later_snapshot
from playmart.games.star import NATURAL_KEYS, build_key_table
from playmart.operators.frames import union_all
from playmart.operators.ranking import latest_per_key
from playmart.registry import job
from playmart.sources.staged_exports import (
    RECORD_KEY_COLUMNS,
    primary_key,
    read_staged,
    parse_typed_records,
)
from playmart.storage.scratch import checkpoint, materialize
from playmart.warehouse.schema import COLUMN_TYPES


@job
def surrogate_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the surrogate keys that a reload from the later snapshot would keep, renumber, add and drop.

    Keys are regenerated on every reload, so a renumbered key breaks any stored reference to it.
    """
    old_games = read_games(spark, data_dir)
    dimension_columns = ("developer_name", "publisher_name", "release_date", "genres")
    new_games = materialize(
        read_later_snapshot(spark, data_dir).select(*SOURCE_ORDER, *dimension_columns)
    )

    def count_key_changes(key: str) -> DataFrame:
        old_keys = build_key_table(old_games, key).selectExpr(
            NATURAL_KEYS[key], f"{key} AS old"
        )
        new_keys = build_key_table(new_games, key).selectExpr(
            NATURAL_KEYS[key], f"{key} AS new"
        )
        return old_keys.join(new_keys, NATURAL_KEYS[key], "full").selectExpr(
            f"'{key}' AS key_name",
            "count_if(old = new) AS kept_count",
            "count_if(old <> new) AS renumbered_count",
            "count_if(old IS NULL) AS added_count",
            "count_if(new IS NULL) AS dropped_count",
        )

    return union_all(map_concurrently(spark, count_key_changes, NATURAL_KEYS).values())


@job
def diff_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's added, changed, unchanged and removed keys relative to the table's previous export.

    This reveals exports that are valid but missing many rows. Malformed records are excluded, and the rest are
    deduplicated to the last record per key. Records are compared by hash to avoid shuffling their text.
    """
    row_hash = F.unhex(F.sha2(F.to_json(F.struct(*COLUMN_TYPES)), 256)).alias("digest")
    records = parse_typed_records(read_staged(spark, data_dir)).where("NOT misfit")
    versions = latest_per_key(
        records.select(*RECORD_KEY_COLUMNS, primary_key(), row_hash),
        ["table_name", "key", "export_no"],
        ["record_id"],
    )
    key_window = Window.partitionBy("table_name", "key").orderBy("export_no")
    compared = versions.withColumns(
        {
            "last_seen_in": F.lag("export_no").over(key_window),
            "same": F.lag("digest").over(key_window) == F.col("digest"),
        }
    )
    key_counts = checkpoint(
        compared.groupBy("export_no", "table_name", "last_seen_in", "same").count()
    )

    export_sizes = key_counts.groupBy("export_no", "table_name").agg(
        F.sum("count").alias("size")
    )
    previous_export = F.lag(F.struct("export_no", "size")).over(
        Window.partitionBy("table_name").orderBy("export_no")
    )
    return (
        key_counts.join(
            export_sizes.withColumn("before", previous_export),
            ["export_no", "table_name"],
        )
        .withColumn("shared", F.expr("IF(last_seen_in = before.export_no, count, 0)"))
        .groupBy("export_no", "table_name")
        .agg(
            F.expr("sum(count - shared) AS added_count"),
            F.expr("sum(IF(same, 0, shared)) AS changed_count"),
            F.expr("sum(IF(same, shared, 0)) AS unchanged_count"),
            F.expr("coalesce(max(before.size), 0) - sum(shared) AS removed_count"),
        )
    )
