"""Incremental table updates between full refreshes, and backfills of historical metrics from the update feed.

Every job can be rerun against the same output folder, with the same or additional input.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.concurrency import run_concurrently
from playmart.functions.dates import utc_date
from playmart.functions.text import clean_list
from playmart.games.achievements import RESPONSE_ORDER, with_scores
from playmart.games.catalog import (
    SOURCE_ORDER,
    explode_genres,
    read_games,
    read_later_snapshot,
)
from playmart.games.feeds import UPDATE_ORDER, to_initial_updates, last_updates
from playmart.games.star import build_star, select_game_measures
from playmart.games.totals import subtotal_aggregates, totals
from playmart.operators.dimensions import (
    find_first_occurrences,
    assign_incremental_keys,
)
from playmart.operators.frames import global_aggregate
from playmart.operators.ranking import latest_per_key, top_per_group
from playmart.operators.temporal import expand_spans_to_days
from playmart.registry import job
from playmart.sources.inputs import read_input
from playmart.storage import files
from playmart.storage.merged_table import MergedTable
from playmart.storage.scratch import checkpoint, resolve_output_folder
from playmart.storage.tables import (
    read_table,
    overwrite_daily_partitions,
    replace_table,
)
from playmart.warehouse.schema import TABLES

COMPARED_COLUMNS = (
    "name",
    "developer_name",
    "publisher_name",
    "release_date",
    "genres",
    "price",
    "discount",
    "peak_ccu",
)
_GENRE_BRIDGE_KEY = ["game_id", "genre_name"]


@job
def diff_catalog_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff two catalogue snapshots and return the added, removed and changed games.

    Both are cleaned first, so differences in date format or genre order are ignored. `changed_columns`
    lists the `COMPARED_COLUMNS` that differ.
    """

    def select_comparison_struct(games_df: DataFrame, alias: str) -> DataFrame:
        normalized_df = games_df.withColumn(
            "genres", F.sort_array(F.array_distinct("genres"))
        )
        return normalized_df.select("game_id", F.struct(*COMPARED_COLUMNS).alias(alias))

    old_df = select_comparison_struct(read_games(spark, data_dir), "old")
    new_df = select_comparison_struct(read_later_snapshot(spark, data_dir), "new")
    changed_columns_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in COMPARED_COLUMNS
    )
    return (
        old_df.join(new_df, "game_id", "full")
        .where("NOT old <=> new")
        .selectExpr(
            "game_id",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
            f"IF(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_columns_sql})) AS changed_columns",
            "old.price AS old_price",
            "new.price AS new_price",
        )
    )


@job
def extend_developer_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new developers from a later snapshot to `dim_developers`, preserving existing surrogate keys.

    The dimension is initialised from the landed catalogue if it doesn't exist yet. `is_new` flags the members
    added by this run, and `game_count` counts each member's games in the later snapshot.
    """
    table = TABLES["dim_developers"]
    path = f"{resolve_output_folder(spark, output_dir)}/{table.name}"

    def get_or_create_dimension() -> DataFrame:
        if not files.exists(spark, f"{path}/_created"):
            replace_table(
                build_star(read_games(spark, data_dir), [table.name])[table.name], path
            )
            files.touch(spark, f"{path}/_created")
        return read_table(spark, path, table.ddl)

    existing_df, incoming_df = run_concurrently(
        spark,
        get_or_create_dimension,
        lambda: checkpoint(
            find_first_occurrences(
                read_later_snapshot(spark, data_dir), "developer_name", SOURCE_ORDER
            )
        ),
    )
    new_members_df = assign_incremental_keys(
        existing_df, incoming_df, "developer_name", "developer_id"
    )
    new_members_df.write.mode("append").parquet(path)
    is_new = F.coalesce(
        F.col("developer_id")
        >= global_aggregate(new_members_df, F.min("developer_id")),
        F.lit(False),
    )
    dimension_df = read_table(spark, path, table.ddl).join(
        incoming_df, "developer_name", "left"
    )
    return dimension_df.select(
        *table.columns,
        is_new.alias("is_new"),
        F.zeroifnull("use_count").alias("game_count"),
    )


@job
def upsert_game_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert catalogue updates into `game_statistics`, handling out-of-order arrival.

    Delisted games are kept as tombstones so that an older, late-arriving update can't restore them.
    """
    table = MergedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/game_statistics",
        """game_id bigint, price double, achievements int, peak_ccu int, average_playtime_forever int,
           discount double, update_id bigint, changed_at timestamp, delisted boolean""",
        combine=last_updates,
    )
    catalog_df, updates_df = (
        read_input(spark, data_dir, name) for name in ("raw_games", "game_updates")
    )
    table.start_with(
        select_game_measures(to_initial_updates(catalog_df), *UPDATE_ORDER, "delisted")
    )
    table.merge(select_game_measures(updates_df, *UPDATE_ORDER, "delisted"))
    return table.read().where("NOT delisted").drop("delisted")


def genre_links(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the bridge table maintained by `sync_genre_bridge`. Active links have `linked` set to true."""
    schema = "game_id bigint, genre_name string, linked boolean, changed_at timestamp, update_id bigint"
    return MergedTable(
        spark,
        f"{output_dir}/genre_links",
        schema,
        lambda df: latest_per_key(df, _GENRE_BRIDGE_KEY, UPDATE_ORDER),
    )


@job
def sync_genre_bridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply each game's latest update to `genre_links` and return the inserted and deleted links.

    Links are soft-deleted by setting `linked` to false. An extra row per game, with a null genre, records the
    last applied update as a high-water mark, so older, late-arriving updates are ignored.
    """
    table = genre_links(spark, resolve_output_folder(spark, output_dir))
    catalog_df = to_initial_updates(read_games(spark, data_dir))
    table.start_with(
        explode_genres(
            catalog_df, "game_id", F.lit(True).alias("linked"), *UPDATE_ORDER
        )
    )

    updates_df = last_updates(
        read_input(spark, data_dir, "game_updates").select(
            "game_id", *UPDATE_ORDER, "delisted", "genres"
        )
    )
    revision = F.struct(*UPDATE_ORDER)
    old_genres = F.collect_list(F.when(F.col("linked"), F.col("genre_name"))).alias(
        "old"
    )
    existing_df = (
        table.read().groupBy("game_id").agg(old_genres, F.max(revision).alias("synced"))
    )
    empty_array = F.array().cast("array<string>")
    genres_to_upsert = F.concat(
        F.array_except("new", "old"), F.array_except("old", "new"), F.array(F.lit(None))
    )
    changes_df = checkpoint(
        updates_df.join(existing_df, "game_id", "left")
        .where(F.isnull("synced") | (revision > F.col("synced")))
        .withColumn("old", F.coalesce("old", empty_array))
        .withColumn(
            "new",
            F.when(F.col("delisted"), empty_array).otherwise(clean_list("genres")),
        )
        .withColumn("genre_name", F.explode(genres_to_upsert))
        .selectExpr(
            *_GENRE_BRIDGE_KEY,
            "array_contains(new, genre_name) IS TRUE AS linked",
            *UPDATE_ORDER,
        )
    )
    table.merge(changes_df)
    return changes_df.dropna(subset=_GENRE_BRIDGE_KEY).selectExpr(
        *_GENRE_BRIDGE_KEY, "IF(linked, 'insert', 'delete') AS change_type"
    )


@job
def upsert_achievement_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each game's two latest valid scores into `achievement_scores`, ignoring failed lookups.

    Earlier nightly batches are merged before the latest one, which also backfills any missed runs.
    """
    newest_first = [F.desc(name) for name in RESPONSE_ORDER]
    table = MergedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/achievement_scores",
        "game_id bigint, fetched_at timestamp, response_id bigint, avg_ach_pct double",
        combine=lambda df: top_per_group(
            df.distinct(), ["game_id"], newest_first, 2
        ).drop("rank_no"),
    )
    responses_df = read_input(spark, data_dir, "api_responses").withColumn(
        "night", utc_date("fetched_at")
    )
    latest_batch_date = F.lit(responses_df.agg(F.max("night")).first()[0])
    for batch_filter in (
        F.col("night") < latest_batch_date,
        F.col("night") == latest_batch_date,
    ):
        usable_df = with_scores(responses_df.where(batch_filter)).where(
            "element_count IS NOT NULL"
        )
        table.merge(usable_df.select("game_id", *RESPONSE_ORDER, "avg_ach_pct"))
    sort_key = F.struct(*RESPONSE_ORDER)
    return (
        table.read()
        .groupBy("game_id")
        .agg(
            F.max_by("avg_ach_pct", sort_key).alias("avg_ach_pct"),
            F.max("fetched_at").alias("fetched_at"),
            F.when(F.count("*") > 1, F.min_by("avg_ach_pct", sort_key)).alias(
                "previous_pct"
            ),
        )
    )


@job
def backfill_genre_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: str | None = None,
) -> DataFrame:
    """Write end-of-day genre metrics to `genre_snapshots`, for all days or only `day`.

    Game versions are pre-aggregated by validity interval, so only the subtotals are expanded to
    daily rows, not the individual games.
    """
    state_columns = (
        "game_id",
        *UPDATE_ORDER,
        "delisted",
        "genres",
        "price",
        "peak_ccu",
    )
    updates_df = read_input(spark, data_dir, "game_updates").select(*state_columns)
    history_df = (
        to_initial_updates(read_input(spark, data_dir, "raw_games"))
        .select(*state_columns)
        .unionByName(updates_df)
    )
    daily_df = last_updates(
        history_df.withColumn("since", utc_date("changed_at")), "since"
    )
    versions_df = daily_df.withColumn(
        "until", F.lead("since").over(Window.partitionBy("game_id").orderBy("since"))
    )
    versions_df = versions_df.where("NOT delisted").withColumn(
        "genres", clean_list("genres")
    )
    subtotals_df = (
        explode_genres(versions_df, "since", "until", "price", "peak_ccu")
        .groupBy("genre_name", "since", "until")
        .agg(*subtotal_aggregates())
    )
    dates_df = updates_df.select(utc_date("changed_at").alias("snapshot_date"))
    snapshots_df = (
        expand_spans_to_days(subtotals_df, dates_df, "since", "until")
        .groupBy("snapshot_date", "genre_name")
        .agg(*totals())
    )
    return overwrite_daily_partitions(
        snapshots_df,
        f"{resolve_output_folder(spark, output_dir)}/genre_snapshots",
        "snapshot_date",
        day,
    )
