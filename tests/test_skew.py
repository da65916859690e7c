"""Tests that skew-aware operators match their standard equivalents and balance rows across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playmart.operators.ranking import number_rows
from playmart.operators.sequences import (
    SlicedSequences,
    first_after,
    last_before,
    max_before,
    sum_after,
    sum_before,
)
from playmart.operators.skew import find_hot_keys, join_lookup, will_be_broadcast
from playmart.plans.audience import weekly_trending_games
from playmart.plans.catalog import dim_games
from playmart.storage.scratch import materialize
from playmart.warehouse import views
from tests.comparison import assert_rows_equal, get_physical_plan, collect_rows


def make_skewed_events(spark, num_rows=3000):
    """Generate events where half the rows have key 0, with duplicate timestamps and some nulls."""
    return spark.range(num_rows).selectExpr(
        "id",
        "IF(id % 2 = 0, 0, id % 199) AS key",
        "IF(id % 500 = 0, NULL, timestamp_seconds(pmod(hash(id), 400) * 150)) AS at",
        "IF(pmod(hash(id, 1), 4) = 0, pmod(hash(id, 2), 1000), NULL) AS value",
    )


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_number_rows_matches_global_window(large):
    order_by = [F.desc_nulls_first("value"), "id"]
    expected_df = make_skewed_events(large).withColumn(
        "n", F.row_number().over(Window.orderBy(*order_by)) + 9
    )
    assert_rows_equal(
        number_rows(make_skewed_events(large), order_by, "n", start=10), expected_df
    )
    assert number_rows(make_skewed_events(large, 0), order_by, "n").isEmpty()


@pytest.mark.parametrize("cut", ["by_order", "by_time"])
def test_sliced_scans_match_window_functions(large, cut):
    events_df = make_skewed_events(large)
    order_by = ["at", "id"]
    value = F.col("value")
    if cut == "by_order":
        sequences = SlicedSequences.by_order(events_df, ["key"], order_by)
    else:
        sequences = SlicedSequences.by_time(
            events_df, "key", order_by, key_sample=events_df
        )
    assert (
        sequences.sliced.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < events_df.count() / 5
    )

    scanned = sequences.scan(
        a=sum_before(value),
        b=max_before(value),
        c=last_before(value),
        d=first_after(value),
        e=sum_after(value),
    )
    window = Window.partitionBy("key").orderBy(*order_by)
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    after = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = events_df.select(
        "*",
        F.zeroifnull(F.sum(value).over(before)).alias("a"),
        F.max(value).over(before).alias("b"),
        F.last(value, True).over(before).alias("c"),
        F.first(value, True).over(after).alias("d"),
        F.zeroifnull(F.sum(value).over(after)).alias("e"),
    )
    assert_rows_equal(scanned.rows.select(*expected_df.columns), expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(large, how):
    events_df = make_skewed_events(large).withColumn(
        "key", F.expr("IF(id % 7 = 0, NULL, key)")
    )
    lookup_df = large.range(150).selectExpr("id AS key", "id * 2 AS found")
    assert_rows_equal(
        join_lookup(events_df, lookup_df, ["key"], how),
        events_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("key", ["key", "nullif(key, 0)"])
def test_salted_join_distributes_hot_or_null_key_across_partitions(large, key):
    events_df = make_skewed_events(large).withColumn("key", F.expr(key))
    lookup_df = large.range(199).toDF("key")
    assert largest_partition_share(events_df.join(lookup_df, "key", "left")) > 0.5
    assert (
        largest_partition_share(join_lookup(events_df, lookup_df, ["key"], "left"))
        < 0.25
    )


def test_small_lookup_is_broadcast_without_salting(spark):
    plan = get_physical_plan(
        join_lookup(make_skewed_events(spark), spark.range(199).toDF("key"), ["key"])
    )
    assert "BroadcastHashJoin" in plan and "_shard" not in plan


@pytest.mark.parametrize(
    ("limit", "most_rows"),
    [("-1", 0), ("8000", 1000), ("256k", 32_768), ("10MB", 1_310_720)],
)
def test_broadcast_check_respects_session_threshold(large, limit, most_rows):
    large.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    for num_rows in (1, 900, 30_000, 1_000_000, 2_000_000, 2**62):
        assert will_be_broadcast(large.range(num_rows)) == (num_rows <= most_rows)


def test_find_hot_keys_returns_only_skewed_keys(large):
    assert collect_rows(
        find_hot_keys(
            make_skewed_events(large).groupBy("key").count(), ["key"], "count"
        )
    ) == [(0, 17)]


def test_dashboard_join_handles_publisher_skew_without_aqe(large):
    large.conf.set("spark.sql.adaptive.enabled", "false")
    fact_df = large.range(6000).selectExpr(
        "id AS game_id",
        "id AS date_id",
        "id AS developer_id",
        "IF(id % 2 = 0, 0, id % 199) AS publisher_id",
    )
    tables = {
        "fact_game_statistics": fact_df,
        "bridge_game_genres": fact_df.selectExpr("game_id", "game_id AS genre_id"),
    }
    joined_df = large.sql(
        views._build_salted_join_sql("{fact}", "publishers", "publisher_id"),
        fact=fact_df,
        publishers=large.range(199).toDF("publisher_id"),
        hot_members=materialize(views.SUPPORT_TABLES["hot_members"](tables)),
    )
    assert_rows_equal(joined_df.select(*fact_df.columns), fact_df)
    assert largest_partition_share(joined_df) < 0.25


def test_ranking_partitions_are_balanced_with_sparse_ids_and_ties(large):
    fact_df = large.range(20_000).selectExpr(
        "xxhash64(id) AS game_id", "int(id % 2 * id) AS peak_ccu"
    )
    ranks_df = views.SUPPORT_TABLES["popularity_ranks"](
        {"fact_game_statistics": fact_df}
    )
    expected_df = fact_df.select(
        "game_id", F.row_number().over(Window.orderBy(F.desc("peak_ccu"), "game_id"))
    )
    assert_rows_equal(ranks_df, expected_df)
    assert (
        max(large.read.parquet(path).count() for path in ranks_df.inputFiles())
        < 20_000 / 5
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_dir):
    assert "developers" not in get_physical_plan(dim_games(spark, odd_dir))
    assert "Exchange" not in get_physical_plan(dim_games(spark, odd_dir))
    trending_plan = get_physical_plan(weekly_trending_games(spark, odd_dir))
    assert (
        "ReadSchema: struct<game_id:bigint,observed_at:timestamp,player_count:int>"
        in trending_plan
    )
    assert "GreaterThanOrEqual(player_count,0)" in trending_plan
    assert "20, Partial" in trending_plan
