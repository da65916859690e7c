"""Tests for scratch storage and merged tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playmart.storage import files, merged_table, scratch
from playmart.storage.merged_table import MergedTable
from playmart.storage.tables import create_small_df
from tests.comparison import assert_rows_equal
from tests.failures import Stopped, crash_on_nth_call

SCHEMA = "key bigint, total bigint"


def counters(spark, path, max_segments=16):
    """Return a table that sums totals by key on merge, so duplicated or lost batches are detectable."""

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    return MergedTable(spark, str(path / "counters"), SCHEMA, sum_by_key, max_segments)


def make_unit_totals_df(spark, keys):
    return create_small_df(spark, [(key, 1) for key in keys], SCHEMA)


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", applicationId="made-up", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.new_scratch_path(
            SimpleNamespace(sparkContext=context, conf={}), "table"
        )


def test_iteration_checkpoint_retains_only_latest_state_and_preserves_other_tables(
    spark,
):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    checkpoint = scratch.IterationCheckpoint()
    other_df = scratch.materialize(spark.range(3))
    first_df = checkpoint.store(other_df)
    first_files = get_input_paths(first_df)
    with pytest.raises(PySparkException):
        checkpoint.store(
            first_df.select(
                F.raise_error(F.col("id").cast("string")).cast("int").alias("id")
            )
        )
    second_df = checkpoint.store(first_df.selectExpr("id + 1 AS id"))
    assert_rows_equal(second_df, [(1,), (2,), (3,)])
    assert first_files and not any(path.exists() for path in first_files)
    checkpoint.clear()
    assert not any(path.exists() for path in get_input_paths(second_df))
    assert other_df.count() == 3


def get_file_mtimes(table):
    return {
        path: path.stat().st_mtime_ns for path in Path(table.path).glob("*/*.parquet")
    }


def test_small_merges_write_incrementally_without_rewriting_base_files(spark, tmp_path):
    table = counters(spark, tmp_path, max_segments=3)
    for _ in range(2):
        table.start_with(spark.range(200_000).selectExpr("id AS key", "1L AS total"))
    base_mtimes = get_file_mtimes(table)
    table.merge(make_unit_totals_df(spark, range(40)))
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in get_file_mtimes(table).keys() - base_mtimes.keys()
        )
        == 40
    )

    for _ in range(4):
        table.merge(make_unit_totals_df(spark, range(40)))
    assert base_mtimes.items() <= get_file_mtimes(table).items()
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in get_file_mtimes(table).keys() - base_mtimes.keys()
        )
        < 400
    )
    segment_dirs = {
        path.rpartition("/")[0].removeprefix("file://")
        for path in table.read().inputFiles()
    }
    assert (
        len(segment_dirs) <= 3
        and table.superseded()
        and segment_dirs.isdisjoint(table.superseded())
    )
    assert_rows_equal(table.read().groupBy("total").count(), [(1, 199_960), (6, 40)])
    assert_rows_equal(table.read(spark.range(39, 41).toDF("key")), [(39, 6), (40, 1)])


@pytest.mark.parametrize(
    "call", [1, 3, 4], ids=["first-batch", "later-batch", "compaction"]
)
@pytest.mark.parametrize(
    ("owner", "step"), [(files, "touch"), (merged_table, "replace_table")]
)
def test_merge_applies_each_batch_exactly_once_despite_crash(
    spark, tmp_path, monkeypatch, owner, step, call
):
    crash_on_nth_call(monkeypatch, owner, step, call)
    crash_count = 0
    for batch_id in (0, 0, 1, 1, 2, 2, 3, 3):
        try:
            counters(spark, tmp_path, max_segments=2).merge(
                make_unit_totals_df(spark, range(batch_id, 6)), batch_id
            )
        except Stopped:
            crash_count += 1
    assert crash_count == 1
    assert_rows_equal(
        counters(spark, tmp_path).read(), [(key, min(key + 1, 4)) for key in range(6)]
    )
