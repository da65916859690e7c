"""Jobs with several steps give the same rows when everything on the executors is lost between the steps."""

import pytest
from pyspark.sql import DataFrameWriter

from playmart.crosscheck import build_sql
from playmart.plans.catalog import dim_developers
from playmart.plans.companies import company_groups
from playmart.plans.market import developer_track_record, frequent_genre_sets
from playmart.plans.pricing import sale_uplift
from tests.comparison import assert_matches_sql
from tests.failures import simulate_executor_loss


@pytest.mark.parametrize(
    "job",
    [
        dim_developers,
        developer_track_record,
        frequent_genre_sets,
        company_groups,
        sale_uplift,
    ],
)
def test_lost_shuffles_and_blocks_are_recomputed(spark, odd_dir, monkeypatch, job):
    def then_lose(step):
        def run(*args, **kwargs):
            result = step(*args, **kwargs)
            simulate_executor_loss(spark)
            return result

        return run

    for owner, name in [
        (DataFrameWriter, "parquet"),
        (type(spark.range(0)), "checkpoint"),
    ]:
        monkeypatch.setattr(owner, name, then_lose(getattr(owner, name)))
    result = job(spark, odd_dir)
    for _ in range(2):
        assert_matches_sql(result, odd_dir, build_sql(job.__name__))
        simulate_executor_loss(spark)
