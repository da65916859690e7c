"""Test cleaning and profiling on tables with non-standard schemas."""

from playmart.games.catalog import SCORE_COLUMNS, clean_games
from playmart.inspection.cleaning import dense_catalog
from playmart.inspection.inputs import profile_inputs
from playmart.operators.cleaning import fill_unknown, placeholders_to_null
from playmart.operators.profiling import drop_sparse_columns, numeric_summary
from playmart.plans.catalog import clean_catalog
from playmart.sources.inputs import read_input
from playmart.storage.tables import create_small_df
from tests.comparison import assert_rows_equal, collect_rows, fetch_sql_rows
from tests.inputs import make_edge_case_tables


def test_catalog_cleaning_handles_missing_score_columns(spark, odd_dir, tmp_path):
    raw_df = read_input(spark, odd_dir, "raw_games")
    assert_rows_equal(
        clean_games(raw_df.drop(*SCORE_COLUMNS)),
        clean_games(raw_df).drop(*SCORE_COLUMNS),
    )

    raw_df.drop(*SCORE_COLUMNS).write.parquet(str(tmp_path / "raw_games.parquet"))
    assert (
        collect_rows(clean_catalog(spark, str(tmp_path)).select(*SCORE_COLUMNS))
        == [(None, None)] * raw_df.count()
    )


def test_nulls_are_filled_by_type_regardless_of_column_name(spark):
    rows = [("N/A", None, None, None), ("none", [], [1], 0)]
    df = create_small_df(
        spark, rows, "`a.b` string, `c d` array<string>, numbers array<int>, n int"
    )
    assert_rows_equal(
        fill_unknown(placeholders_to_null(df)),
        [("Unknown", ["Unknown"], None, None), rows[1]],
    )


def test_drops_column_with_exactly_half_of_values_missing(spark):
    df = create_small_df(
        spark,
        [(0, "", []), (0, None, []), (None, "a", None), (1, "b", [])],
        "n int, half string, l array<int>",
    )
    assert drop_sparse_columns(df).columns == ["n", "l"]
    assert drop_sparse_columns(df.limit(0)).columns == df.columns


def test_dense_catalog_prunes_columns_and_preserves_row_count(spark, odd_dir):
    expected_columns = fetch_sql_rows(
        odd_dir,
        "SELECT column_name FROM {pruned} ORDER BY column_no",
        pruned="prune_sparse_columns",
    )
    dense_df = dense_catalog(spark, odd_dir)
    assert (dense_df.columns, dense_df.count()) == (
        [name for (name,) in expected_columns],
        len(make_edge_case_tables()["raw_games"]),
    )


def test_numeric_summary_is_stable_for_large_mean_and_small_variance(spark):
    df = create_small_df(
        spark,
        [(1e12 + offset, 0.1, 1) for offset in (0, 1, 2)],
        "far double, flat double, id bigint",
    )
    expected = [
        ("far", 3, 0, 3, 1e12, 1e12 + 2, 1e12 + 1, 1.0),
        ("flat", 3, 0, 1, 0.1, 0.1, 0.1, 0.0),
    ]
    assert_rows_equal(numeric_summary(df), expected)


def test_profile_inputs_reports_row_column_and_non_null_counts(spark, odd_dir):
    tables = make_edge_case_tables()
    profile = collect_rows(profile_inputs(spark, odd_dir))
    assert {row[0] for row in profile} == set(tables)
    for table, row_count, column_count, column, _, non_null_count in profile:
        assert row_count == len(tables[table])
        assert column_count == sum(row[0] == table for row in profile)
        assert non_null_count == sum(
            row.get(column) is not None for row in tables[table]
        )
