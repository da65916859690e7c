"""Test edge cases of column expressions using synthetic values."""

import csv
import io
from datetime import date

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playmart.functions.dates import parse_date
from playmart.functions.numbers import (
    exact_int,
    parse_double,
    parse_id,
    parse_integer,
    percent_to_fraction,
    round_two_places,
)
from playmart.functions.records import csv_fields, parse_json
from playmart.functions.text import clean_list, is_placeholder_cell
from playmart.storage.tables import create_small_df
from tests.comparison import collect_rows


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_rows(df.select(column_fn(F.col("value"))))]


def assert_maps(spark, column_fn, expected, expect_null_for=(), data_type="string"):
    cases = {**expected, **dict.fromkeys(expect_null_for)}
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_is_placeholder_cell_requires_exact_match(spark):
    assert_maps(
        spark,
        is_placeholder_cell,
        {"None": True, "": True, "none": False, " N/A": False, "NA": False},
        [None],
    )


def test_clean_list_removes_only_placeholders(spark):
    lists = [
        [None, " NA ", "x", " x", "x"],
        ["nan", "\xa0n/a　", "\tNONE\n"],
        [],
        None,
        ["n a", "nana"],
    ]
    expected = [
        ["x", " x", "x"],
        ["Unknown"],
        ["Unknown"],
        ["Unknown"],
        ["n a", "nana"],
    ]
    assert evaluate(spark, clean_list, lists, "array<string>") == expected


def test_parse_date_accepts_only_valid_dates_in_supported_formats(spark):
    valid_cases = dict.fromkeys(
        ["Oct 1, 2008", "oCTOBER 01, 2008", "2008-10-01", "OCT 2008"], date(2008, 10, 1)
    )
    invalid_inputs = [
        "Feb 30, 2021",
        "October 2008",
        " Oct 1, 2008",
        "Oct 1, 2008\n",
        "Oct 1, 08",
        "2008-10-1",
        "0000-01-01",
        None,
    ]
    assert_maps(
        spark,
        parse_date,
        valid_cases | {"May 3, 2020": date(2020, 5, 3)},
        invalid_inputs,
    )


def test_custom_date_formats_replace_defaults(spark):
    day_first_formats = {"d.M.yyyy": r"\d\d?\.\d\d?\.\d{4}"}
    assert_maps(
        spark,
        lambda col: parse_date(col, day_first_formats),
        {"3.5.2020": date(2020, 5, 3)},
        ["May 3, 2020"],
    )


def test_numeric_parsing_is_strict(spark):
    assert_maps(
        spark,
        parse_double,
        {"1e2": 100.0, "-.5": -0.5, "+3.": 3.0},
        [" 1", "1d", "0x1p3", "NaN", "inf", "1e999", ""],
    )
    integer_cases = {"17.00": 17, "+5": 5, "-2147483648": -(2**31)}
    assert_maps(
        spark,
        lambda col: parse_integer(col, "int"),
        integer_cases,
        ["7.5", "2147483648", "1 ", "1e2", "٣"],
    )
    assert_maps(
        spark,
        lambda col: parse_integer(col, "bigint"),
        {"9007199254740993.0": 2**53 + 1},
        [str(2**63)],
    )
    assert_maps(spark, parse_id, {"007": 7}, ["-1", "1" * 19, "1\n", ""])
    assert_maps(spark, exact_int, {3.0: 3}, [3.5, 2.0**31, 1e300], "double")


def test_round_two_places_matches_python_round(spark):
    values = [number / 1000 for number in range(-1000, 100_001)] + [
        1e15 + 0.125,
        1e300,
        float("inf"),
    ]
    assert evaluate(spark, round_two_places, values, "double") == [
        round(value, 2) for value in values
    ]


def test_percent_to_fraction_matches_float_multiplication_exactly(spark):
    percents = [float(percent) for percent in range(101)]
    assert evaluate(spark, percent_to_fraction, percents, "double") == [
        percent * 0.01 for percent in percents
    ]


def test_parse_json_requires_entire_input_to_be_valid(spark):
    invalid_inputs = [
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]}',
        '{"a": 1}],"z":[0',
        '{"a": 1}],"z":[null',
        '{"a": 2}],"values":[{"a": 1}',
        '{"a": 1}],"complete":null}',
        "{'a': 1}",
        '{"a": 1',
        '[{"a": 1}]',
        "",
        None,
    ]
    assert_maps(
        spark,
        lambda col: parse_json(col, "struct<a: int>")["a"],
        {' {"a": 1}\n': 1},
        invalid_inputs,
    )


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
@given(
    st.lists(
        st.lists(st.text(',"\\\r\n a🎲', max_size=6), min_size=2, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_csv_fields_round_trip(spark, records):
    def to_csv_record(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    assert evaluate(spark, csv_fields, map(to_csv_record, records)) == [
        [field or None for field in fields] for fields in records
    ]


def test_csv_fields_parses_long_field_with_escaped_quotes(spark):
    assert evaluate(spark, csv_fields, ['1,"' + 'a""' * 200_000 + '"']) == [
        ["1", 'a"' * 200_000]
    ]
