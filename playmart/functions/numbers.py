"""Strict number parsing and exact rounding.

Spark's casts accept surrounding whitespace, `NaN`, `1d` and hexadecimal, so strings are first validated with a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions.text import is_full_match

INTEGER = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
ID_PATTERN = r"[0-9]{1,18}"


def parse_id(text: Column) -> Column:
    """Parse a string of 1 to 18 digits as a bigint; return null for anything else."""
    return F.when(is_full_match(text, ID_PATTERN), text).try_cast("bigint")


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse a string like `17` or `17.0` as an int or bigint; return null if it is invalid or out of range."""
    digits = F.when(
        is_full_match(text, rf"{INTEGER}(?:\.0++)?"), F.substring_index(text, ".", 1)
    )
    return digits.try_cast(data_type)


def parse_double(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double; return null for anything else."""
    number = text.try_cast("double")
    return F.when(
        is_full_match(text, DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
    )


def exact_int(number: Column) -> Column:
    """Cast a double to an int; return null if it has a fractional part or would overflow."""
    return F.when(number == F.rint(number), number.try_cast("int"))


def percent_to_fraction(percent: Column) -> Column:
    """Convert a percentage to the 0..1 scale. Multiplies by 0.01 because dividing by 100 can differ in the last bit."""
    return percent * 0.01


def round_two_places(number: Column) -> Column:
    """Round a double's exact binary value half-to-even to two decimals: 2.675 gives 2.67 and 18.125 gives 18.12.

    Spark's `round` and `bround` use the shortest decimal representation and would round 2.675 to 2.68.
    """
    return F.coalesce(
        F.call_function("format_number", number, F.lit("0.00")).try_cast("double"),
        number,
    )
