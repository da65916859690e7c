"""Date parsing and UTC calendar arithmetic, independent of the session time zone."""

from collections.abc import Mapping
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions.text import is_full_match

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_YEAR = "(?!0000)[0-9]{4}"

# Supported date formats: each Spark datetime pattern maps to a regex that a string must match before parsing.
ISO_FORMAT = {"yyyy-MM-dd": _YEAR + "-[0-9]{2}-[0-9]{2}"}
RELEASE_FORMATS = {
    "MMM d, yyyy": "[A-Za-z]{3} [0-9]{1,2}, " + _YEAR,
    "MMMM d, yyyy": "[A-Za-z]{4,9} [0-9]{1,2}, " + _YEAR,
    "MMM yyyy": "[A-Za-z]{3} " + _YEAR,
    **ISO_FORMAT,
}


def parse_date(text: Column, formats: Mapping[str, str] = RELEASE_FORMATS) -> Column:
    """Parse a string that fully matches one of `formats`; return null for other strings and invalid dates.

    Each value is parsed independently, so the result doesn't depend on row order.
    """
    candidates = [
        F.when(is_full_match(text, regex), F.try_to_date(text, fmt))
        for fmt, regex in formats.items()
    ]
    return F.coalesce(*candidates)


def date_parts(col: Column | str, prefix: str = "") -> dict[str, Column]:
    """Return a date's `year`, `month` and `day` (of month) expressions, keyed by prefixed column name."""
    return {
        f"{prefix}year": F.year(col),
        f"{prefix}month": F.month(col),
        f"{prefix}day": F.dayofmonth(col),
    }


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate the timestamp to the start of its fixed-length period."""
    return F.timestamp_seconds(
        period_number(timestamp, period_seconds) * period_seconds
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def is_on_utc_date(timestamp_col: str, iso_date: str | None) -> Column:
    """Check whether the timestamp falls on the UTC date, if given. Uses a range to allow Parquet predicate pushdown."""
    if iso_date is None:
        return F.lit(True)
    start = datetime.combine(date.fromisoformat(iso_date), time.min, UTC)
    return (F.col(timestamp_col) >= start) & (
        F.col(timestamp_col) < start + timedelta(days=1)
    )


def week_start_date(col: Column) -> Column:
    """Return the Monday that starts the date's week."""
    return F.date_sub(col, F.weekday(col))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from `start` to `end`, including fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND
