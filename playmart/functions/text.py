"""Detect and remove the catalogue's missing-value placeholders."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Cell values treated as missing. Matched exactly, including case and whitespace.
CELL_PLACEHOLDERS = ("", "[]", "null", "N/A", "None", "NaN")

# Array elements treated as missing, ignoring case and surrounding whitespace.
ELEMENT_PLACEHOLDERS = ("", "[]", "null", "n/a", "none", "na", "nan")

_PADDING_PATTERN = r"\p{IsWhite_Space}*+"
_PLACEHOLDER_ELEMENT_PATTERN = f"{_PADDING_PATTERN}(?i:{'|'.join(map(re.escape, ELEMENT_PLACEHOLDERS))}){_PADDING_PATTERN}"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`. Unlike `$`, this doesn't ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_placeholder_cell(text: Column) -> Column:
    """Check whether a string exactly matches a cell placeholder; return null for null input."""
    return text.isin(*CELL_PLACEHOLDERS)


def is_placeholder_element(element: Column) -> Column:
    """Check whether an array element is null or a placeholder, ignoring case and surrounding Unicode whitespace."""
    return element.isNull() | is_full_match(element, _PLACEHOLDER_ELEMENT_PATTERN)


def unknown_list() -> Column:
    """Return `["Unknown"]`, the default for a missing array."""
    return F.array(F.lit(UNKNOWN))


def remove_placeholders(names: Column | str) -> Column:
    """Remove nulls and placeholders from an array, preserving order, duplicates, case and whitespace."""
    return F.filter(names, lambda element: ~is_placeholder_element(element))


def clean_list(names: Column | str) -> Column:
    """Remove placeholders from an array, falling back to `["Unknown"]` if the result is null or empty."""
    return F.coalesce(
        F.nullif(remove_placeholders(names), F.array().cast("array<string>")),
        unknown_list(),
    )


def distinct_known_names(names: Column | str) -> Column:
    """Return the distinct elements of a cleaned array, excluding `Unknown`, sorted by code point."""
    return F.sort_array(F.array_except(names, unknown_list()))
