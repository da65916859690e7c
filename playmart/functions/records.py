"""Parsers for CSV records and JSON documents stored in string columns."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one field and its trailing comma. Possessive quantifiers prevent regex stack overflows on long fields.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ENVELOPE_SENTINEL = uuid4().hex


def csv_fields(record: Column) -> Column:
    """Split a CSV record into unquoted fields. Empty fields become null; backslashes and whitespace are preserved.

    Unlike `from_csv`, this exposes the actual field count.
    """

    def parse_field(field: Column) -> Column:
        unquoted = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        is_quoted = field.startswith('"') & field.endswith('"')
        return (
            F.when(field.isin("", '""'), None)
            .when(is_quoted, unquoted)
            .otherwise(field)
        )

    padded = F.concat(F.lit(","), record, F.lit(","))
    can_split_directly = ~record.contains('"') & ~padded.contains(",,")
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_CSV_FIELD_PATTERN)
    )
    return F.when(can_split_directly, F.split(record, ",")).otherwise(
        F.transform(fields, parse_field)
    )


def parse_json(text: Column, schema: str) -> Column:
    """Parse JSON like `from_json`, but return null unless the entire string is a single valid JSON value.

    Spark ignores text after the first value, so the input is wrapped in an envelope to make it a syntax error.
    Trailing text that mimics the envelope is also detected: it adds a value or entry, or omits the random sentinel key.
    """
    wrapped = F.concat(
        F.lit('{"values":['), text, F.lit(f'],"{_ENVELOPE_SENTINEL}":null}}')
    )
    envelope = F.from_json(
        wrapped, f"map<string, array<{schema}>>", _STRICT_JSON_OPTIONS
    )

    def unwrap_envelope(parsed: Column) -> Column:
        has_expected_keys = F.map_keys(parsed) == F.array(
            F.lit("values"), F.lit(_ENVELOPE_SENTINEL)
        )
        return F.when(
            has_expected_keys & (F.size(parsed["values"]) == 1),
            F.get(parsed["values"], 0),
        )

    # Bind the envelope to a lambda variable so it is parsed only once despite being referenced three times.
    return F.get(F.transform(F.array(envelope), unwrap_envelope), 0)
