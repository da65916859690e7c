"""Catalogue documents: JSON objects of the form `{"<game id>": record, ...}`.

The task that reads a document parses only its top level. Records are shuffled as JSON strings and
parsed afterwards, which distributes the work for a very large document across the cluster.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.numbers import exact_int, parse_double, parse_id
from playmart.functions.records import parse_json
from playmart.operators.frames import with_column_evaluated_once
from playmart.operators.ranking import number_rows
from playmart.storage.scratch import materialize

# The fields that the warehouse is built from.
RECORD_FIELDS = {
    "name": "string",
    "required_age": "int",
    "about_the_game": "string",
    "release_date": "string",
    "developers": "array<string>",
    "publishers": "array<string>",
    "genres": "array<string>",
    "price": "double",
    "achievements": "int",
    "peak_ccu": "int",
    "average_playtime_forever": "int",
    "discount": "double",
    "metacritic_score": "int",
    "user_score": "int",
}

# Matches the opening quote of a string value that looks like an object, under a key that ends in a digit.
# Both the brace and the digit may be written as Unicode escapes; an escaped digit ends in a digit too.
_STRING_ENCODED_RECORD_PATTERN = r'([0-9]"\s*+:\s*+")(?=\{|\\u007[bB])'


def read_document_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON files as `(file_id, body)` documents, with ids assigned in path order.

    Each file is one document, is read by a single task and must be under 2 GB. A larger catalogue must
    be split into multiple files or use JSON Lines: if `path` ends in `.jsonl`, each line is a document,
    and files of any size are split across tasks.
    """
    if path.rstrip("/").endswith(".jsonl"):
        content = spark.read.text(path).selectExpr("value AS content", "_metadata")
    else:
        content = (
            spark.read.format("binaryFile").load(path).select("content", "_metadata")
        )
    blocks = content.select(
        "content",
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("block"),
    )
    body = F.ltrim(F.col("content").cast("string"), F.lit("\N{BYTE ORDER MARK}")).alias(
        "body"
    )
    documents = materialize(
        blocks.select(body, "block", F.monotonically_increasing_id().alias("read_no"))
    )
    file_ids = number_rows(
        documents.select("block", "read_no"), ["block", "read_no"], "file_id"
    )
    return documents.join(file_ids.drop("block"), "read_no").select("file_id", "body")


def parse_document_entries(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per entry. An unparseable document produces a single row.

    Columns: `file_id`, `place` (position in the document), `key`, `game_id`, `record` (JSON string) and
    the rejection `reason`, which is null for a valid entry.
    """
    # The object {} and the string "{}" parse to the same text, so prefix the string with a space to tell them apart.
    body = F.col("body")
    needs_marking = body.contains('"{') | body.contains('"\\u007')
    marked_body = F.when(
        needs_marking, F.regexp_replace(body, _STRING_ENCODED_RECORD_PATTERN, "$1 ")
    ).otherwise(body)
    fallback_entries = F.array(
        F.struct(F.lit(None).cast("string").alias("key"), body.alias("value"))
    )
    entries = F.coalesce(
        F.map_entries(parse_json(marked_body, "map<string, string>")), fallback_entries
    )
    exploded = documents.select(
        "file_id", F.posexplode(entries).alias("place", "entry")
    ).select(
        "file_id",
        "place",
        "entry.key",
        parse_id(F.col("entry.key")).alias("game_id"),
        F.col("entry.value").alias("record"),
    )
    reason_sql = """CASE WHEN key IS NULL THEN 'unreadable_document'
                     WHEN game_id IS NULL THEN 'key_is_no_id'
                     WHEN record IS NULL OR NOT startswith(record, '{') THEN 'record_is_no_object' END"""
    return exploded.withColumn("reason", F.expr(reason_sql))


def get_rejected_entries(entries: DataFrame) -> DataFrame:
    """Return the rejected documents and entries, with their text and rejection reason."""
    return entries.where("reason IS NOT NULL").selectExpr(
        "file_id", "key", "record AS text", "reason"
    )


def _place() -> Column:
    return F.struct("file_id", "place")


def parse_game_records(
    entries: DataFrame, fields: Mapping[str, str] = RECORD_FIELDS
) -> DataFrame:
    """Parse valid entries into one typed row per game. Duplicate ids keep the first position and the last record.

    `source_pos` is that position as a sortable struct, and `file_id` identifies that record's document.
    """
    games = (
        entries.where("reason IS NULL")
        .groupBy("game_id")
        .agg(
            F.min(_place()).alias("source_pos"),
            F.max("file_id").alias("file_id"),
            F.max_by("record", _place()).alias("record"),
        )
    )
    # Numbers may be quoted, so read them as strings first.
    numeric_fields = [
        name for name, data_type in fields.items() if data_type in ("int", "double")
    ]
    schema = ", ".join(
        f"{name} {'string' if name in numeric_fields else dtype}"
        for name, dtype in fields.items()
    )
    return (
        with_column_evaluated_once(games, "fields", F.from_json("record", schema))
        .select("game_id", "source_pos", "file_id", "fields.*")
        .withColumns({name: parse_double(F.col(name)) for name in numeric_fields})
        .withColumns(
            {
                name: exact_int(F.col(name))
                for name in numeric_fields
                if fields[name] == "int"
            }
        )
    )


def parse_numbered_game_records(
    entries: DataFrame, fields: Mapping[str, str] = RECORD_FIELDS
) -> DataFrame:
    """Apply `parse_game_records` to materialized entries, with `source_pos` numbered 1..N.

    Only the ids are sorted, not the full records.
    """
    first_positions = (
        entries.where("reason IS NULL")
        .groupBy("game_id")
        .agg(F.min(_place()).alias("first_place"))
    )
    positions = number_rows(first_positions, ["first_place"], "source_pos").select(
        "game_id", "source_pos"
    )
    return positions.join(
        parse_game_records(entries, fields).select("game_id", *fields), "game_id"
    )
