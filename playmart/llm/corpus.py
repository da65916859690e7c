"""Corpus table schemas and helpers for joining operator results back to documents.

The row key is the document id plus a hash of its text, which keeps results separate when ids are null or
non-unique. Rows that match on both are treated as duplicates.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.sources.inputs import get_input_path
from playmart.storage.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
ROW_KEY = ["id", "text_hash"]
_NULL_ID_SENTINEL = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_input_path(data_dir, table_name)
    )


def text_or_empty(column_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column_name, F.lit(""))


def nulls_last_id() -> Column:
    """Return `doc_id` as `id`, with nulls replaced by a sentinel that sorts last."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL)).alias(
        "id"
    )


def text_hash() -> Column:
    """Return the `text_hash` column, which distinguishes texts that share an id."""
    return F.hash(text_or_empty()).alias("text_hash")


def with_row_key(documents: DataFrame) -> DataFrame:
    """Select the `ROW_KEY` columns and nest the input columns in a `row` struct to avoid name collisions."""
    return documents.select(nulls_last_id(), text_hash(), F.struct("*").alias("row"))


def drop_rejected(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose `(doc_id, text_hash)` appears in `rejected`, preserving all columns."""
    rejected_keys = materialize(
        rejected.select(nulls_last_id(), "text_hash").distinct()
    )
    return (
        with_row_key(documents)
        .join(rejected_keys, ROW_KEY, "left_anti")
        .select("row.*")
    )


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to decide how to partition their work."""
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a deterministic random sample `(text, label, place)` of the documents in `labels` `(doc_id, label)`.

    The sample is capped at `max_rows` rows and `max_bytes` total bytes, without truncating texts. `place` is the
    1-based row number within each label. Null ids and null labels are skipped, rows are deduplicated, and
    conflicting labels resolve to the maximum.
    """
    resolved_labels = (
        labels.where("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sizes = documents.select(
        "doc_id", text_hash(), F.octet_length(text_or_empty()).alias("bytes")
    )
    sort_keys = [F.xxhash64("doc_id", "text_hash"), "doc_id"]
    candidates = (
        sizes.where(F.col("bytes") <= max_bytes)
        .join(resolved_labels, "doc_id")
        .distinct()
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    cumulative_bytes = F.sum("bytes").over(Window.orderBy(*sort_keys))
    row_number = F.row_number().over(Window.partitionBy("label").orderBy(*sort_keys))
    selected = (
        candidates.withColumn("bytes", cumulative_bytes)
        .where(F.col("bytes") <= max_bytes)
        .withColumn("place", row_number)
    )
    texts = documents.select("doc_id", text_hash(), text_or_empty().alias("text"))
    sample = texts.join(F.broadcast(materialize(selected)), ["doc_id", "text_hash"])
    return sample.select("text", "label", "place").distinct()
