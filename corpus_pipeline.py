"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages treat null text as empty, sort null IDs last, process long texts without truncation and return no rows
for empty input. All stages except the last pass extra columns through, regardless of their names or values.

Usage: `python corpus_pipeline.py run DATA_DIR --save PATH`.
"""

from pyspark.sql import DataFrame, SparkSession

from playmart.cli import main
from playmart.llm import queries
from playmart.llm.corpus import read_corpus_table
from playmart.llm.decontamination import drop_contaminated
from playmart.llm.packing import pack_pieces
from playmart.llm.quality import resample
from playmart.llm.repeated_passages import drop_repeated_passages
from playmart.llm.simhash import drop_near_duplicates
from playmart.storage.scratch import materialize


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by resampling towards a target sample labelled as high quality.

    All documents are kept if none has that label. Ties go to the lower ID; duplicates are kept or dropped together.
    """
    return resample(docs, queries.sample_quality_target(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a lower ID, and drop documents that become empty.

    Rows with the same ID, including duplicate rows, are not deduplicated against each other.
    """
    return drop_repeated_passages(docs, queries.MIN_REPEAT_BYTES)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, including their duplicates. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's pieces with their token IDs and sequence positions. An empty text yields one token."""
    return pack_pieces(queries.build_training_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality", select_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
