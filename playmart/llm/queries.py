"""Jobs that run the corpus operators on full tables with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.corpus import sample_labelled_documents, read_corpus_table
from playmart.llm.decontamination import build_contamination_report
from playmart.llm.language_model import score_documents, train_language_model
from playmart.llm.licences import scan_licences
from playmart.llm.main_text import with_main_text
from playmart.llm.packing import pack_pieces
from playmart.llm.quality import gumbel_top_k, compute_importance_weights
from playmart.llm.repeated_passages import find_repeated_spans
from playmart.llm.search import quantize, top_inner_products
from playmart.llm.simhash import group_near_duplicates
from playmart.llm.token_pieces import token_pieces
from playmart.llm.toxicity import score_toxicity, train_toxicity_model

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
MIN_REPEAT_BYTES = 50
SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def _assign_fold(n_folds: int) -> Column:
    """Assign each document to a fold by hashing its ID. A null ID gets a null fold."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def sample_quality_target(
    documents: DataFrame,
    data_dir: str,
    max_rows: int = 100_000,
    max_bytes: int = 256 << 20,
) -> DataFrame:
    """Sample documents labelled as high quality, up to `max_rows` and `max_bytes`, as the resampling target."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    positive_labels = labels.where("quality = 1").selectExpr(
        "doc_id", "quality AS label"
    )
    return sample_labelled_documents(documents, positive_labels, max_rows, max_bytes)


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the documents' `token_pieces` with an `ids_crc32` checksum. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = token_pieces(
        documents, str(tokenizer_file), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest ID in its near-duplicate connected component."""
    components = group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return components.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(documents, benchmark)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of bytes each document duplicates from earlier ones and a SHA-256 of its deduplicated text."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return find_repeated_spans(documents, MIN_REPEAT_BYTES).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on six of seven folds. The other fold is flagged `held_out`."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(7).eqNullSafe(2)
    scores = score_documents(
        documents, train_language_model(documents.where(~is_held_out))
    )
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the high-quality target and whether resampling selects it."""
    documents = read_corpus_table(spark, data_dir, "documents")
    ranked = gumbel_top_k(
        compute_importance_weights(
            documents, sample_quality_target(documents, data_dir)
        )
    )
    return ranked.select("doc_id", "selected", "log_weight", "sampling_key", "rank")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token IDs."""
    pieces = build_training_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(
        pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens"),
        SEQUENCE_TOKENS,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    pages = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity from 0 to 1. Labels in the `held_out` fold (one of five) are excluded from training."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = _assign_fold(5).eqNullSafe(0)
    scores = score_toxicity(
        documents, train_toxicity_model(documents, labels.where(~is_held_out))
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by integer inner product for each vector whose ID is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 1024).alias("vector")
    )
    return top_inner_products(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document's own notices."""
    return scan_licences(read_corpus_table(spark, data_dir, "documents"))


JOBS = (
    simhash_components,
    benchmark_contamination,
    repeated_bytes,
    language_model_scores,
    quality_selection,
    packed_pieces,
    page_texts,
    toxicity_scores,
    nearest_embeddings,
    document_licences,
)
