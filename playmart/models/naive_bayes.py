"""Multinomial naive Bayes that keeps its counts in DataFrames, so vocabulary size and label count are unbounded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.frames import global_aggregate
from playmart.operators.skew import join_lookup
from playmart.storage.scratch import materialize

_BROADCAST_BYTES = 32 << 20
# Memory overhead per row or posting, excluding its word or label.
_ENTRY_BYTES = 40
_WORDS_PER_TASK = 1 << 19


def _to_fixed_point(log_value: Column) -> Column:
    """Convert to integer millionths. Integer sums are order-independent, so identical texts get identical scores."""
    return F.round(log_value * 1e6).cast("bigint")


def predict_labels(
    examples: DataFrame, texts: DataFrame, key: str, smoothing: float = 500.0
) -> DataFrame:
    """Train on `(words, labels)` examples and predict `(key, label)` for each `(key, words)` row of `texts`.

    Dirichlet smoothing adds `smoothing` pseudo-counts per label, split by overall word frequency. All words unseen for
    a label then have the same weight, so scoring needs only the non-zero counts. A text is scored against the labels
    it shares a word with. If there are none, it gets the most frequent label, or null if no labels exist.
    """
    labelled = examples.select("words", F.explode("labels").alias("label"))
    label_stats = materialize(
        labelled.groupBy("label").agg(
            F.count("*").alias("texts"), F.sum(F.size("words")).alias("size")
        )
    )
    counts = (
        labelled.select("label", F.explode("words").alias("word"))
        .groupBy("word", "label")
        .count()
    )
    label_counts = F.collect_list(F.struct("label", "count")).alias("uses")
    word_stats = counts.groupBy("word").agg(label_counts, F.sum("count").alias("n"))
    with_priors = word_stats.withColumn(
        "expected",
        smoothing * F.col("n") / global_aggregate(label_stats, F.sum("size")),
    )

    def to_posting(entry: Column) -> Column:
        return F.struct(
            entry["label"].alias("label"),
            _to_fixed_point(F.log1p(entry["count"] / F.col("expected"))).alias(
                "weight"
            ),
        )

    postings = materialize(
        with_priors.select(
            "word", "n", F.transform("uses", to_posting).alias("weights")
        )
    )
    exploded = _with_postings(texts, postings, key).select(
        key, "length", "count", F.inline("weights")
    )
    weight_sums = exploded.groupBy(key, "length", "label").agg(
        F.expr("sum(count * weight) AS weight")
    )
    score = F.col("weight") + _to_fixed_point(
        F.log("texts") - F.col("length") * F.log1p(F.col("size") / smoothing)
    )
    candidates = join_lookup(weight_sums, label_stats, ["label"], key_sample=labelled)
    predictions = candidates.groupBy(key).agg(
        F.min_by("label", F.struct(-score, "label")).alias("label")
    )
    fallback_label = global_aggregate(
        label_stats, F.min_by("label", F.struct(-F.col("texts"), "label"))
    )
    return (
        texts.select(key)
        .join(predictions, key, "left")
        .withColumn("label", F.coalesce("label", fallback_label))
    )


def _with_postings(texts: DataFrame, postings: DataFrame, key: str) -> DataFrame:
    """Return each text's distinct words with their `count` and `weights`, partitioned by `key` for aggregation.

    Frequent words make up most of a text and have the longest posting lists, so their postings are broadcast.
    The remaining words use a shuffle join, which scales to any vocabulary size.
    """

    def count_words(df: DataFrame) -> DataFrame:
        return df.groupBy(key, "length", "word").count()

    total_words = texts.agg(F.sum(F.size("words"))).first()[0] or 0
    num_partitions = max(
        -(-total_words // _WORDS_PER_TASK),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = texts.select(key, "words").repartition(num_partitions, key)
    words = partitioned.select(
        key, F.size("words").alias("length"), F.explode("words").alias("word")
    )
    is_frequent = _is_broadcast_word(postings)
    frequent_postings, rare_postings = (
        postings.where(condition).drop("n") for condition in (is_frequent, ~is_frequent)
    )
    rare_words = words.join(
        F.broadcast(frequent_postings.select("word")), "word", "left_anti"
    )
    rare_matches = join_lookup(
        count_words(rare_words), rare_postings, ["word"], key_sample=rare_words
    ).repartition(num_partitions, key)
    return (
        count_words(words)
        .join(F.broadcast(frequent_postings), "word")
        .unionByName(rare_matches)
    )


def _is_broadcast_word(postings: DataFrame) -> Column:
    """Return a predicate for the most frequent words whose combined postings fit within the broadcast limit."""
    frequency_bucket = F.floor(F.log2("n"))
    row_bytes = F.octet_length(
        F.concat_ws("", "word", "weights.label")
    ) + _ENTRY_BYTES * (F.size("weights") + 1)
    remaining_bytes = _BROADCAST_BYTES
    for bucket, bucket_bytes in sorted(
        postings.groupBy(frequency_bucket).agg(F.sum(row_bytes)).collect(), reverse=True
    ):
        remaining_bytes -= bucket_bytes
        if remaining_bytes < 0:
            return frequency_bucket > bucket
    return F.lit(True)
