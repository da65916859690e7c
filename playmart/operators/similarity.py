"""Matching strings at edit distance 1 without pairwise comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.skew import join_summary
from playmart.session import get_shuffle_partitions
from playmart.storage.scratch import materialize


def find_one_edit_edges(texts_df: DataFrame) -> DataFrame:
    """Return edges connecting all strings that differ by one inserted, deleted or substituted code point.

    `texts_df` has one column of distinct values. Matching uses deletion variants (`stub`): for an insertion,
    the shorter string is a variant of the longer; for a substitution, both share a variant at the same position.
    Strings that share a variant and position are all one edit apart, so linking each to the first connects them.
    """
    texts_df = texts_df.toDF("text")
    # Repartition before the explode, because each string produces many deletion variants.
    repartitioned_df = texts_df.where("text <> ''").repartition(
        get_shuffle_partitions(texts_df.sparkSession)
    )
    variants_df = repartitioned_df.selectExpr(
        "text", "explode(sequence(1, length(text))) AS place"
    )
    variants_df = variants_df.withColumn("stub", F.expr("overlay(text, '', place, 1)"))
    insertions_df = variants_df.join(texts_df.toDF("stub"), "stub", "left_semi").select(
        "text", "stub"
    )
    groups_df = variants_df.groupBy("stub", "place").agg(
        F.min("text").alias("first"), F.count("*").alias("size")
    )
    substitutions_df = join_summary(
        variants_df, materialize(groups_df.where("size > 1")), ["stub", "place"], "size"
    )
    return insertions_df.union(substitutions_df.select("text", "first"))
