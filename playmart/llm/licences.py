"""Licence detection by sentence matching (German, Manabe and Inoue, ASE 2010), in native Spark SQL.

Sentences containing legal keywords are normalised and mapped to the IDs of known licence sentences. The sequence
of IDs is then matched against ordered rules. Rows are scanned independently, so no shuffle is needed.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.corpus import text_or_empty
from playmart.llm.licence_rules import KEYWORDS, RULES, SENTENCE_PATTERNS

UNKNOWN = "unknown"

# Notices are line-wrapped, so a newline ends a sentence only after a colon, before a line with no words,
# or before a word that typically starts a notice.
_SENTENCE_END_PATTERN = (
    r"[.!?](?<!\b[vV]\.)\s|:[ \t\r]*+\n|\n[^\p{L}\p{N}\n]*+"
    r"(?:\n|(?=Copyright|SPDX|Licen[sc]ed|Licen[sc]e:|Released|Distributed|Permission|Redistribution|All rights|This ))"
)


def scan_licences(
    documents: DataFrame,
    sentence_patterns: Sequence[tuple[str, str]] = SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, str]] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Detect licences, returning `doc_id`, sorted `licences`, ordered `sentence_ids` and `n_unmatched` per input row.

    A sentence that contains a keyword but matches no pattern gets the ID `unknown`. `n_unmatched` counts sentences
    not consumed by any rule, which may need manual review. Earlier rules take precedence. Documents without
    a notice get empty arrays. The result depends only on the text, so `doc_id` may be null or duplicated.
    Null text is treated as empty, long text is not truncated, other columns are ignored, and empty input returns no rows.
    """

    def has_keyword(lowered: Column) -> Column:
        return reduce(or_, (lowered.contains(keyword) for keyword in keywords))

    def classify_sentence(sentence: Column) -> Column:
        matches = (
            F.regexp_replace(F.regexp_substr(sentence, F.lit(regex)), regex, name)
            for name, regex in sentence_patterns
        )
        return F.coalesce(*matches, F.lit(UNKNOWN))

    sentences = F.transform(
        F.split("text", _SENTENCE_END_PATTERN), lambda sentence: F.lower(sentence)
    )
    sentence_ids = F.transform(
        F.transform(F.filter(sentences, has_keyword), _normalise_text),
        classify_sentence,
    )
    id_sequence = F.concat(F.lit(" "), F.array_join("sentence_ids", " "))
    for licence, rule in rules:
        id_sequence = F.regexp_replace(
            id_sequence, _rule_to_regex(rule), f" <{licence}>"
        )
    return (
        documents.select(
            "doc_id",
            text_or_empty().alias("text"),
            F.lower(text_or_empty()).alias("lowered"),
        )
        .select(
            "doc_id",
            F.when(has_keyword(F.col("lowered")), sentence_ids)
            .otherwise(F.array())
            .alias("sentence_ids"),
        )
        .withColumn(
            "read", F.when(F.size("sentence_ids") > 0, id_sequence).otherwise("")
        )
        .select(
            "doc_id",
            F.sort_array(
                F.array_distinct(F.regexp_extract_all("read", F.lit("<([^>]+)>")))
            ).alias("licences"),
            "sentence_ids",
            F.regexp_count("read", F.lit(" [^<]")).alias("n_unmatched"),
        )
    )


def _normalise_text(lowered: Column) -> Column:
    cleaned = F.regexp_replace(
        lowered, r"(?:[^\p{L}\p{N}.©]|(?<!\d)\.|\.(?!\d))++", " "
    )
    return F.trim(F.replace(cleaned, F.lit("licence"), F.lit("license")))


def _rule_to_regex(rule: str) -> str:
    """Convert a rule to a regex that matches a sequence of space-prefixed sentence IDs."""
    return "".join(
        rf"(?: {part.rstrip('?')}(?!\S)){'?' * part.endswith('?')}"
        for part in rule.split()
    )
