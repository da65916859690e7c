"""Detect benchmark items in a corpus, even with changed numbers, names or units, using only native Spark SQL.

A text's template is its lowercased words, with a typed placeholder for each number, name and unit. Sliding windows
over the templates are joined by hash, and hits with the same item-to-document offset are grouped into an alignment.
Only the few aligned documents are then reread, once each, to verify that they fill the placeholders consistently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.corpus import (
    ROW_KEY,
    nulls_last_id,
    text_hash,
    total_text_bytes,
    text_or_empty,
    drop_rejected,
)
from playmart.operators.frames import with_column_evaluated_once
from playmart.operators.skew import join_lookup
from playmart.storage.scratch import materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

_TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[%\p{Sc}]"
_CAPITALISED_PATTERN = r"^\p{Lu}\p{M}*\p{Ll}"
# English number words, and common units of length, mass, volume, time and money.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion dozen""".split()
_UNITS = """mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet ft yard
    yards mile miles mph mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons ml l liter
    liters litre litres cup cups gallon gallons second seconds minute minutes hour hours day days week weeks month
    months year years cent cents dollar dollars euro euros $ € £ ¥ % percent degree degrees""".split()
# Words that are capitalised at the start of an English sentence but are not names.
_SENTENCE_STARTERS = """after all an and are as at before but by calculate can do does each every find for from he her his how
    if in is it its of on she so that the their then there these they this to we what when where which while who why
    with you""".split()
_KEY_SAMPLE_RATE = 0.01


def tokenize_words(text: Column) -> Column:
    """Tokenize text into words, numbers and currency or percent signs. All other characters are delimiters."""
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def to_template(words: Column) -> Column:
    """Lowercase the words and replace each number, unit and capitalised name with a placeholder."""

    def normalise_token(word: Column, lowered: Column) -> Column:
        is_number = ((word >= "0") & (word < ":")) | lowered.isin(_NUMBER_WORDS)
        is_name = (
            (word != lowered)
            & ~lowered.isin(_SENTENCE_STARTERS)
            & word.rlike(_CAPITALISED_PATTERN)
        )
        return (
            F.when(is_number, NUMBER)
            .when(lowered.isin(_UNITS), UNIT)
            .when(is_name, NAME)
            .otherwise(lowered)
        )

    return F.zip_with(words, _lowercase_words(words), normalise_token)


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    max_broadcast_bytes: int = 4 << 20,
) -> DataFrame:
    """Return one row per matching document and benchmark item `(item_id, text)`, with the columns
    `doc_id`, `text_hash`, `item_id`, `matched_tokens` and `verbatim`.

    Matching windows of `window` template tokens must cover `min_tokens` of the item, or all of a shorter item. In a
    non-verbatim match, fewer than half of the tokens may be placeholders, repeated values in the item must get the
    same substitution, and distinct names must stay distinct. A copy that is all lowercase or all uppercase, or
    differs in punctuation, counts as `verbatim`.

    Documents and items with null text or fewer than `window` tokens never match. Null ids are preserved, duplicate
    rows are reported once, and items with identical text are reported separately. Long texts are not truncated,
    other columns are ignored, and the result is empty if either input is.

    A benchmark larger than `max_broadcast_bytes` uses a salted shuffle join instead of a broadcast join.
    """
    can_broadcast = total_text_bytes(benchmark) <= max_broadcast_bytes
    templates = materialize(_readings(benchmark).where(F.size("template") >= window))
    postings = F.collect_list(F.struct("reading", "position")).alias("places")
    inverted_index = materialize(
        _hash_windows(templates, window, "reading").groupBy("window").agg(postings)
    )

    def join_benchmark(
        df: DataFrame, lookup: DataFrame, key: str, key_sample: DataFrame
    ) -> DataFrame:
        return (
            df.join(F.broadcast(lookup), key)
            if can_broadcast
            else join_lookup(df, lookup, [key], "inner", key_sample)
        )

    def hash_doc_windows(df: DataFrame) -> DataFrame:
        tokenized = df.select(*ROW_KEY, tokenize_words(F.col("text")).alias("words"))
        return _hash_windows(
            tokenized.withColumn("template", to_template(F.col("words"))),
            window,
            *ROW_KEY
        )

    texts = documents.select(
        nulls_last_id(), text_hash(), "doc_id", text_or_empty().alias("text")
    )
    hits = join_benchmark(
        hash_doc_windows(texts),
        inverted_index,
        "window",
        hash_doc_windows(texts.sample(_KEY_SAMPLE_RATE, seed=0)),
    )
    span = F.struct(
        F.min("position").alias("first"), (F.max("position") + window - 1).alias("last")
    )
    alignments = materialize(
        hits.select(*ROW_KEY, "position", F.explode("places").alias("place"))
        .groupBy(
            *ROW_KEY,
            "place.reading",
            (F.col("position") - F.col("place.position")).alias("shift")
        )
        .agg(F.collect_set("place.position").alias("starts"), span.alias("span"))
        .withColumn("opens", F.array_min("starts"))
    )
    aligned_passages = _extract_passages(texts, alignments).join(
        alignments, [*ROW_KEY, "span"]
    )
    candidates = join_benchmark(aligned_passages, templates, "reading", alignments)
    matches = _verify_alignments(candidates, window, min_tokens).withColumn(
        "item_id", F.explode("item_ids")
    )
    max_exprs = (F.max(name).alias(name) for name in ("matched_tokens", "verbatim"))
    return matches.groupBy("doc_id", "text_hash", "item_id").agg(*max_exprs)


def build_contamination_report(
    documents: DataFrame, benchmark: DataFrame, **match_options: int
) -> DataFrame:
    """Return one row per input row with `doc_id`, `contaminated` and the sorted `item_ids` from `find_benchmark_matches`.

    `matched_tokens` is the length of the longest match, or 0. `reparameterised` is true if any match is not verbatim.
    """
    matches_by_doc = (
        find_benchmark_matches(documents, benchmark, **match_options)
        .groupBy(nulls_last_id(), "text_hash")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("matched_tokens").alias("matched_tokens"),
            F.bool_or(~F.col("verbatim")).alias("reparameterised"),
        )
    )
    return (
        documents.select(nulls_last_id(), text_hash(), "doc_id")
        .join(matches_by_doc, ROW_KEY, "left")
        .selectExpr(
            "doc_id",
            "item_ids IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(matched_tokens, 0) AS matched_tokens",
            "coalesce(reparameterised, false) AS reparameterised",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **match_options: int
) -> DataFrame:
    """Drop the documents flagged by `find_benchmark_matches`, preserving all columns."""
    return drop_rejected(
        documents, find_benchmark_matches(documents, benchmark, **match_options)
    )


def _lowercase_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.lower(word))


def _readings(benchmark: DataFrame) -> DataFrame:
    """Build the distinct templates of the benchmark items from both their original and lowercased text."""
    words = F.col("words")
    items = benchmark.select("item_id", tokenize_words(text_or_empty()).alias("words"))
    templates = F.explode(
        F.array(to_template(words), to_template(_lowercase_words(words)))
    )
    return (
        items.select(
            "item_id",
            templates.alias("template"),
            _lowercase_words(words).alias("item_words"),
        )
        .groupBy("template", "item_words")
        .agg(F.collect_set(F.struct("item_id"))["item_id"].alias("item_ids"))
        .withColumn("reading", F.xxhash64("template", "item_words"))
    )


def _hash_windows(df: DataFrame, window_size: int, *keys: str) -> DataFrame:
    """Return one row per sliding window over `template`: the keys, its 0-based `position` and its hash as `window`."""
    last_start = F.size("template") - window_size
    position = F.explode(
        F.when(last_start >= 0, F.sequence(F.lit(0), last_start))
    ).alias("position")
    window_hash = F.xxhash64(F.slice("template", F.col("position") + 1, window_size))
    return df.select(*keys, "template", position).select(
        *keys, "position", window_hash.alias("window")
    )


def _extract_passages(texts: DataFrame, alignments: DataFrame) -> DataFrame:
    """Extract `doc_words` for each aligned `span`. Each text is tokenized once, however many items it matches."""
    spans_by_doc = materialize(
        alignments.groupBy(*ROW_KEY).agg(F.collect_set("span").alias("spans"))
    )
    tokenized = with_column_evaluated_once(
        texts.join(spans_by_doc, ROW_KEY), "words", tokenize_words(F.col("text"))
    )

    def extract_passage(span: Column) -> Column:
        # Inside a lambda, `slice` would copy all of the text's words for each span.
        words = F.transform(
            F.sequence(span["first"], span["last"]),
            lambda position: F.lower(F.get("words", position)),
        )
        return F.struct(span.alias("span"), words.alias("doc_words"))

    return tokenized.select(
        *ROW_KEY, "doc_id", F.inline(F.transform("spans", extract_passage))
    ).distinct()


def _verify_alignments(
    candidates: DataFrame, window: int, min_tokens: int
) -> DataFrame:
    """Keep alignments that are long enough and either verbatim or consistent. `doc_words` starts at item index `opens`."""

    def get_covered_positions(starts: Column) -> Column:
        return F.array_distinct(
            F.flatten(
                F.transform(starts, lambda start: F.sequence(start, start + window - 1))
            )
        )

    def is_verbatim_window(start: Column) -> Column:
        return F.slice("item_words", start + 1, window) == F.slice(
            "doc_words", start - F.col("opens") + 1, window
        )

    def align_token(position: Column) -> Column:
        item_word = F.get("item_words", position)
        doc_word = F.get("doc_words", position - F.col("opens"))
        return F.struct(
            F.get("template", position).alias("kind"),
            item_word.alias("old"),
            doc_word.alias("new"),
        )

    def all_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values)) == F.size(values)

    aligned = with_column_evaluated_once(
        candidates,
        "tokens",
        F.transform(get_covered_positions(F.col("starts")), align_token),
    )
    placeholders = F.filter(
        "tokens", lambda token: token["kind"].isin(NUMBER, NAME, UNIT)
    )
    substitutions = F.array_distinct(placeholders)
    names = F.filter(substitutions, lambda substitution: substitution["kind"] == NAME)
    is_consistent = (
        all_distinct(substitutions["old"])
        & all_distinct(names["new"])
        & (2 * F.size(placeholders) < F.size("tokens"))
    )
    required_tokens = F.least(F.lit(min_tokens), F.size("template"))
    is_verbatim = (
        F.size(get_covered_positions(F.filter("starts", is_verbatim_window)))
        >= required_tokens
    )
    scored = aligned.withColumns(
        {"matched_tokens": F.size("tokens"), "verbatim": is_verbatim}
    )
    return scored.where(
        F.col("verbatim")
        | ((F.col("matched_tokens") >= required_tokens) & is_consistent)
    )
