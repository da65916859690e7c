"""Small synthetic text corpora for tests."""

import random

from playmart.storage.tables import create_small_df

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "text_hash",
    "bucket",
    "count",
    "rank",
    "cut",
    "length",
    "dotted.name",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "Ünï cödé İ \U0001f600 text",
    "nul\x00byte\x0bhere\x1cthere",
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate random text from a vocabulary of a few thousand words with skewed frequencies."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha ké li mo nu pa re si to vu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_documents_df(spark, rows):
    """Build a multi-partition DataFrame from `(doc_id, text)` rows and add the `CONFLICTING_COLUMNS`."""
    df = create_small_df(spark, rows, "doc_id bigint, text string")
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def make_edge_case_rows():
    """Return rows with edge-case and very long texts, null IDs, duplicates, and one ID with two different texts."""
    shared_text = generate_prose(900, 40)
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (1100, generate_prose(901, 60_000)),
        (1101, "la " * 2000),
        (1102, "la " * 1500),
    ]
    return [
        *rows,
        (1103, shared_text),
        (1103, shared_text),
        (1103, generate_prose(902, 40)),
        (None, shared_text),
        (None, None),
    ]


def sort_rows(rows):
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def uses_python_udf(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
