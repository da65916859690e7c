"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import random

import pytest

from playmart.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
    drop_contaminated,
)
from playmart.storage.tables import create_small_df
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    generate_prose,
    uses_python_udf,
)

QUESTION_TEMPLATE = "{} walks {} {} to the old mill and meets {} there. How far has {} walked after another {} {} of road?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ada", 12, "miles", "Ben", "Ada", 12, "miles"
)
SHORT_ITEM = "which river runs through the old town of clocks"


def make_benchmark_df(spark, rows):
    return create_small_df(spark, rows, "item_id bigint, text string").selectExpr(
        "*", "'x' AS template", "'x' AS doc_id"
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_detects_copies_and_consistent_substitutions(large, max_broadcast_bytes):
    cases = [
        (
            f"{generate_prose(1, 50)} {ORIGINAL_QUESTION} {generate_prose(2, 50)}",
            [1, 2],
            False,
        ),
        (ORIGINAL_QUESTION.lower().replace(" ", "\n"), [1, 2], False),
        (ORIGINAL_QUESTION.upper().replace(".", ""), [1, 2], False),
        (
            QUESTION_TEMPLATE.format("Zoë", "3.5", "km", "Yan", "Zoë", "3.5", "km"),
            [1, 2],
            True,
        ),
        (
            QUESTION_TEMPLATE.format(
                "Ben", "seven", "yards", "Ada", "Ben", "seven", "yards"
            ),
            [1, 2],
            True,
        ),
        (QUESTION_TEMPLATE.format("Zoë", 3, "km", "Yan", "Yan", 3, "km"), [], False),
        (QUESTION_TEMPLATE.format("Zoë", 3, "km", "Zoë", "Zoë", 3, "km"), [], False),
        (QUESTION_TEMPLATE.format("Zoë", 3, "km", "Yan", "Zoë", 4, "km"), [], False),
        (QUESTION_TEMPLATE.format("Zoë", 3, "km", "Yan", "Zoë", 3, "kg"), [], False),
        (ORIGINAL_QUESTION[:50], [], False),
        (f"{generate_prose(3, 60_000)} {SHORT_ITEM}", [3], False),
        ("21 22 23 24 25 26 27 28 29 30 31 32 33 34", [], False),
    ]
    numbers = " ".join(map(str, range(14)))
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, ORIGINAL_QUESTION),
        (3, SHORT_ITEM),
        (4, None),
        (5, "one"),
        (6, numbers),
    ]
    documents = make_documents_df(
        large,
        [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
        + make_edge_case_rows(),
    )
    report = build_contamination_report(
        documents,
        make_benchmark_df(large, items),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    expected = [
        (doc_id, bool(ids), ids, is_rewrite)
        for doc_id, (_, ids, is_rewrite) in enumerate(cases)
    ]
    expected += [(doc_id, False, [], False) for doc_id, _ in make_edge_case_rows()]
    assert sort_rows(report.drop("matched_tokens").collect()) == sort_rows(expected)
    assert not uses_python_udf(report)


def test_plain_text_matches_agree_with_13gram_overlap(spark):
    def extract_13grams(text):
        return set(zip(*(text.split()[offset:] for offset in range(13))))

    rng = random.Random(0)
    items = [(seed, generate_prose(seed + 500, 30)) for seed in range(10)]
    excerpts = [
        " ".join(
            rng.choice(items)[1].split()[rng.randrange(15) :][: rng.randrange(8, 20)]
        )
        for _ in range(80)
    ]
    rows = [
        (seed, f"{generate_prose(seed, 20)} {excerpt} {generate_prose(seed + 100, 20)}")
        for seed, excerpt in enumerate(excerpts)
    ]
    expected = [
        (row[0], item[0])
        for row in rows
        for item in items
        if extract_13grams(row[1]) & extract_13grams(item[1])
    ]
    matches_df = find_benchmark_matches(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    ).select("doc_id", "item_id")
    assert sort_rows(matches_df.collect()) == sort_rows(expected)


def test_document_containing_full_benchmark_matches_every_item(spark):
    items = [(seed, generate_prose(seed, 30)) for seed in range(1000)]
    benchmark_text = "\n".join(text for _, text in items)
    report = build_contamination_report(
        make_documents_df(spark, [(1, benchmark_text), (2, generate_prose(-5000, 30))]),
        make_benchmark_df(spark, items),
    )
    assert sort_rows(report.collect()) == [
        (1, True, list(range(1000)), 30, False),
        (2, False, [], 0, False),
    ]


def test_drop_contaminated_handles_null_and_duplicate_ids(large):
    documents = make_documents_df(
        large,
        [
            (None, ORIGINAL_QUESTION),
            (None, "clean"),
            (1, ORIGINAL_QUESTION),
            (1, ORIGINAL_QUESTION),
            (1, None),
        ],
    )
    clean_df = drop_contaminated(
        documents, make_benchmark_df(large, [(None, ORIGINAL_QUESTION)])
    )
    assert clean_df.columns == documents.columns
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == [
        (1, None),
        (None, "clean"),
    ]
    assert drop_contaminated(documents, make_benchmark_df(large, [])).count() == 5
