from collections import Counter, defaultdict
from functools import cache
from math import log10

import numpy as np
import pytest

from playmart.llm.context_trie import build_trie_levels, log10_probabilities
from playmart.llm.language_model import score_documents, train_language_model
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_prose


def tokenize(text):
    return (text or "").encode().lower().split()


def extract_ngrams(text, order):
    data = b"\n" * order + b" ".join(tokenize(text)) + b"\n"
    return [(data[pos - order : pos], data[pos]) for pos in range(order, len(data))]


def compute_reference_scores(training_rows, rows, order):
    trie = defaultdict(Counter)
    for (context, byte), count in Counter(
        ngram for _, text in training_rows for ngram in extract_ngrams(text, order)
    ).items():
        for suffix_start in range(order + 1):
            trie[context[suffix_start:]][byte] += count

    @cache
    def log_probability(context, byte):
        probability, excluded = 1.0, set()
        for suffix_start in range(order + 1):
            candidates = {
                symbol: count
                for symbol, count in trie[context[suffix_start:]].items()
                if symbol not in excluded
            }
            if candidates:
                probability *= candidates.get(byte, len(candidates)) / (
                    sum(candidates.values()) + len(candidates)
                )
            if byte in candidates:
                return log10(probability)
            excluded |= set(candidates)
        return log10(probability / (256 - len(excluded)))

    counts = Counter(
        token for _, text in training_rows for token in [*tokenize(text), None]
    )
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*tokenize(text), None]]
        unigram_score = sum(
            log10((count + 1) / (total + len(counts) + 1)) for count in token_counts
        )
        score = sum(log_probability(*ngram) for ngram in extract_ngrams(text, order))
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), total, unigram_score, score


@pytest.mark.parametrize(("order", "trained_on"), [(5, 40), (3, 40), (5, 0)])
def test_scores_match_reference_trie(large, order, trained_on):
    rows = [
        (seed, generate_prose(seed, 60)) for seed in range(35)
    ] + make_edge_case_rows()
    model = train_language_model(make_documents_df(large, rows[:trained_on]), order)
    actual = (
        score_documents(make_documents_df(large, rows), model)
        .drop("bits_per_byte")
        .collect()
    )
    expected = compute_reference_scores(rows[:trained_on], rows, order)
    actual, expected = (
        sorted(scores, key=lambda row: (str(row[0]), row[-1]))
        for scores in (actual, expected)
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4:] for row in actual] == [
        pytest.approx(row[4:], rel=1e-9) for row in expected
    ]


def test_probabilities_sum_to_one_with_exclusion():
    rng = np.random.default_rng(0)
    ngrams = rng.integers(0, 5, (200, 4)) @ 256 ** np.arange(4)
    levels = build_trie_levels(ngrams, np.ones(len(ngrams)), 4)
    for context in (ngrams[0] >> 8, ngrams[1] >> 8 | 0xF0, 0xABCDEF):
        assert (
            10 ** log10_probabilities(levels, context << 8 | np.arange(256))
        ).sum() == pytest.approx(1)


def test_rejects_out_of_range_order(spark):
    with pytest.raises(ValueError, match="order"):
        train_language_model(make_documents_df(spark, []), order=8)
