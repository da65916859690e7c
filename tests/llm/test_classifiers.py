import math
import random

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm.corpus import sample_labelled_documents
from playmart.llm.kneser_ney import ClassModels, extract_bigrams
from playmart.llm.quality import gumbel_top_k, compute_importance_weights, resample
from playmart.llm.toxicity import score_toxicity, train_toxicity_model
from playmart.storage.tables import create_small_df
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    generate_prose,
)

# Made-up words that stand in for insults.
INSULTS = ["zorgle", "blatwit", "snerk"]


def generate_low_quality_text(seed):
    words = generate_prose(seed, 150).split()
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 150)][
        seed % 3
    ]


def test_resample_keeps_unseen_prose_and_drops_low_quality_text(large):
    rows = [
        (
            seed,
            (
                generate_low_quality_text(seed)
                if seed % 7 == 0
                else generate_prose(seed, 150)
            ),
        )
        for seed in range(700)
    ]
    documents = make_documents_df(large, rows)
    resampled_df = resample(
        documents, documents.where("doc_id % 7 > 0 AND doc_id % 2 = 0")
    )
    assert resampled_df.columns == documents.columns
    assert sorted(row.doc_id for row in resampled_df.collect()) == [
        seed for seed in range(700) if seed % 7
    ]


def test_resample_prefers_long_clean_text_over_short_low_quality_text(spark):
    # The long text repeats a few topic words missing from the target. Their cumulative penalty exceeds
    # the total penalty of a short text.
    long_text = " ".join(
        f"{generate_prose(seed, 100)} whale{seed % 3}" for seed in range(1000, 1600)
    )
    low_quality_rows = [
        (seed, " | ".join(generate_prose(seed, 30).split())) for seed in range(300, 340)
    ]
    documents = make_documents_df(
        spark,
        [
            *((seed, generate_prose(seed, 300)) for seed in range(300)),
            *low_quality_rows,
            (999, long_text),
        ],
    )
    resampled_df = resample(documents, documents.where("doc_id < 250"))
    assert sorted(row.doc_id for row in resampled_df.select("doc_id").collect()) == [
        *range(300),
        999,
    ]


@pytest.mark.parametrize("keep", [0, 37])
def test_resample_returns_only_selected_documents(spark, keep):
    documents = make_documents_df(
        spark, [(seed, generate_prose(seed, seed)) for seed in range(200)]
    )
    target = documents.where("doc_id % 3 = 0")
    selected = (
        gumbel_top_k(compute_importance_weights(documents, target), keep)
        .where("selected")
        .select("doc_id")
        .collect()
    )
    assert sort_rows(
        resample(documents.repartition(3), target, keep).select("doc_id").collect()
    ) == sort_rows(selected)


def test_gumbel_top_k_samples_in_proportion_to_weights(spark):
    weights = spark.range(40_000).selectExpr(
        "id AS doc_id", "0 AS text_hash", f"id % 2 * {math.log(3)}D AS log_weight"
    )
    selected = gumbel_top_k(weights, keep=1000).where("selected").collect()
    assert sorted(row.rank for row in selected) == list(range(1, 1001))
    assert sum(row.doc_id % 2 for row in selected) == pytest.approx(750, abs=45)
    assert sort_rows(
        gumbel_top_k(weights.repartition(3), keep=1000).where("selected").collect()
    ) == sort_rows(selected)


def test_edge_case_rows_are_weighted_and_empty_target_keeps_all_rows(spark):
    documents = make_documents_df(spark, make_edge_case_rows())
    weights = gumbel_top_k(
        compute_importance_weights(documents, documents.where("doc_id = 1100"))
    ).collect()
    assert sorted(row.rank for row in weights) == list(
        range(1, len(make_edge_case_rows()) + 1)
    )
    assert {row.log_weight for row in weights if row.doc_id in (1000, 1001, 1002)} == {
        0
    }
    assert sort_rows(resample(documents, documents.limit(0)).collect()) == sort_rows(
        documents.collect()
    )


def test_labelled_sample_respects_row_and_size_limits(spark):
    documents = make_documents_df(
        spark,
        [*((seed, "x" * 100) for seed in range(50)), (50, "x" * 9999), (None, "x")],
    )
    label_rows = [
        *((seed, seed % 2) for seed in range(51)),
        (0, 1),
        (1, None),
        (None, 1),
    ]
    labels = create_small_df(spark, label_rows, "doc_id bigint, label int")
    assert sample_labelled_documents(documents, labels, 10, 5000).count() == 10
    assert (
        sample_labelled_documents(documents.union(documents), labels, 99, 2050).count()
        == 20
    )
    assert (
        sample_labelled_documents(documents, labels, 99, 5000)
        .where("label = 1")
        .count()
        == 26
    )


def test_class_model_probabilities_sum_to_one():
    prev_words, next_words, _ = extract_bigrams(
        pa.array([generate_prose(1, 3000) + " ba zorgle" * 9])
    )
    bigrams, counts = np.unique(
        np.column_stack([prev_words, next_words]), axis=0, return_counts=True
    )
    models = ClassModels.fit(
        *bigrams.T, counts, counts, np.random.default_rng(0).binomial(counts, 0.2)
    )
    assert models.continuation.sum(axis=0) == pytest.approx([1, 1])
    for index, word in enumerate(models.words[:50]):
        observed_mass = models.discounted[:-1][bigrams[:, 0] == word].sum(axis=0)
        assert observed_mass + models.backoff_weight[index] == pytest.approx(
            [1, 1], rel=1e-5
        )


def test_detects_toxicity_in_held_out_texts_of_varying_length(large):
    def generate_text(seed):
        rng = random.Random(seed)
        words = generate_prose(seed, rng.choice([20, 100, 600])).split()
        for _ in range(0 if seed % 6 else 1 + len(words) // 100):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS).title() + "!")
        return " ".join(words)

    documents = make_documents_df(
        large,
        [(seed, generate_text(seed)) for seed in range(900)] + make_edge_case_rows(),
    )
    label_rows = [
        *((seed, int(seed % 6 == 0)) for seed in range(600)),
        (None, 1),
        (1000, None),
        (1001, 0),
    ]
    model = train_toxicity_model(
        documents, create_small_df(large, label_rows, "doc_id bigint, toxic int")
    )
    scores = score_toxicity(documents, model).collect()
    assert len(scores) == 900 + len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    held_out_correct = [
        (row.score >= 0.5) == (row.doc_id % 6 == 0)
        for row in scores
        if row.doc_id in range(600, 900)
    ]
    assert np.mean(held_out_correct) >= 0.98
    assert {row.score for row in scores if row.doc_id in (1000, 1001, 1002)} == {0}


@pytest.mark.parametrize("labelled", [0, 30])
def test_predicts_non_toxic_without_toxic_training_examples(spark, labelled):
    documents = make_documents_df(
        spark,
        [(seed, generate_prose(seed, 10 + seed)) for seed in range(40)]
        + make_edge_case_rows(),
    )
    labels = create_small_df(
        spark, [(seed, 0) for seed in range(labelled)], "doc_id bigint, toxic int"
    )
    assert (
        score_toxicity(documents, train_toxicity_model(documents, labels))
        .where("NOT score < 0.5")
        .isEmpty()
    )
