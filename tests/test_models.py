"""Tests for the models: holdout accuracy, data leakage, and degenerate training data."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from playmart.models.demand import price_demand_model
from playmart.models.forecast import forecast_daily_peaks
from playmart.models.naive_bayes import predict_labels
from playmart.models.predictions import (
    impute_critic_scores,
    predict_hits,
    suggest_missing_genres,
)
from playmart.models.segments import FEATURE_COLUMNS, segment_games
from playmart.storage.tables import create_small_df
from tests.comparison import assert_rows_equal, collect_rows, fetch_sql_rows
from tests.inputs import START, make_edge_case_tables, write_inputs


def fetch_values_by_game(data_dir, expression):
    return dict(
        fetch_sql_rows(
            data_dir, f"SELECT game_id, {expression} FROM {{games}}", games="games"
        )
    )


def test_hit_predictions_meet_holdout_auc_threshold(spark, sample_dir):
    peaks = fetch_values_by_game(sample_dir, "peak_ccu")
    rows = collect_rows(predict_hits(spark, sample_dir))
    holdout = [
        (prob, peaks[game_id] >= 10)
        for game_id, is_train, prob in rows
        if not is_train and peaks[game_id] is not None
    ]
    probs, is_hit = map(np.array, zip(*holdout))
    auc = (pd.Series(probs).rank()[is_hit].mean() - (is_hit.sum() + 1) / 2) / (
        ~is_hit
    ).sum()
    assert len(rows) == len(peaks) and auc >= 0.75


def test_imputed_critic_scores_beat_mean_baseline_on_holdout(spark, sample_dir):
    scores = impute_critic_scores(spark, sample_dir).toPandas().dropna()
    holdout = scores[~scores.in_training]
    mean = scores[scores.in_training].known_score.mean()
    assert (holdout.estimated_score - holdout.known_score).abs().mean() <= 0.85 * (
        mean - holdout.known_score
    ).abs().mean()


def test_suggested_genres_meet_holdout_accuracy_threshold(spark, sample_dir):
    genres = fetch_values_by_game(sample_dir, "genres")
    rows = collect_rows(suggest_missing_genres(spark, sample_dir))
    assert (
        np.mean(
            [
                genre in genres[game_id]
                for game_id, has_genre, is_train, genre in rows
                if has_genre and not is_train
            ]
        )
        >= 0.65
    )


def test_rare_word_determines_prediction_among_thousands_of_genres(large, tmp_path):
    train_rows = [(f"game topic{i}", [f"Genre {i}"], "2020-01-01") for i in range(3000)]
    test_rows = [
        ("a game on topic2718", [], "2024-01-01"),
        ("unheard of", [], "2024-01-01"),
    ]
    games = [
        {
            "game_id": i,
            "source_pos": i,
            "about_the_game": text,
            "genres": genres,
            "release_date": release_date,
        }
        for i, (text, genres, release_date) in enumerate(
            test_rows + train_rows + train_rows[5:6]
        )
    ]
    suggestions_df = suggest_missing_genres(
        large, write_inputs(tmp_path, raw_games=games)
    ).where("game_id < 2")
    assert_rows_equal(
        suggestions_df.select("game_id", "suggested_genre"),
        [(0, "Genre 2718"), (1, "Genre 5")],
    )


def make_labelled_texts(num_rows, num_labels):
    """Generate synthetic `(id, words, labels)` rows with a long-tailed word frequency distribution."""
    rng = random.Random(0)
    texts = [
        [f"w{int(1000 ** rng.random())}" for _ in range(rng.randint(1, 60))]
        for _ in range(num_rows)
    ]
    return [(i, words, [f"Genre {i % num_labels}"]) for i, words in enumerate(texts)]


def predict_text_labels(spark, rows):
    texts_df = create_small_df(
        spark, rows, "id bigint, words array<string>, labels array<string>"
    )
    return predict_labels(texts_df, texts_df, "id")


def get_shuffle_bytes(node):
    """Return the total uncompressed size of all shuffles in an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_bytes(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return get_shuffle_bytes(node.plan())
    node_bytes = (
        node.metrics().apply("dataSize").value() if node.nodeName() == "Exchange" else 0
    )
    return node_bytes + sum(
        get_shuffle_bytes(node.children().apply(i))
        for i in range(node.children().size())
    )


def test_scoring_shuffle_size_does_not_grow_with_genre_count(spark):
    shuffle_sizes = []
    for num_labels in (2, 50):
        predictions_df = predict_text_labels(
            spark, make_labelled_texts(1000, num_labels)
        )
        assert len(predictions_df.collect()) == 1000
        shuffle_sizes.append(
            get_shuffle_bytes(predictions_df._jdf.queryExecution().executedPlan())
        )
    assert 0 < shuffle_sizes[1] < 1.1 * shuffle_sizes[0]


@pytest.mark.parametrize("session", ["spark", "large"])
@pytest.mark.parametrize("room", [0, 20_000, 1 << 25])
def test_predicts_most_likely_label_regardless_of_broadcast_limit(
    request, monkeypatch, session, room
):
    monkeypatch.setattr("playmart.models.naive_bayes._BROADCAST_BYTES", room)
    rows = make_labelled_texts(300, 10)
    counts_by_label = defaultdict(Counter)
    for _, words, (label,) in rows:
        counts_by_label[label].update(words)
    corpus_counts = sum(counts_by_label.values(), Counter())
    prior = {
        word: 500 * count / corpus_counts.total()
        for word, count in corpus_counts.items()
    }

    def log_likelihood(words, counts):
        return sum(math.log(counts[word] + prior[word]) for word in words) - len(
            words
        ) * math.log(counts.total() + 500)

    def get_most_likely_label(words):
        candidates = [
            label for label in counts_by_label if counts_by_label[label].keys() & words
        ]
        return max(
            candidates, key=lambda label: log_likelihood(words, counts_by_label[label])
        )

    expected = [(text_id, get_most_likely_label(words)) for text_id, words, _ in rows]
    assert_rows_equal(
        predict_text_labels(request.getfixturevalue(session), rows), expected
    )


@pytest.mark.parametrize(
    ("job", "label", "has_label", "is_allowed"),
    [
        (
            predict_hits,
            {"peak_ccu": 77},
            "peak_ccu IS NOT NULL",
            lambda prob: 0 <= prob <= 1,
        ),
        (
            impute_critic_scores,
            {"metacritic_score": 3},
            "metacritic_score IS NOT NULL",
            lambda score: 1 <= score <= 100,
        ),
        (
            suggest_missing_genres,
            {"genres": ["Leak"]},
            "list_distinct(genres) <> ['Unknown']",
            lambda genre: genre != "Unknown",
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, odd_dir, tmp_path, job, label, has_label, is_allowed
):
    pre_cutoff = fetch_values_by_game(odd_dir, "year(release_date) < 2023")
    is_train = fetch_values_by_game(
        odd_dir, f"coalesce(year(release_date) < 2023 AND {has_label}, false)"
    )
    relabelled = [
        game if pre_cutoff[game["game_id"]] else game | label
        for game in make_edge_case_tables()["raw_games"]
    ]
    before, after = (
        collect_rows(job(spark, data_dir))
        for data_dir in (odd_dir, write_inputs(tmp_path, raw_games=relabelled))
    )
    assert all(
        row[-2] == is_train[row[0]] and row[-1] is not None and is_allowed(row[-1])
        for row in before
    )
    assert_rows_equal(
        [(row[0], row[-1]) for row in after], [(row[0], row[-1]) for row in before]
    )


def test_models_handle_single_row_and_empty_training_sets(spark, tmp_path, empty_dir):
    game = {
        "game_id": 1,
        "source_pos": 1,
        "about_the_game": "?!",
        "genres": ["RPG"],
        "metacritic_score": 70,
    }
    game |= dict.fromkeys(FEATURE_COLUMNS, 10)
    single_train_dir = write_inputs(
        tmp_path / "one", raw_games=[game | {"release_date": "2020-01-01"}]
    )
    no_train_dir = write_inputs(tmp_path / "none", raw_games=[game])
    expected = {
        predict_hits: (1.0, 0.0),
        impute_critic_scores: (70.0, None),
        suggest_missing_genres: ("RPG", None),
    }
    for job, values in expected.items():
        assert (
            job(spark, single_train_dir).first()[-1],
            job(spark, no_train_dir).first()[-1],
        ) == values
    assert collect_rows(segment_games(spark, single_train_dir)) == [(1, 1, 0.0)]
    assert all(
        job(spark, empty_dir).isEmpty()
        for job in (*expected, segment_games, forecast_daily_peaks, price_demand_model)
    )


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
def test_demand_model_matches_closed_form_ridge_solution(spark, request, data):
    query = """SELECT genre_name, list([1, ln(price), discount / 100, ln(1.0 + achievements), ln(1.0 + peak_ccu)])
               FROM {games} WHERE price > 0 AND peak_ccu >= 0 AND discount >= 0 AND achievements >= 0
               GROUP BY 1 HAVING count(*) >= 10"""
    data_dir = request.getfixturevalue(data)
    expected = []
    for genre, rows in fetch_sql_rows(data_dir, query, games="game_genres"):
        features = np.array(rows)[:, :-1]
        target = np.array(rows)[:, -1]
        weights = np.linalg.solve(
            features.T @ features + np.diag([0, 1, 1, 1]), features.T @ target
        )
        expected.append(
            (
                genre,
                len(rows),
                *weights,
                np.sqrt(np.mean((features @ weights - target) ** 2)),
            )
        )
    assert expected
    assert_rows_equal(price_demand_model(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("data", "spread_limit"), [("odd_dir", 4.0), ("sample_dir", 1.2)]
)
def test_segmentation_assigns_games_to_nearest_centroid(
    spark, request, data, spread_limit
):
    data_dir = request.getfixturevalue(data)
    predicate = " AND ".join(f"{column} >= 0" for column in FEATURE_COLUMNS)
    expected_ids, *features = zip(
        *fetch_sql_rows(
            data_dir,
            f"SELECT game_id, {', '.join(FEATURE_COLUMNS)} FROM raw_games WHERE {predicate} ORDER BY 1",
        )
    )
    points = np.log1p(np.array(features, dtype=float).T)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    game_ids, segments, distances = zip(
        *sorted(collect_rows(segment_games(spark, data_dir)))
    )
    labels = np.array(segments) - 1
    assert game_ids == expected_ids and set(labels) == set(range(8))
    centroid_dists = np.linalg.norm(
        points[:, None]
        - np.array([points[labels == k].mean(axis=0) for k in range(8)]),
        axis=2,
    )
    assert np.allclose(distances, centroid_dists[np.arange(len(labels)), labels])
    assert np.mean(centroid_dists.argmin(axis=1) == labels) >= 0.95
    assert np.mean(np.square(distances)) <= spread_limit


def test_forecast_beats_naive_last_value_baseline(spark, sample_dir):
    query = """SELECT game_id, arg_max(peak_players, stat_date) FROM {peaks}
               WHERE stat_date < (SELECT max(stat_date) - 6 FROM {peaks}) GROUP BY 1 HAVING count(*) >= 7"""
    last_peaks = dict(fetch_sql_rows(sample_dir, query, peaks="daily_peaks"))
    peaks = {
        row[:2]: row[2]
        for row in fetch_sql_rows(sample_dir, "FROM {peaks}", peaks="daily_peaks")
    }
    rows = collect_rows(forecast_daily_peaks(spark, sample_dir))
    assert len(rows) == 7 * len(last_peaks) and all(
        row[2] == peaks.get(row[:2]) for row in rows
    )
    actual, forecast, naive = np.log1p(
        [(row[2], row[3], last_peaks[row[0]]) for row in rows if row[2] is not None]
    ).T
    assert np.abs(forecast - actual).mean() <= 0.85 * np.abs(naive - actual).mean()


def test_holdout_week_does_not_leak_into_forecast(spark, odd_dir, tmp_path):
    week_start = START + timedelta(days=10)
    readings = [
        row | {"player_count": 5} if row["observed_at"] >= week_start else row
        for row in make_edge_case_tables()["player_counts"]
    ]
    before_df, after_df = (
        forecast_daily_peaks(spark, data_dir)
        for data_dir in (odd_dir, write_inputs(tmp_path, player_counts=readings))
    )
    assert min(row[1] for row in collect_rows(before_df)) == week_start.date()
    assert_rows_equal(after_df.drop("actual_peak"), before_df.drop("actual_peak"))
