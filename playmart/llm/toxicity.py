"""Score toxicity from the per-token log-likelihood ratio between a toxic and a non-toxic language model."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.arrays import SMALL_CHUNK, hash_pairs, iter_text_chunks, text_slices
from playmart.llm.corpus import sample_labelled_documents, text_or_empty
from playmart.llm.kneser_ney import (
    STEM_MASK,
    ClassModels,
    LikelihoodScorer,
    extract_bigrams,
)
from playmart.storage.scratch import materialize

Values = TypeVar("Values", Column, np.ndarray)

_CALIBRATION_STRIDE = 4
# Weights are summed as integers so that the model does not depend on summation order.
_OCCURRENCE_WEIGHT = 1 << 16
_MAX_OCCURRENCES_PER_DOCUMENT = 8
# With few labels, the calibration stays near this prior intercept and slope: toxic text is rare and has high margins.
_PRIOR_WEIGHTS = np.array([-3.0, 8.0])
_PRIOR_PRECISION = np.diag([1 / 2**2, 1 / 3**2])
_MIN_SLOPE = 1.0
_CALIBRATION_STEPS = 500


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the linear calibration that maps `_standardise_margin` output to log odds."""

    classes: ClassModels
    baseline: float
    intercept: float
    slope: float


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 100_000,
    max_bytes: int = 16 << 20,
) -> ToxicityModel:
    """Fit a model on a sample from `sample_labelled_documents`. `labels` has the columns `(doc_id, toxic)`.

    `max_rows` and `max_bytes` limit the sample and therefore the model size. Scores are calibrated on every fourth
    document of each class, using models fitted without them. With no toxic examples, every score is below 0.5.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("label")
    )
    sample = materialize(
        sample_labelled_documents(documents, binary_labels, max_rows, max_bytes)
    )
    is_holdout = F.col("place") % _CALIBRATION_STRIDE == 0
    holdout = sample.where(is_holdout).toArrow()
    holdout_margins, _ = _compute_sample_margins(
        _fit_class_models(sample.where(~is_holdout)), holdout
    )
    class_models = _fit_class_models(sample)
    _, baseline = _compute_sample_margins(class_models, holdout)
    intercept, slope = _fit_logistic_weights(
        holdout_margins, holdout["label"].to_numpy()
    )
    # Clamp the slope so that a few noisy examples cannot invert the ranking.
    slope = 0.0 if sample.where("label = 1").isEmpty() else max(slope, _MIN_SLOPE)
    return ToxicityModel(class_models, baseline, intercept, slope)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1 and each model's per-token log-likelihood for every input row.

    The score depends only on the text, so duplicates score equally and the id may be null. Null texts and texts
    without words score 0. Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    margin = _standardise_margin(
        F.col("fit.tokens"), F.col("fit.toxic") - F.col("fit.ordinary"), model.baseline
    )
    log_odds = model.intercept + model.slope * margin
    return documents.select(
        "doc_id", _score_likelihoods(documents.sparkSession, model.classes).alias("fit")
    ).select(
        "doc_id",
        F.when(F.col("fit.tokens") > 1, 1 / (1 + F.exp(-log_odds)))
        .otherwise(0.0)
        .alias("score"),
        F.col("fit.toxic").alias("toxic_log_likelihood"),
        F.col("fit.ordinary").alias("ordinary_log_likelihood"),
    )


def _fit_class_models(examples: DataFrame) -> ClassModels:
    """Fit on continuation counts (one per distinct preceding word), so duplicated text does not inflate a bigram."""
    occurrences = examples.mapInArrow(
        _emit_bigram_occurrences,
        "lead int, before bigint, after bigint, label int, evidence int",
    )
    deduplicated = occurrences.groupBy("lead", "before", "after", "label").agg(
        F.max("evidence").alias("evidence")
    )
    bigram_counts = deduplicated.groupBy("before", "after").agg(
        F.count("*").cast("int"),
        *(
            (F.sum(weight) / _OCCURRENCE_WEIGHT).cast("float")
            for weight in ("evidence", F.col("evidence") * F.col("label"))
        ),
    )
    before, after, *counts = (
        column.to_numpy() for column in bigram_counts.toArrow().columns
    )
    return ClassModels.fit(before.view(np.uint64), after.view(np.uint64), *counts)


def _emit_bigram_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each bigram occurrence with its preceding word, label and evidence weight.

    A stem's total weight is capped per document, so a single long text cannot make its topic look toxic.
    """
    for chunk in iter_text_chunks(batches, SMALL_CHUNK):
        before, after, doc_indices = extract_bigrams(chunk["text"])
        doc_stems = np.unique_all(
            hash_pairs(after & STEM_MASK, doc_indices.view(np.uint64))
        )
        weights = np.minimum(
            _OCCURRENCE_WEIGHT,
            _OCCURRENCE_WEIGHT * _MAX_OCCURRENCES_PER_DOCUMENT // doc_stems.counts,
        )
        columns = {
            "lead": np.where(
                np.diff(doc_indices, prepend=-1) > 0, before, np.roll(before, 1)
            ).astype(np.int32),
            "before": before.view(np.int64),
            "after": after.view(np.int64),
            "label": chunk["label"].take(doc_indices),
            "evidence": weights[doc_stems.inverse_indices].astype(np.int32),
        }
        yield pa.record_batch(columns)


def _score_likelihoods(spark: SparkSession, class_models: ClassModels) -> Column:
    broadcast_models = spark.sparkContext.broadcast(tuple(class_models))

    @F.arrow_udf("struct<tokens: bigint, ordinary: double, toxic: double>")
    def compute_likelihoods(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = LikelihoodScorer(ClassModels(*broadcast_models.value))
        for texts in batches:
            columns = zip(
                *(
                    scorer.per_token(texts[row_slice])
                    for row_slice in text_slices(texts, SMALL_CHUNK)
                )
            )
            yield pa.StructArray.from_arrays(
                list(map(np.concatenate, columns)), ["tokens", "ordinary", "toxic"]
            )

    return compute_likelihoods(text_or_empty())


def _standardise_margin(token_count: Values, margin: Values, baseline: float) -> Values:
    """Centre the per-token margin on the non-toxic baseline and scale it by sqrt(n), as longer texts are less noisy."""
    return (margin - baseline) * token_count**0.5


def _compute_sample_margins(
    class_models: ClassModels, examples: pa.Table
) -> tuple[np.ndarray, float]:
    """Return the standardised margins and the baseline, which is the median margin of the non-toxic examples."""
    scorer = LikelihoodScorer(class_models)
    chunks = iter_text_chunks(examples.to_batches(), SMALL_CHUNK)
    token_counts, non_toxic, toxic = np.hstack(
        [np.empty((3, 0)), *(scorer.per_token(chunk["text"]) for chunk in chunks)]
    )
    non_toxic_margins = (toxic - non_toxic)[examples["label"].to_numpy() == 0]
    baseline = float(np.median(non_toxic_margins)) if len(non_toxic_margins) else 0.0
    return _standardise_margin(token_counts, toxic - non_toxic, baseline), baseline


def _fit_logistic_weights(margins: np.ndarray, labels: np.ndarray) -> list[float]:
    """Return the MAP intercept and slope. Each step minimises a quadratic bound on the loss, so it cannot overshoot."""
    features = np.column_stack([np.ones(len(margins)), margins])
    weights = _PRIOR_WEIGHTS
    rhs = features.T @ (labels - 0.5) + _PRIOR_PRECISION @ _PRIOR_WEIGHTS
    for _ in range(_CALIBRATION_STEPS):
        log_odds = np.abs(features @ weights) + 1e-9
        weights = np.linalg.solve(
            (features.T * np.tanh(log_odds / 2) / (2 * log_odds)) @ features
            + _PRIOR_PRECISION,
            rhs,
        )
    return weights.tolist()
