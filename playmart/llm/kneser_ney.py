"""Two interpolated Kneser-Ney bigram models, for non-toxic and toxic text, fitted on shared counts.

Independently fitted models would differ by chance on every rare n-gram, and that noise would mask a few slurs in a
long text. Instead, each count is split between the classes, and the split is shrunk towards a backoff estimate
unless the data supports a difference. A bigram backs off to its last word, a word to all words with the same stem,
and a stem to the class prior.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from playmart.llm.arrays import find_tokens, hash_pairs, hash_spans

_DISCOUNT = 0.75
# Language and topic differences between the classes can shift the odds by up to this factor without implying toxicity.
_DRIFT = 2
_BOUNDARY_HASH = np.uint64(1)
# The high bits of a word hash encode its stem (its first bytes). Those bits alone represent unseen words with that stem.
_STEM_BYTES = 4
STEM_MASK = np.uint64(0xFFFFFF << 40)


def extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the previous token hash, token hash and text index for every word and end-of-text marker."""
    data, starts, ends, text_indices = find_tokens(texts, punctuation=False)
    stem_hashes, word_hashes = hash_spans(
        data, starts, np.stack([np.minimum(starts + _STEM_BYTES, ends), ends])
    )
    row_indices = np.arange(len(texts))
    text_ends = np.searchsorted(text_indices, row_indices, "right")
    words = np.insert(
        stem_hashes & STEM_MASK | word_hashes & ~STEM_MASK, text_ends, _BOUNDARY_HASH
    )
    return np.roll(words, 1), words, np.insert(text_indices, text_ends, row_indices)


def _estimate_toxic_share(
    toxic: np.ndarray, total: np.ndarray, backoff: np.ndarray | float
) -> np.ndarray:
    """Estimate the toxic share of each count, shrunk towards `backoff`.

    The observed share is weighted by the posterior probability that it differs from the backoff, based on its
    likelihood ratio against the best fit within the drift bounds. Prior odds of one to the number of counts correct
    for multiple comparisons, since some counts always look skewed by chance.
    """
    observed = (toxic + backoff) / (total + 1)
    lower_bound, upper_bound = (
        backoff / (backoff + (1 - backoff) * factor) for factor in (_DRIFT, 1 / _DRIFT)
    )
    clipped = np.clip(observed, lower_bound, upper_bound)
    log_likelihood_ratio = toxic * np.log(observed / clipped) + (
        total - toxic
    ) * np.log((1 - observed) / (1 - clipped))
    posterior = np.exp(
        -np.logaddexp(0, np.log1p(np.count_nonzero(total)) - log_likelihood_ratio)
    )
    return backoff + posterior * (observed - backoff)


class ClassModels(NamedTuple):
    """Parameters of both models. Probability arrays have one column per class and a final row for unseen entries."""

    words: np.ndarray
    continuation: np.ndarray
    backoff_weight: np.ndarray
    pairs: np.ndarray
    discounted: np.ndarray

    @classmethod
    def fit(
        cls,
        prev_words: np.ndarray,
        next_words: np.ndarray,
        counts: np.ndarray,
        evidence: np.ndarray,
        toxic_evidence: np.ndarray,
    ) -> "ClassModels":
        """Fit both models from distinct bigrams, given each one's count, total class evidence and toxic evidence."""
        seen_words = pd.unique(np.concatenate([prev_words, next_words]))
        vocab = pd.unique(np.concatenate([seen_words, seen_words & STEM_MASK]))
        prev_ids, next_ids, stem_ids = map(
            pd.Index(vocab).get_indexer, (prev_words, next_words, vocab & STEM_MASK)
        )
        stem_ids = np.append(stem_ids, len(vocab))
        vocab_size = len(vocab) + 1

        def sum_by_word(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [np.bincount(indices, column, vocab_size) for column in values.T]
            )

        toxic_prior = (toxic_evidence.sum(dtype=float) + 1) / (
            evidence.sum(dtype=float) + 2
        )
        word_evidence = sum_by_word(
            next_ids, np.column_stack([toxic_evidence, evidence])
        )
        stem_share = _estimate_toxic_share(
            *sum_by_word(stem_ids, word_evidence).T, toxic_prior
        )
        word_share = _estimate_toxic_share(*word_evidence.T, stem_share[stem_ids])
        continuations = np.bincount(next_ids, minlength=vocab_size)
        # Redistribute the discounted unigram mass uniformly over the vocabulary, including the unknown word.
        unigram_mass = (
            np.maximum(continuations - _DISCOUNT, 0)
            + _DISCOUNT * max(np.count_nonzero(continuations), 1) / vocab_size
        )
        unigram_mass = (
            np.column_stack([1 - word_share, word_share]) * unigram_mass[:, None]
        )

        bigram_share = _estimate_toxic_share(
            toxic_evidence, evidence, word_share[next_ids]
        )
        shares = np.column_stack([1 - bigram_share, bigram_share])
        totals = sum_by_word(prev_ids, shares * counts[:, None])
        backoff_weight = np.divide(
            _DISCOUNT * sum_by_word(prev_ids, shares),
            totals,
            out=np.ones((vocab_size, 2)),
            where=totals > 0,
        )
        discounted = np.vstack(
            [shares * (counts[:, None] - _DISCOUNT) / totals[prev_ids], [0, 0]]
        )
        return cls(
            vocab,
            unigram_mass / unigram_mass.sum(axis=0),
            backoff_weight,
            hash_pairs(prev_words, next_words),
            discounted.astype(np.float32),
        )


class LikelihoodScorer:
    """Wraps `ClassModels` with the hash indexes that a task needs to score texts."""

    def __init__(self, models: ClassModels):
        self._models = models
        self._words = pd.Index(models.words)
        self._pairs = pd.Index(models.pairs)

    def per_token(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's token count and mean per-token log-likelihood under the non-toxic and toxic models."""
        prev_words, next_words, text_indices = extract_bigrams(texts)
        word_ids = self._words.get_indexer(next_words)
        models = self._models
        backoff_probs = models.backoff_weight.take(
            np.roll(word_ids, 1), axis=0
        ) * models.continuation.take(word_ids, axis=0)
        log_probs = np.log(
            models.discounted.take(
                self._pairs.get_indexer(hash_pairs(prev_words, next_words)), axis=0
            )
            + backoff_probs
        )
        token_counts = np.bincount(text_indices)
        return token_counts, *(
            np.bincount(text_indices, column) / token_counts for column in log_probs.T
        )
