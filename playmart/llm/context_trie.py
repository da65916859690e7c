"""Byte-context trie for prediction by partial matching (PPM) with escape method C (Moffat, 1990).

An n-gram is packed into an integer: the context bytes, with the most recent as the most significant, then the
predicted byte. Dropping a context's oldest byte gives its parent in the trie. Each level is stored as sorted arrays.
"""

import numpy as np

from playmart.llm.arrays import find_key_indices, find_runs


def shorten_contexts(grams: np.ndarray) -> np.ndarray:
    """Drop the oldest context byte from each n-gram, keeping the predicted byte."""
    return grams >> 16 << 8 | grams & 0xFF


class _TrieLevel:
    """All contexts of one length. Count arrays end with a zero sentinel, so a lookup miss (index -1) reads zero."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.grams, inverse_indices = np.unique(grams, return_inverse=True)
        self.counts = np.bincount(inverse_indices, counts, len(self.grams) + 1)
        self._starts, run_lengths = find_runs(self.grams >> 8)
        self.contexts = self.grams[self._starts] >> 8
        self.symbols = np.append(run_lengths, 0)
        self.totals = self.per_context(self.counts[:-1])

    def per_context(self, values: np.ndarray) -> np.ndarray:
        return np.append(np.add.reduceat(values, self._starts), 0)

    def count(self, grams: np.ndarray) -> np.ndarray:
        return self.counts[find_key_indices(self.grams, grams)]


def build_trie_levels(
    grams: np.ndarray, counts: np.ndarray, depth: int
) -> list[_TrieLevel]:
    """Build `depth` trie levels, starting from `grams` and shortening the context by one byte per level."""
    levels = [_TrieLevel(grams, counts)]
    while len(levels) < depth:
        levels.append(
            _TrieLevel(shorten_contexts(levels[-1].grams), levels[-1].counts[:-1])
        )
    return levels


def log10_probabilities(levels: list[_TrieLevel], grams: np.ndarray) -> np.ndarray:
    """Return the log10 probability of each n-gram's last byte given its context.

    `levels` are ordered from the longest context to the empty one. A context that has not seen the byte escapes to
    its parent, with an escape count equal to its number of distinct, non-excluded symbols. Its symbols are then
    excluded from the parent's distribution. The final escape probability is split uniformly among unseen bytes.
    """
    log_probs = np.zeros(len(grams))
    pending = np.arange(len(grams))
    excluded_symbols = np.zeros(len(grams))
    excluded_count = np.zeros(len(grams))
    for level, parent in zip(levels, [*levels[1:], None]):
        context_indices = find_key_indices(level.contexts, grams >> 8)
        counts = level.count(grams)
        escape_count = level.symbols[context_indices] - excluded_symbols
        total = level.totals[context_indices] - excluded_count + escape_count
        numerator = np.where(counts > 0, counts, escape_count)
        log_probs[pending] += np.log10(
            np.divide(numerator, total, out=np.ones(len(grams)), where=escape_count > 0)
        )

        is_escape = counts == 0
        pending = pending[is_escape]
        grams = shorten_contexts(grams[is_escape])
        context_indices = context_indices[is_escape]
        excluded_symbols = level.symbols[context_indices]
        if parent:
            excluded_count = level.per_context(
                parent.count(shorten_contexts(level.grams))
            )[context_indices]
    log_probs[pending] -= np.log10(256 - excluded_symbols)
    return log_probs
