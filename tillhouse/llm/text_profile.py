"""Extract quality classifier inputs: signals for labelling functions and features for scoring."""

import string

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import splitmix64, segment_sums
from tillhouse.llm.words import CASE_PRESERVING_TABLE, Terms, Words, hash_shingles

FEATURE_BITS = 18
SIGNALS = (
    "words",
    "word_length",
    "symbol_share",
    "capital_share",
    "letterless_share",
    "plain_share",
    "short_share",
    "stop_share",
    "top_term_share",
    "repeated_share",
)

_SYMBOL, _SMALL, _CAPITAL, _DIGIT, _STOP, _PAUSE, _BLANK = range(7)
_BYTE_CLASSES = np.full(256, _SYMBOL, np.uint8)
_BYTE_CLASSES[128:] = _BYTE_CLASSES[list(string.ascii_lowercase.encode())] = _SMALL
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = _CAPITAL
_BYTE_CLASSES[list(string.digits.encode())] = _DIGIT
(
    _BYTE_CLASSES[list(b".?")],
    _BYTE_CLASSES[list(b",;:'\"()-")],
    _BYTE_CLASSES[ord(" ")],
) = (_STOP, _PAUSE, _BLANK)


class TextProfile:
    """Language-agnostic statistics for a batch of texts. Assumes space-delimited words."""

    def __init__(self, texts: pa.Array):
        self.words = Words(texts, CASE_PRESERVING_TABLE)
        self.terms = Terms(texts)
        self.term_hashes = self.terms.hashes()
        self._kinds = np.frombuffer(
            self.words.data.tobytes().translate(_BYTE_CLASSES.tobytes()), np.uint8
        )
        starts, ends = self.words.starts, self.words.ends
        self._first, self._second, self._last = self._kinds[
            [starts, starts + 1, ends - 1]
        ]
        trigrams, self._trigram_bounds = hash_shingles(
            self.term_hashes, self.terms.counts, 3
        )
        self._trigram_times = _count_occurrences_per_text(
            trigrams, self._trigram_bounds
        )

    def signals(self) -> dict[str, np.ndarray]:
        """Compute the ``SIGNALS`` for each text. Ratios with a zero denominator are zero."""
        words, terms = self.words, self.terms
        byte_bounds = np.append(words.starts, len(words.data))[words.bounds]
        n_bytes = np.maximum(segment_sums(words.lengths, words.bounds), 1)
        is_letter = (self._kinds == _SMALL) | (self._kinds == _CAPITAL)
        has_letter = np.logical_or.reduceat(is_letter, words.starts)
        is_plain = has_letter & (self._second != _CAPITAL) & (self._last != _SYMBOL)
        top_term_counts = np.zeros(len(terms.counts), np.int64)
        np.maximum.at(
            top_term_counts,
            terms.owners(),
            _count_occurrences_per_text(self.term_hashes, terms.bounds),
        )
        return {
            "words": words.counts.astype(float),
            "word_length": _mean_per_text(words.lengths, words.bounds),
            "symbol_share": segment_sums(self._kinds == _SYMBOL, byte_bounds) / n_bytes,
            "capital_share": segment_sums(self._kinds == _CAPITAL, byte_bounds)
            / n_bytes,
            "letterless_share": _mean_per_text(~has_letter, words.bounds),
            "plain_share": _mean_per_text(is_plain, words.bounds),
            "short_share": _mean_per_text(
                is_plain & (words.lengths <= 4), words.bounds
            ),
            "stop_share": _mean_per_text(self._last == _STOP, words.bounds),
            "top_term_share": top_term_counts / np.maximum(terms.counts, 1),
            "repeated_share": _mean_per_text(
                self._trigram_times > 2, self._trigram_bounds
            ),
        }

    def features(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return hashed features and per-text bounds for terms, word shapes and trigram repetition.

        A feature's value is its relative frequency among the text's features of the same family.
        """
        length_bucket = np.frexp(self.words.lengths)[1]
        word_shape = (
            (length_bucket * 8 + self._first) * 8 + self._second
        ) * 8 + self._last
        repetition_bucket = self._trigram_times.clip(1, 4)
        families = [
            (self.term_hashes, self.terms.bounds),
            (splitmix64(2 * word_shape.astype(np.uint64)), self.words.bounds),
            (
                splitmix64(2 * repetition_bucket.astype(np.uint64) + 1),
                self._trigram_bounds,
            ),
        ]
        return [
            ((hashes >> 64 - FEATURE_BITS).astype(np.int64), bounds)
            for hashes, bounds in families
        ]

    def log_odds(self, weights: np.ndarray) -> np.ndarray:
        return sum(
            _mean_per_text(weights[features], bounds)
            for features, bounds in self.features()
        )


def _mean_per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return segment_sums(values, bounds) / np.maximum(np.diff(bounds), 1)


def _count_occurrences_per_text(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the number of times each hash occurs within its own text."""
    text_indices = np.repeat(
        np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds)
    )
    _, inverse, counts = np.unique(
        hashes + text_indices, return_inverse=True, return_counts=True
    )
    return counts[inverse]
