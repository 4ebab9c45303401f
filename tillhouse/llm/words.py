"""Vectorized tokenization that represents words as offsets and hashes instead of Python strings."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64,
    flatten_binary,
    ranges,
    splitmix64,
)
from tillhouse.llm.corpus import WHITESPACE

SPACE = ord(" ")
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Byte translation tables. Any byte mapped to a space acts as a word delimiter.
CASE_PRESERVING_TABLE = bytes.maketrans(WHITESPACE.encode(), b" " * len(WHITESPACE))
LOWERCASE_TABLE = CASE_PRESERVING_TABLE.lower()
_ALPHANUMERIC_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else SPACE for b in LOWERCASE_TABLE
)

_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class Words:
    """A batch of texts tokenized into words.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t+1]``.
    """

    def __init__(self, texts: pa.Array, translation: bytes = LOWERCASE_TABLE):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        raw, text_offsets = flatten_binary(terminated)
        self.data = self._translated(raw, translation)
        boundaries = np.flatnonzero(np.diff(self.data != SPACE, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.lengths = self.ends - self.starts
        self.bounds = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.bounds)

    def _translated(self, raw: np.ndarray, translation: bytes) -> np.ndarray:
        return np.frombuffer(bytearray(raw).translate(translation), np.uint8)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        windows = sliding_uint64(self.data)
        hashes = self.lengths.astype(np.uint64) * ODD_MULTIPLIER
        remaining = slice(None)
        for offset in range(0, _LONG_WORD_BYTES, 8):
            masks = _PREFIX_MASKS[np.minimum(self.lengths[remaining] - offset, 8)]
            chunks = windows[self.starts[remaining] + offset] & masks
            hashes[remaining] = splitmix64(hashes[remaining] + chunks)
            remaining = np.flatnonzero(self.lengths > offset + 8)
        for index in remaining:
            hashes[index] = xxhash.xxh64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes


class Terms(Words):
    """Words normalized by Unicode-aware lowercasing and punctuation removal."""

    def __init__(self, texts: pa.Array):
        super().__init__(pc.utf8_lower(texts), _ALPHANUMERIC_TABLE)

    def _translated(self, raw: np.ndarray, translation: bytes) -> np.ndarray:
        data = super()._translated(raw, translation)
        # In UTF-8, Latin-1 symbols start with C2, and typographic quotes and dashes with E2 80.
        c2_starts = np.flatnonzero(data == 0xC2)
        e2_starts = np.flatnonzero(data == 0xE2)
        data[c2_starts[:, None] + np.arange(2)] = SPACE
        data[e2_starts[data[e2_starts + 1] == 0x80, None] + np.arange(3)] = SPACE
        return data


def hash_shingles(
    hashes: np.ndarray, word_counts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``length``-word shingles and their per-text offsets.

    ``word_counts`` holds the number of words in each text. A text shorter than ``length`` words,
    including an empty one, yields a single shingle covering the whole text.
    """
    starts = lengths_to_offsets(word_counts + length)
    padded = np.zeros(starts[-1] + length, np.uint64)
    padded[ranges(starts[:-1], word_counts)] = hashes
    combined = padded[:-length]
    for offset in range(1, length):
        combined = combined * ODD_MULTIPLIER + padded[offset : offset - length]
    shingle_counts = np.maximum(word_counts - length + 1, 1)
    return splitmix64(
        combined[ranges(starts[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)
