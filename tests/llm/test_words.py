"""Tests for the vectorized tokenization and hashing shared by the operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import tokenize
from tillhouse.llm.arrays import to_binary_array, flatten_binary, iter_slices
from tillhouse.llm.words import Terms, Words, hash_shingles

TEXTS = st.lists(
    st.none() | st.text("aAÉé\0 \n\t\x85", max_size=60), min_size=1, max_size=6
)


def decode_words(words: Words) -> list[str]:
    return [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]


@given(TEXTS)
@settings(deadline=None, derandomize=True)
def test_words_match_regex_tokenizer_and_hash_without_collisions(texts):
    words = Words(pa.array(["cut off", *texts], pa.string())[1:])
    assert decode_words(words) == [word for text in texts for word in tokenize(text)]
    assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(decode_words(words), hashes)))
        == len(set(hashes))
        == len(set(decode_words(words)))
    )


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["a" * position + "b" + "a" * (70 - position) for position in range(71)]
    assert len(set(Words(pa.array(variants)).hashes())) == 71


def test_terms_ignore_unicode_case_and_punctuation():
    terms = Terms(pa.array(["“ÉCOLE”—d'Été, ¿Qué? №1"]))
    assert decode_words(terms) == ["école", "d", "été", "qué", "№1"]


def test_shingles_do_not_cross_document_boundaries():
    words = Words(pa.array(["a b c d", "b c", "", "b c d"]))
    hashes, offsets = hash_shingles(words.hashes(), words.counts, 3)
    assert offsets.tolist() == [0, 2, 3, 4, 5]
    assert hashes[1] == hashes[4] and len(set(hashes)) == 4


def test_binary_arrays_round_trip_and_slices_cover_all_rows():
    values, offsets = flatten_binary(
        to_binary_array(np.arange(5), np.array([0, 2, 2, 5]))[1:], np.int64
    )
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4], [0, 0, 3])
    column = pa.array(["aaa", None, "b" * 20, "c"])
    assert list(iter_slices(column, 10)) == [slice(0, 3), slice(3, 4)]
    assert list(iter_slices(column[:0])) == []
