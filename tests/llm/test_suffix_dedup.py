"""Brute-force checks of suffix arrays, longest previous factors and substring deduplication."""

import itertools
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    with_edge_cases,
    collect_by_id,
    documents,
    generate_prose,
    replace_random_words,
)
from tillhouse.llm import blocks
from tillhouse.llm.corpus import read_table
from tillhouse.llm.suffix_arrays import longest_previous_factors, suffix_array
from tillhouse.llm.suffix_dedup import remove_duplicate_substrings


def assert_matches_brute_force(result_df, texts, width):
    actual = collect_by_id(result_df)
    seen_windows = set()
    assert actual.keys() == texts.keys()
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + width] for start in range(len(data) - width + 1)
        ]
        is_duplicate = np.zeros(len(data), bool)
        for start in itertools.compress(
            itertools.count(), map(seen_windows.__contains__, windows)
        ):
            is_duplicate[start : start + width] = True
        seen_windows.update(windows)
        boundaries = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        spans = list(zip(boundaries[::2], boundaries[1::2]))
        deduplicated = bytes(itertools.compress(data, ~is_duplicate))
        assert actual[doc_id] == (
            doc_id,
            len(data),
            is_duplicate.sum(),
            spans,
            deduplicated,
        )


@given(st.text("ab\0", min_size=20, max_size=70), st.integers(1, 20), st.integers(1, 9))
@settings(deadline=None, derandomize=True)
def test_longest_previous_factors_match_brute_force(text, depth, group_size):
    suffixes = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    starts = np.arange(len(suffixes))
    order, lcp = suffix_array(np.frombuffer(text.encode(), np.uint8), starts, depth)
    assert [suffixes[start] for start in order] == sorted(suffixes)
    expected = []
    for start in order:
        previous_suffixes = ["", *suffixes[: start - start % group_size]]
        expected.append(
            max(
                len(commonprefix([suffixes[start], other]))
                for other in previous_suffixes
            )
        )
    assert longest_previous_factors(order // group_size, lcp).tolist() == expected


@pytest.mark.parametrize(
    "width, options",
    [
        (50, {}),
        (50, {"shard_bytes": 3000, "hot_anchor": 4}),
        (9, {"shard_bytes": 9000}),
    ],
)
def test_deduplication_matches_brute_force_regardless_of_sharding(
    spark, monkeypatch, width, options
):
    monkeypatch.setattr(blocks, "_MAX_ASKERS", 3)
    passage = generate_prose(1, 60)
    text_50 = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_prose(seed, seed)} {passage} {generate_prose(-seed, 9)}"
            for seed in range(2, 22)
        ),
        *(replace_random_words(passage, seed, 3) for seed in range(6)),
        *[
            text_50,
            text_50[::-1],
            text_50[:49],
            text_50 + text_50[::-1],
            f"{text_50}-{text_50}",
            text_50,
        ],
        *[
            "?" + text_50[:25],
            text_50[25:] + "?",
            text_50.swapcase() * 3,
            text_50.swapcase(),
        ],
        *["é" + text_50[1:], "©" + text_50[1:], "ab " * 30_000, "b a" * 200, "y" * 50],
    ]
    texts = {3 * doc_id - 40: text for doc_id, text in enumerate(texts)}
    docs_df = with_edge_cases(documents(spark, texts))
    assert_matches_brute_force(
        remove_duplicate_substrings(docs_df, width, **options), texts, width
    )


def test_deduplication_of_documents_table_matches_brute_force(spark, small_dir):
    docs_df = read_table(spark, small_dir, "documents")
    assert_matches_brute_force(
        remove_duplicate_substrings(docs_df),
        dict(docs_df.select("doc_id", "text").collect()),
        50,
    )


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "short", 3: "short"}])
def test_removes_nothing_from_empty_or_short_input(spark, texts):
    assert_matches_brute_force(
        remove_duplicate_substrings(documents(spark, texts)), texts, 50
    )
