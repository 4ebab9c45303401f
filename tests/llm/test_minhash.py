"""Tests for MinHash signatures and verified duplicate clusters against exact Jaccard similarity."""

import itertools

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    with_edge_cases,
    reference_components,
    documents,
    generate_prose,
    replace_random_words,
    tokenize,
)
from tillhouse.llm.minhash import MinHash, cluster_duplicates, estimate_jaccard
from tillhouse.session import create_literal_df


def shingle_set(text):
    words = tokenize(text)
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def jaccard(left, right):
    return len(left & right) / len(left | right)


def test_estimate_approximates_exact_jaccard_similarity(spark):
    base = generate_prose(1, 3000)
    pairs = [
        (base, replace_random_words(base, 0, n_changes))
        for n_changes in (0, 30, 100, 300, 900, 3000)
    ]
    pairs += [(None, " "), ("A  b", "a\nB"), ("a b", "b a"), ("", "x")]
    signatures = {"a": MinHash().signature("one"), "b": MinHash().signature("other")}
    signatures_df = create_literal_df(
        spark, pairs, "one string, other string"
    ).withColumns(signatures)
    estimates = signatures_df.select(
        "one", "other", estimate_jaccard(F.col("a"), F.col("b"))
    )
    for *texts, estimate in estimates.collect():
        exact = jaccard(*map(shingle_set, texts))
        assert estimate == pytest.approx(
            exact, abs=3.5 * (exact * (1 - exact) / 120) ** 0.5
        )


@pytest.mark.parametrize("tile_bytes", [15_000, 2 << 20])
def test_clusters_match_brute_force_regardless_of_tile_size(spark, tile_bytes):
    base = generate_prose(1, 150)
    chain = [generate_prose(2, 150)]
    for seed in range(15):
        chain.append(replace_random_words(chain[-1], seed, 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *chain[::2],
        *chain[1::2],
        *[generate_prose(3, 20_000)] * 2,
    ]
    texts += [replace_random_words(base, seed, 1 + seed % 5) for seed in range(90)]
    # Consecutive texts have Jaccard similarity 4/5 (at the threshold) and 3/4 (below it).
    texts += ["1 2 3 4 5 6 7 8 9", "1 2 3 4 5 6 7 8", "1 2 3 4 5 6 7"]
    shingle_sets = [shingle_set(text) for text in texts]
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    actual = cluster_duplicates(
        with_edge_cases(documents(spark, texts)), tile_bytes=tile_bytes
    ).collect()
    assert sorted(actual) == sorted(
        reference_components(range(len(texts)), edges).items()
    )


def test_empty_corpus_returns_no_clusters(spark):
    assert cluster_duplicates(documents(spark, [])).isEmpty()
