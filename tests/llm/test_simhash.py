"""Tests for SimHash fingerprints, BK-trees and clustering against brute-force references."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    with_edge_cases,
    collect_by_id,
    reference_components,
    documents,
    generate_prose,
    replace_random_words,
    tokenize,
)
from tillhouse.llm import queries
from tillhouse.llm.bk_trees import build_trees, search_trees
from tillhouse.llm.simhash import (
    field_masks,
    cluster_fingerprints,
    find_near_duplicates,
)
from tillhouse.session import create_literal_df


def reference_simhash(text):
    words = tokenize(text)
    starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_fingerprint_components(fingerprints):
    pairs = itertools.combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return reference_components(range(len(fingerprints)), edges)


def generate_nearby_fingerprints(count):
    """Generate dense clusters and chains by flipping up to six bits of earlier fingerprints."""
    rng = random.Random(3)
    fingerprints = [0, 2**64 - 1, 0xF0F0_1234_5678_9ABC]
    while len(fingerprints) < count:
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        fingerprints.append(rng.choice(fingerprints) ^ flipped_bits)
    return fingerprints


def test_simhash_groups_query_matches_brute_force(spark, workspace):
    base_text = generate_prose(1, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "A\tb  c\nD e",
        "one two three",
        generate_prose(2, 9000),
    ]
    texts += [replace_random_words(base_text, seed, seed % 9) for seed in range(40)]
    with_edge_cases(documents(spark, texts)).write.parquet(
        workspace.path("documents.parquet")
    )
    fingerprints = [reference_simhash(text) for text in texts]
    components = reference_fingerprint_components(fingerprints)
    expected = {
        i: (i, f"{fingerprints[i]:016x}", components[i]) for i in range(len(texts))
    }
    assert collect_by_id(queries.simhash_groups(spark, workspace.root)) == expected
    assert len(set(components.values())) < len(set(fingerprints))


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 30])
def test_sharding_dense_clusters_preserves_connected_components(spark, broadcast_bytes):
    fingerprints = generate_nearby_fingerprints(500)
    signed_rows = enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist())
    df = create_literal_df(spark, signed_rows, "doc_id long, fingerprint long")
    actual = collect_by_id(
        cluster_fingerprints(df, shard_nodes=16, broadcast_bytes=broadcast_bytes)
    )
    assert {
        i: row.component_id for i, row in actual.items()
    } == reference_fingerprint_components(fingerprints)


def test_bk_tree_search_returns_exact_neighbors_within_same_tree():
    fingerprints = np.array(generate_nearby_fingerprints(400), np.uint64)
    tree_ids = np.arange(400) // 150
    parents = build_trees(tree_ids, fingerprints)
    edges = [
        (p, np.bitwise_count(fingerprints[p] ^ child))
        for p, child in zip(parents, fingerprints)
        if p >= 0
    ]
    assert len(set(edges)) == len(edges) == 397
    batches = search_trees(tree_ids, fingerprints, parents, tree_ids, fingerprints, 5)
    is_neighbor = (np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 5) & (
        tree_ids[:, None] == tree_ids
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == list(
        zip(*is_neighbor.nonzero())
    )


@pytest.mark.parametrize("n_fingerprints, n_masks", [(0, 5), (10**7, 15), (10**11, 70)])
def test_at_least_one_mask_excludes_any_four_flipped_bits(n_fingerprints, n_masks):
    masks = field_masks(n_fingerprints, 4)
    rng = random.Random(0)
    assert len(masks) == n_masks
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_empty_corpus_has_no_clusters(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
