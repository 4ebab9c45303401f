"""Tests for latent retrieval of benchmark items and match verification. All items are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    with_edge_cases,
    collect_by_id,
    documents,
    generate_prose,
    replace_random_words,
)
from tillhouse.llm import latent, queries
from tillhouse.llm.corpus import read_table
from tillhouse.llm.decontamination import (
    SearchConfig,
    lcs_length,
    contamination_report,
    find_leaks,
)
from tillhouse.llm.latent import tfidf_norms, right_singular_vectors
from tillhouse.session import create_literal_df

WORDS = st.lists(st.integers(0, 4), max_size=25)


@given(WORDS, WORDS)
@settings(deadline=None, derandomize=True)
def test_lcs_length_matches_dynamic_programming_reference(passage, text):
    table = np.zeros((len(passage) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(passage), len(text)):
        diagonal = table[i, j] + (passage[i] == text[j])
        table[i + 1, j + 1] = max(diagonal, table[i, j + 1], table[i + 1, j])
    assert lcs_length(passage, text) == table[-1, -1]


def test_tfidf_norms_count_repeated_terms():
    assert tfidf_norms(
        np.array([[1, 0, 1, 2, 1]]), np.array([4.0, 1.0, 0.0])
    ) == pytest.approx([5])


def test_randomized_svd_finds_leading_singular_vectors(spark):
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(200, 4)) * [9, 6, 4, 2] @ rng.normal(size=(4, 1500))
    dense = (dense + rng.normal(size=dense.shape)).astype(np.float32)
    rows = [(np.arange(1500, dtype=np.int32).tobytes(), row.tobytes()) for row in dense]
    matrix = create_literal_df(spark, rows, "columns binary, values binary")
    actual = right_singular_vectors(matrix, 1500, rank=4)
    expected = np.linalg.svd(dense, full_matrices=False).Vh[:4]
    assert np.abs(expected @ actual) == pytest.approx(np.eye(4), abs=0.01)


def test_count_sketch_preserves_leading_singular_vectors_regardless_of_partitioning(
    spark,
):
    rng = np.random.default_rng(2)
    dense = (rng.normal(size=(5000, 30)) * [27, 9, 3, *[0.5] * 27]).astype(np.float32)
    hashes = rng.integers(1 << 64, size=len(dense), dtype=np.uint64)

    def get_matrix_rows(batch):
        ids = batch["doc_id"].to_numpy()
        return hashes[ids], np.tile(np.arange(30), (len(ids), 1)), dense[ids]

    expected = np.linalg.svd(dense, full_matrices=False).Vh[:3]
    for n_partitions in (1, 7):
        docs = documents(spark, [""] * len(dense)).repartition(n_partitions)
        actual = right_singular_vectors(
            latent.count_sketch(docs, get_matrix_rows, 512, 30), 30, rank=3
        )
        assert np.abs(expected @ actual).diagonal() == pytest.approx(1, abs=0.01)


def test_changing_one_document_affects_latent_space(spark):
    items = [generate_prose(seed, 32) for seed in range(6)]
    benchmark = create_literal_df(spark, enumerate(items), "item_id long, text string")
    texts = {
        i: f"{generate_prose(100 + i, 5)} {items[i % 6]} {items[(i + 1) % 6]}"
        for i in range(300)
    }

    def compute_cosines(texts):
        leaks = find_leaks(
            documents(spark, texts), benchmark, SearchConfig(rank=4, min_cosine=1)
        )
        return {row[:2]: row.cosine for row in leaks.collect()}

    before = compute_cosines(texts)
    shuffled_docs = documents(spark, texts).orderBy(F.xxhash64("doc_id")).collect()
    for doc in (shuffled_docs[0], shuffled_docs[-1]):
        # Sorting a text's words changes its windows without affecting document frequencies.
        after = compute_cosines(
            texts | {doc.doc_id: " ".join(sorted(doc.text.split()))}
        )
        other_leaks = [leak for leak in before if leak[0] != doc.doc_id]
        assert max(abs(after[leak] - before[leak]) for leak in other_leaks) > 1e-4


def test_detects_copies_paraphrases_and_answers_without_false_positives(spark):
    item = generate_prose(1, 40)
    question = generate_prose(2, 30)
    long_item = generate_prose(3, 300)
    items = [
        (1, item, None),
        (1, item, None),
        (2, question, "forty two"),
        (3, long_item, None),
    ]
    items += [
        (4, item, None),
        (5, "the", None),
        (6, None, None),
        (None, generate_prose(9, 50), None),
    ]
    paraphrase = replace_random_words(question, 0, 13)
    texts = {
        100: f"{generate_prose(10, 40_000)} {item}",
        101: item.upper().replace(" ", " —\n"),
        102: f"{generate_prose(11, 70)} {replace_random_words(item, 0, 9)} {generate_prose(12, 70)}",
        103: f"{generate_prose(13, 50)} {paraphrase} It is Forty-two.",
        104: f"{generate_prose(13, 50)} {paraphrase} Nobody knows.",
        105: " ".join(long_item.split()[110:190]),
        106: " ".join(sorted(item.split())),
        107: f"{generate_prose(14, 60)} {' '.join(question.split()[:17])} {generate_prose(15, 60)}",
        108: f"{generate_prose(14, 60)} {' '.join(question.split()[:12])} {generate_prose(15, 60)}",
        **dict(
            enumerate(
                [
                    *EDGE_CASE_TEXTS,
                    *(generate_prose(seed, 200) for seed in range(9, 40)),
                ]
            )
        ),
    }
    docs = with_edge_cases(documents(spark, texts))
    benchmark = create_literal_df(
        spark, items, "item_id long, text string, answer string"
    )
    leaks = find_leaks(docs, benchmark, SearchConfig(block_passages=5))
    expected = {(doc_id, item_id) for doc_id in (100, 101, 102) for item_id in (1, 4)}
    expected |= {(103, 2), (105, 3), (107, 2)}
    assert sorted(row[:2] for row in leaks.collect()) == sorted(expected)
    report = collect_by_id(contamination_report(docs, leaks))
    assert report.keys() == texts.keys()
    assert (report[100], report[0]) == (
        (100, True, 2, 1, 1.0),
        (0, False, 0, None, None),
    )


def test_recall_stays_high_with_four_times_more_items_than_dimensions(spark):
    items = [generate_prose(seed, 15 + seed % 45) for seed in range(500)]
    texts = [
        f"{generate_prose(1000 + i, i % 90)} {replace_random_words(item, i, i % 4)} {generate_prose(2000 + i, 40)}"
        for i, item in enumerate(items)
    ]
    benchmark = create_literal_df(spark, enumerate(items), "item_id long, text string")
    leaks = find_leaks(documents(spark, texts), benchmark).collect()
    assert all(row.doc_id == row.item_id for row in leaks)
    assert len(leaks) >= 0.98 * len(items)


def test_detects_short_excerpts_and_fuzzy_matches_regardless_of_cosine(spark):
    items, snippets = [generate_prose(seed, 60) for seed in range(40)], []
    for i, words in enumerate(map(str.split, items)):
        # Synthetic leaks that just meet each rule's threshold, plus an excerpt one word too short.
        snippets += [
            " ".join(words[i : i + 13]),
            replace_random_words(items[i], i, 18),
            " ".join([replace_random_words(" ".join(words[:-5]), i, 33), *words[-5:]]),
            " ".join(words[i : i + 12]),
        ]
    texts = [
        f"{generate_prose(1000 + i, 30 + i)} quote {snippet} unquote {generate_prose(2000 + i, 40)}"
        for i, snippet in enumerate(snippets)
    ]
    benchmark = create_literal_df(spark, enumerate(items), "item_id long, text string")
    leaks = find_leaks(documents(spark, texts), benchmark).collect()
    assert {row[:2] for row in leaks} == {
        (i, i // 4) for i in range(len(texts)) if i % 4 < 3
    }


def test_detects_quotes_at_any_offset_in_long_items(spark):
    # Synthetic items with unique words. Quotes start at every offset to cross each passage boundary.
    items = {
        size: [f"w{size}x{index}" for index in range(size)]
        for size in (64, 65, 128, 200)
    }
    quotes = [
        (size, words[start : start + length])
        for size, words in items.items()
        for length in (13, 24)
        for start in range(size - length + 1)
    ]
    texts = [
        f"{generate_prose(i, i % 40)} {' '.join(words)} end"
        for i, (_, words) in enumerate(quotes)
    ]
    rows = [(size, " ".join(words)) for size, words in items.items()]
    benchmark = create_literal_df(spark, rows, "item_id long, text string")
    leaks = find_leaks(documents(spark, texts), benchmark).collect()
    assert {row[:2] for row in leaks} == {
        (i, size) for i, (size, _) in enumerate(quotes)
    }


def test_query_flags_all_verbatim_matches_found_by_brute_force(spark, medium_dir):
    items = [row.text for row in read_table(spark, medium_dir, "benchmark").collect()]
    docs = read_table(spark, medium_dir, "documents").collect()
    verbatim_ids = {
        row.doc_id for row in docs if any(item in row.text for item in items)
    }
    report = collect_by_id(queries.benchmark_leaks(spark, medium_dir))
    flagged_ids = {doc_id for doc_id, row in report.items() if row.contaminated}
    assert len(report) == len(docs)
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(verbatim_ids)
    )


@pytest.mark.parametrize("n_docs, n_items", [(0, 1), (1, 0)])
def test_empty_table_returns_no_leaks(spark, n_docs, n_items):
    benchmark = create_literal_df(
        spark, [(1, generate_prose(1, 20))] * n_items, "item_id long, text string"
    )
    assert find_leaks(
        documents(spark, [generate_prose(1, 20)] * n_docs), benchmark
    ).isEmpty()
