"""Tests for the deleted-interpolation language model against brute-force n-gram counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    with_edge_cases,
    collect_by_id,
    documents,
    generate_prose,
    tokenize,
)
from tillhouse.llm import blocks, language_model, queries
from tillhouse.llm.language_model import mixture_weights, score_documents
from tillhouse.session import create_literal_df

START, END = 0, 1


def ngrams(text, n):
    tokens = [START] * (n - 1) + tokenize(text) + [END]
    return list(zip(*(tokens[offset:] for offset in range(n))))


def test_scores_match_brute_force_across_blocks_relays_and_shards(spark, monkeypatch):
    texts = [
        *EDGE_CASE_TEXTS,
        "the " * 70_000,
        *(generate_prose(seed % 50, 60) for seed in range(70)),
    ]
    fitted_weights = []

    def capture_weights(*args):
        fitted_weights.extend(mixture_weights(*args))
        return fitted_weights

    monkeypatch.setattr(language_model, "mixture_weights", capture_weights)
    monkeypatch.setattr(language_model, "_BLOCK_BYTES", 2000)
    monkeypatch.setattr(language_model, "_BYTES_PER_SHARD", 40_000)
    monkeypatch.setattr(blocks, "_MAX_ASKERS", 8)
    actual = collect_by_id(
        score_documents(
            with_edge_cases(documents(spark, texts)), F.col("doc_id") % 7 == 2
        )
    )

    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 7 != 2]
    train_ngrams = [
        ngram for text in train_texts for n in (1, 2, 3) for ngram in ngrams(text, n)
    ]
    counts = Counter(train_ngrams)
    context_counts = Counter(ngram[:-1] for ngram in train_ngrams)
    n_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    def probability(ngram):
        if not ngram:
            return 1 / (vocab_size + 1)
        context_count = context_counts[ngram[:-1]]
        weight = fitted_weights[len(ngram) - 1][context_count.bit_length()]
        return weight * counts[ngram] / max(context_count, 1) + (
            1 - weight
        ) * probability(ngram[1:])

    assert actual.keys() == set(range(len(texts)))
    for doc_id, text in enumerate(texts):
        row, unigram_counts = actual[doc_id], [
            counts[ngram] for ngram in ngrams(text, 1)
        ]
        assert row[1:5] == (
            doc_id % 7 == 2,
            len(unigram_counts),
            np.count_nonzero(unigram_counts),
            n_tokens,
        )
        baseline = sum(
            math.log10((count + 1) / (n_tokens + vocab_size + 1))
            for count in unigram_counts
        )
        assert row.base_score == pytest.approx(baseline)
        assert row.score == pytest.approx(
            sum(math.log10(probability(g)) for g in ngrams(text, 3))
        )
    tokens = [ngram for ngram in counts if len(ngram) == 1] + [("unseen",)]
    for context in [
        (START, START),
        ("of", "the"),
        ("unseen", "the"),
        ("the", "unseen"),
    ]:
        assert sum(probability(context + token) for token in tokens) == pytest.approx(1)


def test_mixture_weights_maximize_likelihood_per_bucket(spark):
    # With a fraction p of hits at likelihood ratio r and the rest misses, the MLE is (p r - 1) / (r - 1).
    rows = [(1, 0.5)] * 3000 + [(1, 0.0)] * 7000 + [(3, 0.5)] * 9000 + [(3, 0.0)] * 1000
    events = create_literal_df(spark, rows, "bucket_1 byte, estimate_1 float")
    (weights,) = mixture_weights(events, order=1, uniform=1 / 16)
    assert weights[:5] == pytest.approx(
        [0, 1.4 / 7, 1.4 / 7, 6.2 / 7, 6.2 / 7], abs=1e-3
    )


def test_model_outperforms_add_one_unigram_baseline_on_held_out_documents(
    spark, medium_dir
):
    rows = queries.language_model_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    holdout = [row for row in rows if row.held_out]
    assert sum(row.score for row in holdout) > 0.97 * sum(
        row.base_score for row in holdout
    )


@pytest.mark.parametrize("texts", [[], ["only held out", None]])
def test_scores_are_zero_without_training_documents(spark, texts):
    rows = score_documents(documents(spark, texts), F.lit(True), order=2).collect()
    actual = [(row.train_tokens, row.base_score, row.score) for row in rows]
    assert actual == [(0, 0, 0)] * len(texts)
