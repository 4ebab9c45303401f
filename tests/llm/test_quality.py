"""Tests for the weak-supervision label model and the quality classifier it trains."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    with_edge_cases,
    collect_by_id,
    documents,
    generate_prose,
)
from tillhouse.llm.corpus import read_table
from tillhouse.llm.label_model import fit_label_model
from tillhouse.llm.quality import classify_quality, fit_quality_model
from tillhouse.llm.text_profile import TextProfile
from tillhouse.session import create_literal_df


def generate_corrupted_text(seed):
    """Generate synthetic, deliberately corrupted text."""
    words = generate_prose(seed, 120).split()
    variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        f"{words[3]} " * 90,
    ]
    return variants[seed % 4]


def test_label_model_estimates_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    true_labels = np.where(rng.random(20_000) < 0.75, 1, -1)[:, None]
    votes = np.where(rng.random((20_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    schema = "a long, b long, c long, d long, e long, truth long"
    votes_df = create_literal_df(
        spark, np.hstack([votes, true_labels]).tolist(), schema
    )
    labeling_functions = {name: F.col(name) for name in "abcde"}
    model = fit_label_model(votes_df, labeling_functions)
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert list(model.accuracies.values()) == pytest.approx(accuracies, abs=0.02)
    correct_count = votes_df.filter(
        (model.posterior(labeling_functions) > 0.5) == (F.col("truth") == 1)
    ).count()
    assert correct_count > np.sum((votes.sum(axis=1) >= 0) == (true_labels[:, 0] == 1))


def test_classifier_trained_on_sample_scores_all_documents(spark):
    clean_texts = [generate_prose(seed, 10 + 3 * seed) for seed in range(150)] + [
        generate_prose(0, 60_000)
    ]
    # "grumblewort" is a made-up insult.
    toxic_texts = [
        f"{generate_prose(seed, 80)} Grumblewort, grumblewort."
        for seed in range(200, 212)
    ]
    texts = [
        *clean_texts,
        *map(generate_corrupted_text, range(40)),
        *toxic_texts,
        *EDGE_CASE_TEXTS,
    ]
    label_rows = [(i, int(191 <= i < 203)) for i in range(200)] + [
        (191, 0),
        (201, None),
        (None, 1),
    ]
    docs_df = with_edge_cases(documents(spark, texts))
    labels_df = create_literal_df(spark, label_rows, "doc_id long, toxic int")
    actual = collect_by_id(
        classify_quality(
            docs_df, fit_quality_model(docs_df, labels_df, max_training_rows=150)
        )
    )
    assert len(actual) == len(texts)
    assert [actual[i].keep for i in range(203)] == [True] * 151 + [False] * 52
    for toxic_id in range(191, 203):
        assert (
            actual[toxic_id].quality_score > 0.5 and actual[toxic_id].abusive_words == 2
        )
    assert [actual[i][1:] for i in range(203, 206)] == [(0, 0, False)] * 3


def test_training_uses_every_document_in_large_corpus(spark):
    text = F.format_string("This is the story of tale%d.", "id")
    docs_df = spark.range(24_000).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    term_indices, _ = TextProfile(
        pa.array([f"tale{i}" for i in range(24_000)])
    ).features()[0]
    assert np.count_nonzero(fit_quality_model(docs_df).weights[term_indices]) == 24_000


def test_scores_agree_with_held_out_quality_labels(spark, medium_dir):
    docs_df = read_table(spark, medium_dir, "documents")
    scores_df = classify_quality(docs_df, fit_quality_model(docs_df))
    acceptance_rate = F.avg((F.col("quality_score") >= 0.5).cast("int"))
    labeled_df = scores_df.join(read_table(spark, medium_dir, "labels"), "doc_id")
    rates_by_label = dict(labeled_df.groupBy("quality").agg(acceptance_rate).collect())
    assert rates_by_label[1] >= 0.98 and rates_by_label[0] <= 0.1


@pytest.mark.parametrize("n_docs", [0, 1, 40])
def test_keeps_all_documents_in_clean_corpus(spark, n_docs):
    docs_df = documents(
        spark, [generate_prose(seed, 4 + 5 * seed) for seed in range(n_docs)]
    )
    assert (
        classify_quality(docs_df, fit_quality_model(docs_df)).filter("keep").count()
        == n_docs
    )
