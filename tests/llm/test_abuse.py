"""Tests for fitting the abuse lexicon and counting abusive terms. All insults are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_prose
from tillhouse.llm.abuse import Lexicon, fit_lexicon
from tillhouse.llm.corpus import read_table
from tillhouse.llm.words import Terms
from tillhouse.session import create_literal_df


def hashes(text):
    return Terms(pa.array([text])).hashes().view("i8").tolist()


def counts(lexicon, texts):
    terms = Terms(pa.array(texts, pa.string()))
    return lexicon.abusive_words(terms.hashes(), terms.bounds)


def labels(spark, flags):
    return create_literal_df(spark, enumerate(flags), "doc_id long, toxic int")


def test_clean_document_frequency_separates_certain_and_ambiguous_terms(spark):
    toxic = [f"you grumblewort turnip once{i}" for i in range(10)]
    clean = ["you turnip"] * 4 + ["you there"] * 86
    lexicon = fit_lexicon(
        documents(spark, toxic + clean), labels(spark, [1] * 10 + [0] * 90)
    )
    assert lexicon == Lexicon(hashes("grumblewort"), hashes("turnip"))


def test_duplicate_toxic_texts_do_not_add_benign_words_to_lexicon(spark):
    texts = ["you grumblewort turnip"] * 10 + ["you turnip"] * 4 + ["you there"] * 86
    lexicon = fit_lexicon(documents(spark, texts), labels(spark, [1] * 10 + [0] * 90))
    assert lexicon == Lexicon(hashes("grumblewort"), [])


def test_frequent_term_is_classified_using_all_contexts(spark):
    toxic = [f"you turnip once{i}" for i in range(300)]
    clean = ["you turnip"] * 100 + ["you there"] * 2600
    lexicon = fit_lexicon(
        documents(spark, toxic + clean), labels(spark, [1] * 300 + [0] * 2700)
    )
    assert lexicon == Lexicon([], hashes("turnip"))


def test_term_typical_of_clean_documents_is_not_flagged_in_mostly_toxic_corpus(spark):
    texts = ["polite"] * 20 + ["other"] * 160 + ["polite other"] * 20
    lexicon = fit_lexicon(documents(spark, texts), labels(spark, [1] * 180 + [0] * 20))
    assert not lexicon.certain and not lexicon.ambiguous


def test_ambiguous_terms_count_only_at_high_flagged_term_density():
    lexicon = Lexicon(hashes("grumblewort"), hashes("turnip"))
    texts = [
        f"Turnip, TURNIP! {generate_prose(1, 198)}",
        f"Turnip, TURNIP! {generate_prose(1, 199)}",
        f"grumblewort turnip {generate_prose(1, 20)}",
        f"grumblewort turnip {generate_prose(1, 50_000)} grumblewort",
    ]
    assert counts(lexicon, texts).tolist() == [2, 0, 2, 2]
    assert not counts(lexicon, EDGE_CASE_TEXTS).any()
    assert not counts(Lexicon(), texts).any()


@pytest.mark.parametrize("flags", [[], [None, None], [0, 0], [1, 1]])
def test_lexicon_is_empty_without_both_classes(spark, flags):
    assert (
        fit_lexicon(documents(spark, ["a b", None]), labels(spark, flags)) == Lexicon()
    )


def test_detects_held_out_toxic_documents(spark, large_dir):
    docs, labels_df = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.pmod(F.xxhash64("doc_id"), 4) == 0
    lexicon = fit_lexicon(docs, labels_df.filter(~is_held_out))
    holdout = docs.join(labels_df.filter(is_held_out), "doc_id").toArrow()
    flagged = counts(lexicon, holdout["text"].to_pylist()) > 1
    toxic = holdout["toxic"].to_numpy() == 1
    assert flagged[toxic].mean() >= 0.88 and flagged[~toxic].mean() <= 0.005
