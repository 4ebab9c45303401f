"""Tests for mixing sources according to their word budgets."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows
from tests.llm.samples import with_edge_cases, collect_by_id
from tillhouse.llm.mixing import assign_cyclic_weights, plan_mix, texts_per_epoch
from tillhouse.session import create_literal_df

SCHEMA = "doc_id long, text string, source string"


def corpus(spark, sizes):
    rows = [(source, size) for source, doc_sizes in sizes.items() for size in doc_sizes]
    texts = [
        (i, "word\t" * size or None, source) for i, (source, size) in enumerate(rows)
    ]
    return create_literal_df(spark, texts, SCHEMA)


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs = corpus(spark, dict.fromkeys([None, "a", "é", "Z", "", "s10", "s2"], [1, 1]))
    expected = zip(
        ["", "Z", "a", "s10", "s2", "é", None], [5.0, 2.0, 1.0, 5.0, 2.0, 1.0, 5.0]
    )
    assert_rows(assign_cyclic_weights(docs, (5, 2, 1)), expected)


def test_redistributes_excess_and_truncates_each_source_to_budget(spark):
    sizes = {
        "a": [10] * 5,
        "b": [0, 300, 400],
        "c": [7] * 250 + [6000],
        "d": [0],
        None: [500] * 3,
    }
    weights = [
        ("a", 5.0),
        ("b", 2.0),
        ("c", 1.0),
        ("d", 5.0),
        (None, 0.25),
        ("gone", 9.0),
    ]
    weights = create_literal_df(spark, weights, "source string, weight double")
    plan = plan_mix(with_edge_cases(corpus(spark, sizes)), weights)
    # With a 10,000-word budget, d and a are exhausted first, then b; c and null split the other 7,750.
    targets = {"a": 150, "b": 2100, "c": 6200, "d": 0, None: 1550}
    rows_by_source = defaultdict(list)
    for row in plan.orderBy(F.xxhash64(F.lit(0), "doc_id")).collect():
        rows_by_source[row.source].append(row)
    for source, rows in rows_by_source.items():
        assert sorted(row["size"] for row in rows) == sizes[source]
        epochs, remaining = divmod(targets[source], sum(sizes[source]) or 1)
        for row in rows:
            assert row.source_size == sum(sizes[source])
            assert row.target == pytest.approx(targets[source])
            assert row.taken == epochs * row["size"] + min(row["size"], remaining)
            remaining = max(remaining - row["size"], 0)
    assert rows_by_source.keys() == sizes.keys()
    assert collect_by_id(
        plan_mix(corpus(spark, sizes).repartition(5), weights)
    ) == collect_by_id(plan)


def test_excludes_unweighted_source_even_when_others_are_exhausted(spark):
    weights = create_literal_df(spark, [("a", 1.0)], "source string, weight double")
    plan = plan_mix(corpus(spark, {"a": [2], "b": [50]}), weights)
    assert_rows(plan, [(0, 2, 2, 6.0, 6, "a"), (1, 50, 50, 0.0, 0, "b")])


def test_empty_corpus_returns_empty_plan(spark):
    docs = corpus(spark, {})
    assert plan_mix(docs, assign_cyclic_weights(docs, (1,))).isEmpty()


def test_truncates_last_epoch_at_word_boundary(spark):
    text = " one  two\nthree "
    epoch_texts = [
        texts_per_epoch(F.lit(text), F.lit(3), F.lit(n_words))
        for n_words in (0, 2, 3, 7)
    ]
    expected = ([], [" one  two"], [text], [text, text, " one"])
    assert spark.range(1).select(epoch_texts).first() == expected
