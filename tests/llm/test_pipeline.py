"""End-to-end pipeline tests and per-stage edge-case tests."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    with_edge_cases,
    collect_by_id,
    documents,
    generate_prose,
    tokenize,
)
from tillhouse.llm import decontamination
from tillhouse.llm.corpus import read_table
from tillhouse.session import create_literal_df
from tillhouse.sources.filesystem import Location
from tillhouse.workspace import Workspace, shared_folder

FOOTER = generate_prose(100, 14)
ITEM = generate_prose(101, 30)
TEXTS = {
    **{doc_id: f"{generate_prose(doc_id, 150)}\n{FOOTER}" for doc_id in range(20)},
    # Deliberately corrupted synthetic text.
    **{
        doc_id: "### ".join(generate_prose(doc_id, 90).upper().split())
        for doc_id in range(20, 25)
    },
    30: generate_prose(30, 20_000),
    31: generate_prose(30, 19_999),
    32: f"{generate_prose(32, 80)} {ITEM}",
    **dict(enumerate(EDGE_CASE_TEXTS[:3], 40)),
}
EXPECTED_DROPPED_IDS = {
    "quality_classifier": {20, 21, 22, 23, 24, 40, 41, 42},
    "line_dedup": set(),
    "simhash_near_dedup": {31, 41, 42},
    "benchmark_decontamination": {32},
    "source_mixing": {40, 41, 42},
}


@pytest.fixture(scope="module")
def corpus_dir(spark):
    workspace = Workspace(spark, "corpus")
    columns = {
        "source": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    tables = {
        "documents": documents(spark, TEXTS).withColumns(columns),
        "benchmark": create_literal_df(spark, [(1, ITEM)], "item_id long, text string"),
        "labels": create_literal_df(spark, [], "doc_id long, quality int, toxic int"),
    }
    for name, df in tables.items():
        df.write.parquet(workspace.path(f"{name}.parquet"))
    return workspace.root


def test_pipeline_applies_all_stages_and_retains_only_stage_outputs(spark, corpus_dir):
    shared_dir = Location(spark, shared_folder(spark))
    n_dirs_before = len(shared_dir.visible_names())
    mix = collect_by_id(corpus_pipeline.run(spark, corpus_dir))
    assert mix.keys() == {*range(20), 30}
    assert [doc_id for doc_id, row in mix.items() if FOOTER in row.text] == [19]
    assert all(row.n_chars == len(row.text) and row.epoch == 0 for row in mix.values())
    assert len(shared_dir.visible_names()) == n_dirs_before + len(
        corpus_pipeline.STAGES
    )


def test_toxicity_filter_is_fitted_on_all_labels_of_large_corpus(spark, workspace):
    # Each synthetic insult appears in six toxic documents, the minimum needed to flag it.
    labels = spark.range(24_000).select(
        F.col("id").alias("doc_id"), F.expr("id < 3000 AS toxic")
    )
    word = F.expr("if(toxic, 'grumble' || doc_id div 6, 'neighbour')")
    text = F.format_string("You are a %s, and a %s you will remain.", word, word)
    labels.write.parquet(workspace.path("labels.parquet"))
    docs = labels.select("doc_id", text.alias("text"))
    result = corpus_pipeline.filter_low_quality(spark, docs, workspace.root)
    assert tuple(result.agg(F.count("*"), F.min("doc_id")).first()) == (21_000, 3000)


def test_decontamination_is_fitted_on_all_input_documents(spark, corpus_dir):
    docs = documents(
        spark, [ITEM, *(generate_prose(seed, 20) for seed in range(200, 500))]
    )
    build_index_spy = mock.Mock(wraps=decontamination.build_index)
    with mock.patch.object(decontamination, "build_index", build_index_spy):
        result = corpus_pipeline.drop_contaminated_documents(spark, docs, corpus_dir)
    assert collect_by_id(build_index_spy.call_args.args[1]).keys() == set(range(301))
    assert collect_by_id(result).keys() == set(range(1, 301))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_preserves_schema(spark, corpus_dir, name, stage):
    docs = with_edge_cases(
        read_table(spark, corpus_dir, "documents").select("source", "doc_id", "text")
    )
    result = stage(spark, docs, corpus_dir)
    assert collect_by_id(result).keys() == TEXTS.keys() - EXPECTED_DROPPED_IDS[name]
    assert result.drop("epoch").dtypes == docs.drop("epoch").dtypes


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, corpus_dir, name, stage):
    assert stage(
        spark, read_table(spark, corpus_dir, "documents").limit(0), corpus_dir
    ).isEmpty()


def test_mix_repeats_and_truncates_texts_to_fit_budgets(spark, corpus_dir):
    rows = [(1, generate_prose(1, 20), "a"), (2, generate_prose(2, 50), "b")]
    docs = create_literal_df(spark, rows, "doc_id long, text string, source string")
    mix = corpus_pipeline.mix_sources(spark, docs, corpus_dir).collect()
    actual = sorted((row.doc_id, row.epoch, len(tokenize(row.text))) for row in mix)
    assert actual == [(1, 0, 20), (1, 1, 20), (1, 2, 10), (2, 0, 20)]
