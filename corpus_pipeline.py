"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All but the last preserve the schema of ``docs``, including
extra columns. See ``tillhouse.llm`` for how nulls, duplicate IDs and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import decontamination, line_dedup, mixing, quality, simhash, stages
from tillhouse.llm.corpus import deduplicate_by_id, read_table, materialize_result
from tillhouse.llm.queries import SOURCE_WEIGHTS


def filter_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier. Null and zero-word texts are dropped."""
    model = quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return deduplicate_by_id(docs).filter(model.verdict("text").keep)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each boilerplate line in only one document. Documents left empty are not dropped."""
    return stages.apply_line_dedup(docs, line_dedup.build_keep_bitmaps(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash cluster. Zero-word texts form a single cluster."""
    clusters = simhash.find_near_duplicates(docs, shingle_words=4, max_bits=4)
    return stages.exclude_ids(
        docs, clusters.filter(F.col("doc_id") != F.col("component_id"))
    )


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Zero-word texts never match."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return stages.exclude_ids(docs, leaks)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document and ``epoch``. Null is treated as a separate source."""
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return stages.apply_mix_plan(docs, mixing.plan_mix(docs, weights))


STAGES = [
    ("quality_classifier", filter_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(stage, spark, docs, sf_dir)
    return docs
