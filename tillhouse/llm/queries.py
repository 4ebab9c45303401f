"""Predefined queries that run the operators on the full tables in a data directory.

Where a result can be expressed in plain SQL, a constant next to the query holds the equivalent
DuckDB SQL, and the tests compare the two.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    decontamination,
    language_model,
    licences,
    line_dedup,
    mixing,
    quality,
    simhash,
    suffix_dedup,
)
from tillhouse.llm.corpus import read_table

SOURCE_WEIGHTS = (5, 2, 1)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and keep decision from the weakly supervised classifier."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return quality.classify_quality(docs, model)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model, holding out one seventh from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_documents(
        read_table(spark, data_dir, "documents"), is_held_out
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document, with source weights cycling through 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest ID in its near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item and, if so, which."""
    docs = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return decontamination.contamination_report(docs, leaks)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals when each 50-byte substring is kept only in its first document."""
    return suffix_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line deduplication results per document.

    A long line that occurs in five or more documents is kept only in the last of them.
    """
    return line_dedup.drop_repeated_lines(
        read_table(spark, data_dir, "documents")
    ).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER same >= 5
              AND doc_id < max(doc_id) OVER same AS dropped
    FROM keyed WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect full licence texts and licence notices in each document."""
    return licences.scan_licences(read_table(spark, data_dir, "documents"))
