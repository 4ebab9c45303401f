"""Apply the operators' decisions to a table of documents, whatever other columns it has."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import deduplicate_by_id, hint_shuffle_hash
from tillhouse.llm.line_dedup import apply_keep_bitmap
from tillhouse.llm.mixing import texts_per_epoch


def exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate documents by ``doc_id`` and drop those whose ID is in ``excluded``."""
    docs = deduplicate_by_id(docs)
    excluded = hint_shuffle_hash(excluded.select("doc_id"))
    return docs.join(excluded, docs["doc_id"] == excluded["doc_id"], "left_anti")


def apply_line_dedup(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply the bitmaps from ``line_dedup.build_keep_bitmaps``.

    A text without a bitmap is left unchanged, even if null.
    """
    joined = _wrap_in_struct(docs).join(hint_shuffle_hash(bitmaps), "doc_id", "left")
    joined = joined.select(
        "row", apply_keep_bitmap(F.col("row.text"), F.col("bitmap")).alias("text")
    )
    return joined.select(*_columns_with_new_text(docs))


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a ``mixing.plan_mix`` plan, emitting one row per sampled copy with a zero-based ``epoch``.

    An existing ``epoch`` column is replaced. Documents with no words are never sampled.
    """
    sampled = _wrap_in_struct(docs).join(
        hint_shuffle_hash(plan.filter(F.col("taken") > 0)), "doc_id"
    )
    epoch_texts = texts_per_epoch(F.col("row.text"), F.col("size"), F.col("taken"))
    sampled = sampled.select(
        "row", F.posexplode_outer(epoch_texts).alias("epoch", "text")
    )
    return sampled.select(*_columns_with_new_text(docs.drop("epoch")), "epoch")


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id`` and nest all columns in a ``row`` struct to avoid name collisions."""
    return deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))


def _columns_with_new_text(docs: DataFrame) -> list[Column]:
    overrides = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return [
        overrides.get(name, F.col("row")[name]).alias(name) for name in docs.columns
    ]
