"""Helpers for reading, filtering and sampling a corpus, and materializing intermediate results."""

from collections.abc import Callable, Mapping
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import override_session_conf
from tillhouse.sources.datasets import dataset_path
from tillhouse.workspace import materialize, materialization_scope

WHITESPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"

_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# Maximum number of 64-bit words in the id bitmap, which bounds its broadcast size.
_ID_FILTER_WORDS = 1 << 19


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``conversations`` from ``data_dir``."""
    return spark.read.parquet(dataset_path(data_dir, name))


def stored(frame: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize ``frame`` in the shared directory and clean up its upstream shuffle files."""
    with override_session_conf(frame.sparkSession, _FREE_SHUFFLES):
        return materialize(frame, options)


def materialize_result(
    job: Callable[..., DataFrame], *args: object, **kwargs: object
) -> DataFrame:
    """Materialize the result of ``job`` and delete its intermediate materializations."""
    caller_context = copy_context()
    with materialization_scope():
        return caller_context.run(stored, job(*args, **kwargs))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one full row per non-null ``doc_id``, keeping the row with the greatest text.

    Checks the ids alone for duplicates first, because deduplicating has to shuffle the texts.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return docs
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct("text", F.col("row").cast("string")))
    return rows.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def texts(docs: DataFrame, *columns: str) -> DataFrame:
    """Return ``(doc_id, text, *columns)``, deduplicated by id and with null texts made empty."""
    return deduplicate_by_id(docs.select("doc_id", "text", *columns)).select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        *columns
    )


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join between the texts and a narrow table that grows with the corpus.

    Such tables compress so well that Spark would broadcast them by mistake, or else sort the texts.
    """
    return df.hint("shuffle_hash")


def prefilter_and_join(docs: DataFrame, subset: DataFrame) -> DataFrame:
    """Inner join on ``doc_id``, dropping most unmatched documents before the shuffle.

    The ids in ``subset`` are aggregated into a fixed-size bitmap that filters ``docs`` at scan time.
    """
    word_index = F.pmod(F.shiftright("doc_id", 6), _ID_FILTER_WORDS)
    bit_mask = F.expr("shiftleft(1L, int(doc_id & 63))")
    bitmap = subset.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return docs.join(F.broadcast(bitmap), is_set, "left_semi").join(subset, "doc_id")


def sample_by_id(rows: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows deterministically by ``doc_id`` hash, for a broadcast join."""
    return F.broadcast(rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
