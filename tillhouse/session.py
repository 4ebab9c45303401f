"""SparkSession utilities. The library always uses the caller's session."""

import itertools
import logging
import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

_PAGE_ROWS = 1000
_TASK_ROWS = 500_000
_MAX_BROADCAST_ROWS = 100_000

_settings_lock = threading.RLock()


@contextmanager
def override_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override settings that can only be set on the session, restoring them on exit.

    A lock is held throughout, so one thread cannot restore a setting that another still depends on.
    """
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, assumed to be tuned to the data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count: the larger of default parallelism and shuffle partitions.

    With dynamic allocation, default parallelism may be low until more executors have started.
    """
    return max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))


def override_join_conf(
    rows: DataFrame, lookup: DataFrame
) -> AbstractContextManager[None]:
    """Return a context manager that bounds per-task memory when joining ``rows`` and ``lookup``.

    Spark sizes tasks and broadcasts by compressed bytes, which underestimates highly compressible
    data such as ids. This uses row counts instead, and is a no-op for small DataFrames. The join
    must be executed inside the ``with`` block.
    """
    spark = rows.sparkSession
    lookup_count = lookup.count()
    settings = {}
    if lookup_count > _MAX_BROADCAST_ROWS:
        settings["spark.sql.autoBroadcastJoinThreshold"] = "-1"
    num_tasks = -(-(rows.count() + lookup_count) // _TASK_ROWS)
    if num_tasks > min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    ):
        settings |= {
            "spark.sql.files.minPartitionNum": str(
                max(num_tasks, get_parallelism(spark))
            ),
            "spark.sql.shuffle.partitions": str(
                max(num_tasks, get_shuffle_partitions(spark))
            ),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    return override_session_conf(spark, settings) if settings else nullcontext()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from tuples as a local relation, which needs no Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def log_dataframe(title: str, df: DataFrame, preview_rows: int | None = None) -> None:
    """Log a DataFrame's rows in pages, limited to the first ``preview_rows`` if given.

    The DataFrame is not evaluated if INFO logging is disabled.
    """
    if not log.isEnabledFor(logging.INFO):
        return
    rows = (
        df.toLocalIterator()
        if preview_rows is None
        else iter(df.take(preview_rows + 1))
    )
    output_rows = itertools.chain(
        [[title], df.columns], itertools.islice(rows, preview_rows)
    )
    while page := list(itertools.islice(output_rows, _PAGE_ROWS)):
        log.info("%s", "\n".join(" | ".join(map(str, row)) for row in page))
    if next(rows, None) is not None:
        log.info("(only the first %d rows are shown)", preview_rows)
