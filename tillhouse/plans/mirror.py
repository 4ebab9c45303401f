"""Maintain a mirror of a partitioned table, such as a Parquet copy of a slow JSON archive.

The tables are compared by row count and checksum per partition. Both are sums, so they are
independent of row and file order, and each task shuffles only one row per partition.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.catalog.partitions import PartitionedTable
from tillhouse.catalog.quoting import quote_identifier
from tillhouse.catalog.tables import create_table
from tillhouse.functions.hashing import row_checksum
from tillhouse.operators.joins import combine_counts
from tillhouse.plans.rewrites import open_for_writing
from tillhouse.sources.layouts import Layout
from tillhouse.workspace import materialize

log = logging.getLogger(__name__)


def mirror_table(
    spark: SparkSession,
    source_table: str,
    target_table: str,
    storage_format: str = "parquet",
) -> DataFrame:
    """Sync ``target_table`` with ``source_table``, writing only the partitions that differ.

    The target is created if missing, and written partitions are read back and verified. Rerun to
    complete an interrupted sync. Returns each partition's source ``row_count`` and the
    ``action`` taken: ``copied``, ``dropped`` or ``kept``.
    """
    source = open_for_writing(spark, source_table)
    if spark.catalog.tableExists(quote_identifier(target_table)):
        source.check_counterpart(PartitionedTable(spark, target_table))
    return mirror_view(
        spark, source.name, source.partition_columns, target_table, storage_format
    )


def mirror_view(
    spark: SparkSession,
    view: str,
    keys: Sequence[str],
    target_table: str,
    storage_format: str = "parquet",
) -> DataFrame:
    """Like ``mirror_table``, for any view or table whose last columns are the partition ``keys``."""
    source = spark.table(quote_identifier(view))
    layout = Layout(source.schema, tuple(keys), storage_format)
    create_table(spark, target_table, layout, comment=f"Mirror of {view}")
    target = open_for_writing(spark, target_table)

    source_checksums = materialize(_compute_checksums(source, keys))
    sync_plan = materialize(
        _compare_checksums(
            source_checksums, _compute_checksums(target.read(), keys), keys
        )
    )
    to_copy = target.rows_per_partition(sync_plan.filter(F.col("action") == "copied"))
    to_drop = target.rows_per_partition(sync_plan.filter(F.col("action") == "dropped"))
    if to_copy:
        target.overwrite_touched(source.filter(target.lies_in(to_copy)))
        written_checksums = _compute_checksums(target.read(to_copy), keys)
        comparison = _compare_checksums(
            source_checksums.filter(target.lies_in(to_copy)), written_checksums, keys
        )
        if mismatched := target.rows_per_partition(
            comparison.filter(F.col("action") != "kept")
        ):
            raise RuntimeError(
                f"{target.name} still differs from {view} in {list(mismatched)}"
            )
    target.drop(to_drop)
    log.info(
        "Copied %d partitions to %s, dropped %d",
        len(to_copy),
        target.name,
        len(to_drop),
    )
    return sync_plan


def _compute_checksums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    checksum = row_checksum(df.columns)
    return df.groupBy(*keys).agg(
        F.count("*").alias("row_count"), checksum.alias("checksum")
    )


def _compare_checksums(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str]
) -> DataFrame:
    combined = combine_counts(
        [expected, actual.toDF(*keys, "found_rows", "found_checksum")], keys
    )
    is_match = F.struct("row_count", "checksum") == F.struct(
        "found_rows", "found_checksum"
    )
    action = (
        F.when(is_match, "kept")
        .when(F.col("row_count") == 0, "dropped")
        .otherwise("copied")
    )
    return combined.select(*keys, "row_count", action.alias("action"))
