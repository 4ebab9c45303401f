"""Repair and maintain partitioned tables. Only affected partitions are rewritten."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.catalog.inspection import list_partitions
from tillhouse.catalog.partitions import Partition, PartitionedTable
from tillhouse.catalog.quoting import quote_identifier
from tillhouse.functions.dates import parse_date_strict
from tillhouse.operators.joins import join_lookup, combine_counts
from tillhouse.plans.rewrites import (
    move_partitions,
    open_for_writing,
    rewrite_partitions,
)
from tillhouse.workspace import materialize

# Spark estimates that opening a file costs as much as reading this many bytes.
SMALL_FILE_BYTES = 4 * 1024 * 1024


def drop_copies(spark: SparkSession, table: str) -> DataFrame:
    """Deduplicate the table on all columns.

    Returns the deduplicated rows, with each row's original occurrence count in ``copies``.
    """
    target = open_for_writing(spark, table)
    columns = target.info.schema.names
    row_counts = target.read().groupBy(*columns).agg(F.count("*").alias("copies"))
    duplicates = materialize(row_counts.filter(F.col("copies") > 1))
    affected_partitions = target.rows_per_partition(duplicates)
    unique_rows = join_lookup(
        target.read(affected_partitions), duplicates, columns, "left_anti"
    )
    rewrite_partitions(
        target, affected_partitions, unique_rows.union(duplicates.drop("copies"))
    )
    return join_lookup(target.read(), duplicates, columns, "left").fillna(1, ["copies"])


def reassign_partitions_by_date(spark: SparkSession, table: str) -> DataFrame:
    """Move rows to the monthly partition matching their sale date, leaving undated rows in place.

    Returns ``rows_before``, ``moved_out``, ``moved_in`` and ``rows_after`` for each month that has
    rows before or after the repair.
    """
    target = open_for_writing(spark, table)
    sale_date = parse_date_strict(F.col("sale_date"))
    partition_exprs = {
        "year": F.coalesce(F.year(sale_date), "year"),
        "month": F.coalesce(F.month(sale_date), "month"),
    }
    transitions = (
        target.read().groupBy(*schemas.MONTH, *partition_exprs.values()).count()
    )
    move_counts = materialize(
        _count_row_moves(
            transitions.toDF(*schemas.MONTH, "to_year", "to_month", "rows")
        )
    )

    affected_partitions = target.rows_per_partition(
        move_counts.filter("moved_out + moved_in > 0")
    )
    rewrite_partitions(
        target,
        affected_partitions,
        target.read(affected_partitions).withColumns(partition_exprs),
    )

    counts_after = (
        target.read().groupBy(*schemas.MONTH).agg(F.count("*").alias("rows_after"))
    )
    return combine_counts([move_counts, counts_after], schemas.MONTH)


def compact_small_files(
    spark: SparkSession, table: str, small_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Compact partitions that have multiple files with an average size below ``small_bytes``.

    Every append adds files, which slows down scans. Returns each partition's file and row counts
    before and after compaction.
    """
    target = open_for_writing(spark, table)
    stats_before = materialize(_compute_storage_stats(target, "before"))
    file_count = F.col("files_before")
    needs_compaction = (file_count > 1) & (
        F.col("bytes_before") < file_count * small_bytes
    )
    affected_partitions = target.rows_per_partition(
        stats_before.filter(needs_compaction)
    )
    rewrite_partitions(target, affected_partitions, target.read(affected_partitions))
    comparison = combine_counts(
        [stats_before, _compute_storage_stats(target, "after")],
        target.partition_columns,
    )
    return comparison.drop("bytes_before", "bytes_after")


def archive_partitions_before(
    spark: SparkSession, live_table: str, archive_table: str, cutoff: Partition
) -> list[Partition]:
    """Move the partitions whose values sort before ``cutoff`` to the archive, and return them.

    The archive table is created from the live table's definition if missing, and its existing rows
    are preserved. Partitions are dropped from the live table only after they have been archived.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_identifier(archive_table)} LIKE {quote_identifier(live_table)}"
    )
    archive = open_for_writing(spark, archive_table)
    live = open_for_writing(spark, live_table)
    old_partitions = [
        values for values in live.partitions() if None not in values and values < cutoff
    ]
    move_partitions(live, archive, old_partitions)
    return old_partitions


def compute_partition_totals(
    spark: SparkSession, table: str, sum_column: str
) -> DataFrame:
    """Return ``row_count`` and ``total_<sum_column>`` for every partition in the catalog."""
    source = PartitionedTable(spark, table)
    totals = (
        source.read()
        .groupBy(*source.partition_columns)
        .agg(
            F.count("*").alias("row_count"),
            F.sum(sum_column).alias(f"total_{sum_column}"),
        )
    )
    partitions = list_partitions(spark, table).drop("partition_name")
    return join_lookup(partitions, totals, source.partition_columns, "left").fillna(
        0, ["row_count"]
    )


def _compute_storage_stats(table: PartitionedTable, suffix: str) -> DataFrame:
    """Return the file, byte and row counts per partition, ignoring files with no rows."""
    keys = table.partition_columns
    file_metadata = table.read().select(
        *keys, "_metadata.file_name", "_metadata.file_size"
    )
    return (
        file_metadata.groupBy(file_metadata.columns)
        .count()
        .groupBy(*keys)
        .agg(
            F.count("*").alias(f"files_{suffix}"),
            F.sum("file_size").alias(f"bytes_{suffix}"),
            F.sum("count").alias(f"rows_{suffix}"),
        )
    )


def _count_row_moves(transitions: DataFrame) -> DataFrame:
    """Return each month's current row count and the number of rows moving out and in."""
    changes_partition = F.struct(*schemas.MONTH) != F.struct("to_year", "to_month")
    moved_count = F.sum(F.when(changes_partition, F.col("rows")))
    outgoing = transitions.groupBy(*schemas.MONTH).agg(
        F.sum("rows").alias("rows_before"), moved_count.alias("moved_out")
    )
    incoming = (
        transitions.groupBy("to_year", "to_month")
        .agg(moved_count)
        .toDF(*schemas.MONTH, "moved_in")
    )
    return combine_counts([outgoing, incoming], schemas.MONTH)
