"""Create, register, save and drop tables.

Tables are Spark data source tables, which behave the same in a Hive metastore and in Spark's
built-in catalog. Names may be qualified; the session's current database is never changed.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from tillhouse.catalog.inspection import get_table_info
from tillhouse.catalog.partitions import PartitionedTable
from tillhouse.catalog.quoting import quote_literal, quote_identifier
from tillhouse.sources.filesystem import Location
from tillhouse.sources.folders import (
    check_partition_values,
    create_layout_writer,
    overwrite_folder,
)
from tillhouse.sources.layouts import Layout

log = logging.getLogger(__name__)

CREATED_BY = "tillhouse"

_SAMPLE_ROWS = 5


@dataclass(frozen=True)
class SavedTableSummary:
    """Row count, column types and sample rows of a newly saved table."""

    row_count: int
    columns: list[tuple[str, str]]
    sample: list[Row]


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create ``database`` if it does not exist."""
    location_clause = f" LOCATION {quote_literal(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}{location_clause}"
    )


def create_table(
    spark: SparkSession,
    table: str,
    layout: Layout,
    *,
    comment: str,
    location: str | None = None,
) -> None:
    """Create an empty ``table`` if it does not exist. It is external if ``location`` is given."""
    if location:
        Location(spark, location).make_folder()
    _declare(spark, table, layout.for_new_table(), comment, location)


def _declare(
    spark: SparkSession, table: str, layout: Layout, comment: str, location: str | None
) -> None:
    columns = (
        f"{quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in layout.schema
    )
    options = [
        f"{key} {quote_literal(value)}"
        for key, value in layout.file_format.options.items()
    ]
    clauses = [
        f"CREATE TABLE IF NOT EXISTS {quote_identifier(table)} ({', '.join(columns)})",
        f"USING {layout.file_format.source}",
        f"COMMENT {quote_literal(comment)}",
        f"TBLPROPERTIES (created_by = {quote_literal(CREATED_BY)})",
    ]
    if options:
        clauses.append(f"OPTIONS ({', '.join(options)})")
    if layout.partition_columns:
        clauses.append(
            f"PARTITIONED BY ({', '.join(map(quote_identifier, layout.partition_columns))})"
        )
    if location:
        clauses.append(f"LOCATION {quote_literal(Location(spark, location))}")
    spark.sql("\n".join(clauses))


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop ``table`` if it exists. An external table's files are not deleted."""
    spark.sql(f"DROP TABLE IF EXISTS {quote_identifier(table)}")


def register_external_table(
    spark: SparkSession,
    table: str,
    path: str,
    layout: Layout,
    *,
    comment: str,
    discover: bool = True,
) -> None:
    """Register existing files as an external table, replacing any previous definition.

    With ``discover``, partitions under ``path`` are added to the catalog. No files are modified.
    """
    table_dir = Location(spark, path)
    if not table_dir.exists():
        raise FileNotFoundError(f"Cannot register {table}: {path} does not exist")
    if spark.catalog.tableExists(quote_identifier(table)):
        existing_info = get_table_info(spark, table)
        if not existing_info.is_external and table_dir.is_within(
            Location(spark, existing_info.location)
        ):
            raise ValueError(f"Replacing the managed table {table} would delete {path}")
        drop_table(spark, table)
    _declare(spark, table, layout, comment, path)
    if layout.partition_columns and discover:
        PartitionedTable(spark, table).sync_with_folder()


def replace_registered_folder(df: DataFrame, table: str) -> None:
    """Overwrite a registered table's directory with ``df`` and sync the catalog.

    Partitions with no rows in ``df`` are removed from both storage and the catalog.
    """
    info = get_table_info(df.sparkSession, table)
    overwrite_folder(df, info.location, info.layout)
    if info.partition_columns:
        PartitionedTable(df.sparkSession, table).sync_with_folder()
    df.sparkSession.catalog.refreshTable(quote_identifier(table))


def save_partitioned_table(
    df: DataFrame,
    table: str,
    layout: Layout,
    *,
    comment: str,
    location: str | None = None,
) -> PartitionedTable:
    """Recreate ``table`` and write ``df`` to it. If given, ``location`` must contain no data files."""
    spark = df.sparkSession
    if location and Location(spark, location).visible_names():
        raise FileExistsError(
            f"The files in {location} would mix with the rows of {table}"
        )
    drop_table(spark, table)
    create_table(spark, table, layout, comment=comment, location=location)
    partitioned_table = PartitionedTable(spark, table)
    partitioned_table.append(df)
    return partitioned_table


def save_table(
    df: DataFrame, table: str, partition_columns: Sequence[str] = ()
) -> SavedTableSummary:
    """Save ``df`` as a managed JSON table, overwriting any existing one, and return a summary.

    ``df`` is also registered as the temporary view ``<table>_temp_view``.
    """
    check_partition_values(df, partition_columns)
    df.createOrReplaceTempView(
        quote_identifier(f"{table.rpartition('.')[2]}_temp_view")
    )
    layout = Layout(df.schema, tuple(partition_columns), "json")
    create_layout_writer(df, layout).saveAsTable(
        quote_identifier(table), mode="overwrite"
    )
    saved_df = df.sparkSession.table(quote_identifier(table))
    summary = SavedTableSummary(
        saved_df.count(), saved_df.dtypes, saved_df.take(_SAMPLE_ROWS)
    )
    log.info("Saved %s: %s", table, summary)
    return summary
