"""Inspect catalog metadata for databases, tables, views and partitions."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.catalog.quoting import quote_identifier
from tillhouse.functions.partition_paths import with_partition_values
from tillhouse.session import create_literal_df
from tillhouse.sources.layouts import FORMATS, Layout

_FORMAT_OF_SOURCE = {file_format.source: name for name, file_format in FORMATS.items()}


@dataclass(frozen=True)
class TableInfo:
    """A table's definition. Partition columns come last in ``schema``."""

    database: str
    name: str
    schema: StructType
    partition_columns: tuple[str, ...]
    storage_format: str
    location: str
    is_external: bool
    comment: str | None
    properties: Mapping[str, str]
    format_options: Mapping[str, str]

    @property
    def layout(self) -> Layout:
        """The storage layout needed to read or write the table's files directly."""
        return Layout(
            self.schema,
            self.partition_columns,
            self.storage_format,
            self.format_options,
        )


def get_table_info(spark: SparkSession, table: str) -> TableInfo:
    details = _get_table_details(spark, table)
    source = details["provider"].lower()
    return TableInfo(
        database=details["schema_name"].lower(),
        name=details["table_name"].lower(),
        schema=spark.table(quote_identifier(table)).schema,
        partition_columns=tuple(details.get("partition_columns", ())),
        storage_format=_FORMAT_OF_SOURCE.get(source, source),
        location=details["location"],
        is_external=details["type"] == "EXTERNAL",
        comment=details.get("comment"),
        properties=details.get("table_properties", {}),
        format_options=details.get("storage_properties", {}),
    )


def list_databases(spark: SparkSession) -> list[str]:
    return sorted(
        row.namespace.strip("`") for row in spark.sql("SHOW DATABASES").collect()
    )


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Return the sorted table names in ``database``, excluding views."""
    tables = spark.sql(f"SHOW TABLES IN {quote_identifier(database)}").collect()
    views = spark.sql(f"SHOW VIEWS IN {quote_identifier(database)}").collect()
    return sorted(
        {table.tableName for table in tables if not table.isTemporary}
        - {view.viewName for view in views if not view.isTemporary}
    )


def get_view_definitions(spark: SparkSession, database: str) -> dict[str, str]:
    """Return the SQL text of each permanent view in ``database``, keyed by view name."""
    views = spark.sql(f"SHOW VIEWS IN {quote_identifier(database)}").collect()
    view_names = [view.viewName for view in views if not view.isTemporary]
    return {
        name: _get_table_details(spark, f"{database}.{name}")["view_text"]
        for name in view_names
    }


def list_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Return one row per registered partition, with its catalog name and typed values."""
    info = get_table_info(spark, table)
    partitions_df = spark.sql(f"SHOW PARTITIONS {quote_identifier(table)}").toDF(
        "partition_name"
    )
    return with_partition_values(
        partitions_df, F.col("partition_name"), info.partition_columns
    ).select(
        "partition_name",
        *(
            F.col(column).cast(info.schema[column].dataType)
            for column in info.partition_columns
        ),
    )


def count_column_values(spark: SparkSession, table: str) -> DataFrame:
    """Return one row per column, with the table's row count and the column's non-null count.

    JSON and text tables are read in FAILFAST mode, so malformed records raise an error.
    """
    df = spark.read.option("mode", "FAILFAST").table(quote_identifier(table))
    row_count, *non_null_counts = df.agg(
        F.count("*"), *map(F.count, df.columns)
    ).first()
    non_null_count = F.element_at(F.lit(non_null_counts), F.col("position"))
    return describe_tables(spark, [table]).withColumns(
        {
            "row_count": F.lit(row_count).cast("long"),
            "value_count": non_null_count.cast("long"),
        }
    )


def describe_tables(spark: SparkSession, tables: Iterable[str]) -> DataFrame:
    """Return one metadata row per column of each table, with 1-based column positions."""
    column_metadata = [
        (
            info.database,
            info.name,
            position,
            column.name,
            column.dataType.simpleString(),
            column.name in info.partition_columns,
            info.storage_format,
        )
        for info in (get_table_info(spark, table) for table in tables)
        for position, column in enumerate(info.schema, start=1)
    ]
    return create_literal_df(
        spark,
        column_metadata,
        "database_name string, table_name string, position int, column_name string, "
        "data_type string, is_partition boolean, storage_format string",
    )


def build_catalog_inventory(
    spark: SparkSession, include_tables: Iterable[str] | None = None
) -> DataFrame:
    """Return one row per table with its format, partitioning, size and properties.

    ``include_tables`` restricts the inventory to the given ``database.table`` names.
    """
    databases = list_databases(spark)
    if include_tables is not None:
        include_tables = {table.lower() for table in include_tables}
        databases = sorted(
            {table.partition(".")[0] for table in include_tables}.intersection(
                databases
            )
        )
    tables = [f"{db}.{name}" for db in databases for name in list_tables(spark, db)]
    return create_literal_df(
        spark,
        [
            _build_inventory_row(spark, table)
            for table in tables
            if include_tables is None or table in include_tables
        ],
        "database_name string, table_name string, storage_format string, partition_columns string, "
        "column_count int, partition_count long, row_count long, comment string, created_by string",
    )


def _get_table_details(spark: SparkSession, table: str) -> dict:
    return json.loads(
        spark.sql(f"DESCRIBE EXTENDED {quote_identifier(table)} AS JSON").collect()[0][
            0
        ]
    )


def _build_inventory_row(spark: SparkSession, table: str) -> tuple:
    info = get_table_info(spark, table)
    return (
        info.database,
        info.name,
        info.storage_format,
        ",".join(info.partition_columns),
        len(info.schema),
        list_partitions(spark, table).count() if info.partition_columns else 0,
        spark.table(quote_identifier(table)).count(),
        info.comment,
        info.properties.get("created_by"),
    )
