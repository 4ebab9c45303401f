"""Registration, schema evolution, profiling, compaction and mirroring of the JSON archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillhouse import schemas
from tillhouse.catalog.inspection import describe_tables
from tillhouse.catalog.partitions import PartitionedTable
from tillhouse.operators.joins import union_all
from tillhouse.plans.json_archive import (
    compact_archive,
    read_nested_rows,
    register_archive,
    unpack_archive,
)
from tillhouse.plans.mirror import mirror_view
from tillhouse.plans.table_requests import parse_table_request, create_defined_table
from tillhouse.quality.json_fields import profile_json_fields
from tillhouse.queries.sql_fragments import ARCHIVE_LINES
from tillhouse.session import log_dataframe
from tillhouse.sources.datasets import read_dataset
from tillhouse.workspace import Workspace


def register_json_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the archive directory as an external table and read it by name."""
    workspace, archive_dir = _unpack_to_workspace(spark, data_dir)
    return register_archive(spark, workspace.table("archive"), archive_dir)


REGISTER_JSON_ARCHIVE_SQL = f"""
    SELECT try_cast(object ->> 'id' AS BIGINT) AS id, object ->> 'product_name' AS product_name,
        try_cast(object ->> 'price' AS DOUBLE) AS price,
        try_cast(object ->> 'quantity' AS INT) AS quantity, object ->> 'sale_date' AS sale_date,
        category, region
    FROM {ARCHIVE_LINES} WHERE filled
"""


def reregister_with_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-register the archive with a ``channel`` column and count sales by category and channel."""
    workspace, archive_dir = _unpack_to_workspace(spark, data_dir)
    table = workspace.table("archive")
    register_archive(spark, table, archive_dir)
    evolved_df = register_archive(spark, table, archive_dir, channel=StringType())
    return evolved_df.groupBy("category", "channel").agg(
        F.count("*").alias("row_count")
    )


REREGISTER_WITH_NEW_COLUMN_SQL = f"""
    SELECT category, object ->> 'channel' AS channel, count(*) AS row_count
    FROM {ARCHIVE_LINES} WHERE filled GROUP BY ALL
"""


def json_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the archive's JSON fields and types, flagging the fields in the table schema."""
    return profile_json_fields(read_dataset(spark, data_dir, "archive_json_lines"))


JSON_FIELD_CENSUS_SQL = f"""
    SELECT field.key AS field_name,
        CASE
            WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(field.type)
            ELSE 'number'
        END AS json_type,
        count(*) AS line_count, count(DISTINCT file_path) AS file_count,
        field.key IN ('id', 'product_name', 'price', 'quantity', 'sale_date') AS is_declared
    FROM {ARCHIVE_LINES} lines, json_each(lines.object) field
    GROUP BY ALL
"""


def compact_json_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each partition's small files and report its file, line and character counts."""
    workspace, archive_dir = _unpack_to_workspace(spark, data_dir)
    return compact_archive(spark, archive_dir, workspace.path("compacted"))


# Only valid for partitions up to the target file size, which compact to a single file.
COMPACT_JSON_ARCHIVE_SQL = f"""
    SELECT category, region, count(DISTINCT file_path) AS files_before, 1::BIGINT AS files_after,
        count(*) FILTER (filled) AS line_count,
        (sum(length(line_text)) FILTER (filled))::BIGINT AS char_count
    FROM {ARCHIVE_LINES} GROUP BY category, region HAVING line_count > 0
"""


def mirror_json_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the registered archive into a Parquet table, verifying each partition by checksum."""
    workspace, archive_dir = _unpack_to_workspace(spark, data_dir)
    archive_table = workspace.table("archive")
    register_archive(spark, archive_table, archive_dir)
    return mirror_view(
        spark,
        archive_table,
        schemas.CATEGORY_REGION_COLUMNS,
        workspace.table("archive_parquet"),
    )


MIRROR_JSON_ARCHIVE_SQL = f"""
    SELECT category, region, count(*) AS row_count, 'copied' AS action
    FROM {ARCHIVE_LINES} WHERE filled GROUP BY category, region
"""


def nested_column_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's nested fields and raw lines to Parquet and ORC tables and read both."""
    workspace, archive_dir = _unpack_to_workspace(spark, data_dir)
    register_archive(spark, workspace.table("archive"), archive_dir)

    def write_and_read_back(storage_format: str) -> DataFrame:
        definition = parse_table_request(
            database_name=workspace.database,
            table_name=f"archive_{storage_format}",
            column_list="id bigint, tags array<string>, delivery struct<days:int>, "
            "texts map<string,string>, raw_line binary",
            partition_list="category string, region string",
            storage_format=storage_format,
        )
        create_defined_table(spark, definition, workspace.root)
        log_dataframe("Created", describe_tables(spark, [definition.table]))
        table = PartitionedTable(spark, definition.table)
        table.append(read_nested_rows(spark, workspace.table("archive")))
        return table.read().withColumn("storage_format", F.lit(storage_format))

    return union_all(map(write_and_read_back, ("parquet", "orc"))).select(
        "storage_format",
        "id",
        "tags",
        F.col("delivery.days").alias("delivery_days"),
        F.array_size(F.map_keys("texts")).alias("text_count"),
        F.col("texts")["channel"].alias("channel"),
        F.col("raw_line").cast("string").alias("line_text"),
        *schemas.CATEGORY_REGION_COLUMNS,
    )


NESTED_COLUMN_TABLES_SQL = f"""
    SELECT unnest(['parquet', 'orc']) AS storage_format, try_cast(object ->> 'id' AS BIGINT) AS id,
        (object -> 'tags')::VARCHAR[] AS tags, (object ->> '$.delivery.days')::INT AS delivery_days,
        len([1 FOR kind IN json_type(object, '$.*') IF kind = 'VARCHAR'])::INT AS text_count,
        if(json_type(object, 'channel') = 'VARCHAR', object ->> 'channel', NULL) AS channel,
        line_text, category, region
    FROM {ARCHIVE_LINES} WHERE filled
"""


def _unpack_to_workspace(spark: SparkSession, data_dir: str) -> tuple[Workspace, str]:
    workspace = Workspace(spark, "archive")
    archive_dir = workspace.path("archive")
    unpack_archive(read_dataset(spark, data_dir, "archive_json_lines"), archive_dir)
    return workspace, archive_dir
