"""A folder of JSON-lines sales files from other systems, partitioned by category and region.

Spark's JSON source does not give one row per line for damaged files, and its partition discovery
keeps only one of two folders that spell the same value differently. So the folder is registered as
an external table of lines, ``<name>_lines``, with a partition for each folder as it is spelled. The
view ``<name>`` decodes the partition values and parses the declared columns. Filters on the view's
category and region still prune folders.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from tillhouse import schemas
from tillhouse.catalog.partitions import PartitionedTable
from tillhouse.catalog.quoting import quote_literal, quote_identifier
from tillhouse.catalog.tables import register_external_table
from tillhouse.functions.json_lines import (
    STRICT_JSON,
    json_object_or_null,
    json_object_sql,
    parse_tagged_fields,
    strip_type_tag,
)
from tillhouse.functions.partition_paths import (
    NULL_PARTITION,
    unescape_value_sql,
    is_data_file,
    extract_raw_partition_value,
    with_partition_values,
)
from tillhouse.functions.text import is_blank
from tillhouse.operators.joins import join_lookup, combine_counts
from tillhouse.sources.folders import check_paths_disjoint, list_files
from tillhouse.sources.layouts import Layout
from tillhouse.sources.line_files import is_safe_relative_path, write_line_files
from tillhouse.workspace import Workspace, materialize

TARGET_FILE_BYTES = 256 * 1024 * 1024

_RAW_LINES = Layout(
    schemas.build_schema(
        value=StringType(), category=StringType(), region=StringType()
    ),
    schemas.CATEGORY_REGION_COLUMNS,
    "lines",
)


def unpack_archive(lines: DataFrame, folder: str) -> None:
    """Write ``(file_path, line_no, line_text)`` rows to files, including hidden and temporary ones.

    Paths that would escape ``folder`` are not part of the archive and are skipped.
    """
    write_line_files(lines.filter(is_safe_relative_path(F.col("file_path"))), folder)


def register_archive(
    spark: SparkSession, table: str, folder: str, **added_columns: DataType
) -> DataFrame:
    """Register ``folder`` as the view ``table``, replacing any existing definition, and read it.

    ``added_columns`` expose fields present in newer lines and are null for other lines. A line
    that is not a complete JSON object produces a row with only its partition values.
    """
    _register_lines_table(spark, f"{table}_lines", folder)
    full_schema = schemas.extend_schema(schemas.SALES, **added_columns)
    data_schema = StructType(
        [
            field
            for field in full_schema
            if field.name not in schemas.CATEGORY_REGION_COLUMNS
        ]
    )
    sale_sql = f"from_json({json_object_sql('value')}, {quote_literal(data_schema.toDDL())}, {STRICT_JSON})"
    partition_sql = ", ".join(
        f"{unescape_value_sql(column)} AS {column}"
        for column in schemas.CATEGORY_REGION_COLUMNS
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_identifier(table)} COMMENT 'Archived sales' AS "
        f"SELECT sale.*, {partition_sql} FROM ("
        f"SELECT {sale_sql} AS sale, * FROM {quote_identifier(f'{table}_lines')} WHERE ltrim(value) != '')"
    )
    return spark.table(quote_identifier(table))


def read_nested_rows(spark: SparkSession, table: str) -> DataFrame:
    """Read a registered archive with the fields that its flat schema omits.

    These are ``tags``, ``delivery``, a ``texts`` map of all string fields (keeping the first of any
    duplicate keys), and the bytes in ``raw_line``. Malformed lines populate only ``raw_line``.
    """
    lines = _read_non_blank_lines(spark.table(quote_identifier(f"{table}_lines")))
    lines = lines.withColumn("object", json_object_or_null("value"))
    nested_schema = "id long, tags array<string>, delivery struct<days: int>"
    fields = F.map_entries(parse_tagged_fields(F.col("object")))
    string_fields = F.col("strings")
    unique_fields = F.filter(
        string_fields,
        lambda entry, i: F.array_position(string_fields.key, entry.key) == i + 1,
    )
    texts = F.transform(
        unique_fields,
        lambda entry: F.struct(strip_type_tag(entry.key), strip_type_tag(entry.value)),
    )
    return lines.select(
        F.from_json("object", nested_schema).alias("sale"),
        F.filter(fields, lambda entry: entry.value.startswith("s")).alias("strings"),
        F.col("value").cast("binary").alias("raw_line"),
        *schemas.CATEGORY_REGION_COLUMNS,
    ).select(
        "sale.*",
        F.map_from_entries(texts).alias("texts"),
        "raw_line",
        *schemas.CATEGORY_REGION_COLUMNS,
    )


def recover_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Register partition folders that are missing from the catalog, without rewriting any files.

    Returns the row counts before and after recovery for each partition that has files.
    """

    def count_visible_rows(alias: str) -> DataFrame:
        return (
            spark.table(quote_identifier(table))
            .groupBy(*schemas.CATEGORY_REGION_COLUMNS)
            .agg(F.count("*").alias(alias))
        )

    lines_table = PartitionedTable(spark, f"{table}_lines")
    counts_before = materialize(count_visible_rows("rows_before"))
    _register_partition_folders(lines_table)
    partitions = summarize_partition_files(spark, lines_table.info.location).select(
        *schemas.CATEGORY_REGION_COLUMNS
    )
    return combine_counts(
        [partitions, counts_before, count_visible_rows("rows_after")],
        schemas.CATEGORY_REGION_COLUMNS,
    )


def summarize_partition_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of data ``files`` and their total ``bytes`` per partition."""
    return (
        with_partition_values(
            _list_data_files(spark, folder),
            F.col("file_path"),
            schemas.CATEGORY_REGION_COLUMNS,
        )
        .groupBy(*schemas.CATEGORY_REGION_COLUMNS)
        .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
    )


def compact_archive(
    spark: SparkSession, source: str, target: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the archive into ``target`` with files of about ``file_bytes`` each.

    The file count never increases. Lines are copied as text, which preserves malformed lines and
    undeclared fields; blank lines and hidden files are dropped. ``source`` is not modified and
    ``target`` is fully overwritten, so an interrupted run is safe to retry.

    Returns the file counts before and after, and the resulting line and character counts, for each
    non-empty partition. Raises if the line or character counts differ from the source.
    """
    check_paths_disjoint(spark, source, target)
    file_stats = materialize(summarize_partition_files(spark, source))
    total_bytes = file_stats.agg(F.sum("bytes")).first()[0] or 0
    num_tasks = max(
        math.ceil(total_bytes / file_bytes), spark.sparkContext.defaultParallelism
    )
    num_output_files = F.greatest(
        F.least("files", F.ceil(F.col("bytes") / file_bytes)), F.lit(1)
    )
    # The hash spreads identical lines from different input splits and is deterministic on retries.
    file_index = F.pmod(
        F.xxhash64("value", "file_name", "file_block_start"), num_output_files
    )
    task_id = F.pmod(
        F.hash(*schemas.CATEGORY_REGION_COLUMNS) + file_index, F.lit(num_tasks)
    ).cast("int")
    with _open_non_blank_lines(spark, source) as lines:
        (
            join_lookup(lines, file_stats, schemas.CATEGORY_REGION_COLUMNS, "left")
            .select(*_RAW_LINES.schema.names, task_id.alias("task"))
            .repartitionById(num_tasks, "task")
            .drop("task")
            .write.partitionBy(*schemas.CATEGORY_REGION_COLUMNS)
            .save(
                target,
                "text",
                "overwrite",
                partitionOverwriteMode="static",
                maxRecordsPerFile=0,
            )
        )
        source_totals = materialize(_aggregate_line_totals(lines))

    with _open_non_blank_lines(spark, target) as lines:
        target_totals = materialize(_aggregate_line_totals(lines))
    if (
        mismatch := source_totals.drop("files_after")
        .exceptAll(target_totals.drop("files_after"))
        .first()
    ):
        raise RuntimeError(f"{target} does not hold the lines of {source}: {mismatch}")
    files_before = file_stats.select(
        *schemas.CATEGORY_REGION_COLUMNS, F.col("files").alias("files_before")
    )
    return combine_counts(
        [files_before, target_totals], schemas.CATEGORY_REGION_COLUMNS
    ).filter(F.col("line_count") > 0)


def _aggregate_line_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*schemas.CATEGORY_REGION_COLUMNS).agg(
        F.count_distinct("file_name").alias("files_after"),
        F.count("*").alias("line_count"),
        F.sum(F.length("value")).alias("char_count"),
    )


def _list_data_files(spark: SparkSession, folder: str) -> DataFrame:
    return list_files(spark, folder).filter(
        is_data_file(F.col("file_path"), schemas.CATEGORY_REGION_COLUMNS)
    )


def _register_lines_table(spark: SparkSession, table: str, folder: str) -> None:
    register_external_table(
        spark, table, folder, _RAW_LINES, comment="Archive lines", discover=False
    )
    _register_partition_folders(PartitionedTable(spark, table))


def _register_partition_folders(lines: PartitionedTable) -> None:
    path = F.col("file_path")
    root = lines.info.location
    raw_values = [
        F.nullif(extract_raw_partition_value(path, depth), F.lit(NULL_PARTITION))
        for depth in (1, 2)
    ]
    folders = _list_data_files(lines.spark, root).select(
        F.substring_index(path, "/", 2), *raw_values
    )
    lines.link(
        {
            tuple(partition): f"{root}/{name}"
            for name, *partition in folders.distinct().collect()
        }
    )
    lines.refresh()


def _read_non_blank_lines(lines: DataFrame) -> DataFrame:
    """Filter out blank lines and decode the partition values."""
    decoded_values = {
        column: F.expr(unescape_value_sql(column))
        for column in schemas.CATEGORY_REGION_COLUMNS
    }
    return lines.filter(~is_blank(F.col("value"))).withColumns(decoded_values)


@contextmanager
def _open_non_blank_lines(spark: SparkSession, folder: str) -> Iterator[DataFrame]:
    """Yield non-blank lines via a temporary table over the same files as the archive table."""
    workspace = Workspace(spark, "compaction")
    table = workspace.table("lines")
    try:
        _register_lines_table(spark, table, folder)
        lines = spark.table(table).select(
            "*", "_metadata.file_name", "_metadata.file_block_start"
        )
        yield _read_non_blank_lines(lines)
    finally:
        workspace.drop_database()
