"""Write a DataFrame of lines to text files with exact names, read them and compute file stats.

Spark's built-in writers generate their own file names and would write a large file in one task.
Here the lines are range-partitioned, so a large file is sorted and encoded by many tasks, each
writing one segment. A second stage concatenates each file's segments byte for byte, if it has
several, and commits the file with a rename. Readers therefore never see a partial file.
"""

from codecs import BOM_UTF8
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.session import get_parallelism
from tillhouse.sources import segments
from tillhouse.sources.filesystem import Location, ScratchFolder
from tillhouse.workspace import materialize

# Serialize the module with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(segments)


def is_safe_relative_path(relative_path: Column) -> Column:
    """Return whether a path is relative and has no empty, ``.`` or ``..`` components."""
    padded_path = F.concat(F.lit("/"), relative_path, F.lit("/"))
    return ~(
        padded_path.contains("//")
        | padded_path.contains("/./")
        | padded_path.contains("/../")
    )


def write_line_files(lines: DataFrame, folder: str) -> None:
    """Write ``(file_path, line_no, line_text)`` rows as UTF-8 files under ``folder``.

    Lines are ordered by ``line_no`` and each ends with a line feed. Existing files with the same
    name are overwritten and others are kept. A path that escapes the folder fails the whole write.
    """
    spark = lines.sparkSession
    target = Location(spark, folder)
    path = F.col("file_path")
    validated_path = F.when(is_safe_relative_path(path), path).otherwise(
        F.raise_error(F.concat(F.lit("File path leaves its folder: "), path))
    )
    content = F.concat("line_text", F.lit("\n")).cast("binary")
    with ScratchFolder(target, ".landing") as staging:
        (
            lines.select(
                validated_path.alias("file_path"), "line_no", content.alias("content")
            )
            .repartitionByRange("file_path", "line_no")
            .sortWithinPartitions("file_path", "line_no")
            .mapInArrow(
                partial(segments.write_segments, staging.uri()), segments.SEGMENT_SCHEMA
            )
            # Use an explicit partition count: the shuffle is small, but each row causes heavy I/O.
            .repartition(get_parallelism(spark), "file_path")
            .sortWithinPartitions("file_path", "first_line_no")
            .mapInArrow(
                partial(segments.assemble_files, target.uri()), "file_path string"
            )
            .write.save(format="noop", mode="append")
        )


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder as ``(file_path, line_no, line_text)`` rows.

    Lines are numbered from 1 in each file, even when a large file is split across many tasks.
    """
    lines = spark.read.text(path).select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
    )
    # Row ids are consecutive within a block, but are not deterministic across scans.
    lines = materialize(lines)
    block_window = Window.partitionBy("file_path").orderBy("block")
    preceding_lines = F.sum("lines").over(block_window) - F.col("lines")
    block_offsets = (
        lines.groupBy("file_path", "block")
        .agg(F.count("*").alias("lines"), F.min("serial").alias("first"))
        .select(
            "file_path", "block", (preceding_lines - F.col("first") + 1).alias("shift")
        )
    )
    return join_lookup(
        lines, materialize(block_offsets), ["file_path", "block"]
    ).select(
        "file_path", (F.col("serial") + F.col("shift")).alias("line_no"), "line_text"
    )


def compute_line_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name, line and byte counts, and first and last line of each file in ``folder``."""
    lines = spark.read.text(folder, lineSep="\n").select(
        "value",
        "_metadata.file_name",
        F.col("_metadata.file_size").alias("byte_count"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
    )
    file_stats = lines.groupBy("file_name", "byte_count").agg(
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("value") + 1).alias("bytes_read"),
        F.min_by("value", "place").alias("first_line"),
        F.max_by("value", "place").alias("last_line"),
    )
    # The text reader strips a byte order mark (BOM), so detect it from the byte count difference.
    unread_bytes = F.col("byte_count") - F.col("bytes_read")
    bom = F.when(unread_bytes == len(BOM_UTF8), BOM_UTF8.decode()).otherwise("")
    first_line = F.concat(bom, "first_line")
    last_line = F.when(F.col("line_count") == 1, first_line).otherwise(
        F.col("last_line")
    )
    return file_stats.select(
        "file_name",
        "line_count",
        "byte_count",
        first_line.alias("first_line"),
        last_line.alias("last_line"),
    )
