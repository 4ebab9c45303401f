"""Read and write DataFrames as folders with a given layout."""

import itertools
import posixpath
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillhouse.functions.partition_paths import partition_name_bytes
from tillhouse.functions.text import empty_to_null
from tillhouse.sources.filesystem import Location
from tillhouse.sources.layouts import Layout

# Maximum file name length on HDFS and most local file systems.
_MAX_NAME_BYTES = 255


class StagedPartition(NamedTuple):
    """A staged partition's row count and, if non-empty, its ``folder`` relative to ``root``."""

    rows: int = 0
    root: str | None = None
    folder: str | None = None


def check_paths_disjoint(spark: SparkSession, *paths: str) -> None:
    """Raise if any path equals or is nested under another."""
    for inner, outer in itertools.permutations(
        [Location(spark, path) for path in paths], 2
    ):
        if inner.is_within(outer):
            raise ValueError(f"{inner} must lie apart from {outer}")


def check_input_not_overwritten(rows: DataFrame, *folders: str) -> None:
    """Raise if overwriting any of ``folders`` would delete input files of ``rows``."""
    spark = rows.sparkSession
    input_dirs = set(map(posixpath.dirname, rows.inputFiles()))
    sources = [Location(spark, unquote(uri)) for uri in input_dirs]
    for source, folder in itertools.product(
        sources, [Location(spark, path) for path in folders]
    ):
        if source.is_within(folder):
            raise ValueError(f"Replacing {folder} would delete the input in {source}")


def check_partition_values(rows: DataFrame, partition_columns: Sequence[str]) -> None:
    """Raise if a partition value is too long for a folder name, rather than failing mid-write."""
    length_checks = [
        F.when(
            partition_name_bytes(name) > _MAX_NAME_BYTES,
            F.concat(F.lit(f"{name}="), name),
        )
        for name in partition_columns
    ]
    if length_checks and (
        violation := rows.select(F.coalesce(*length_checks)).dropna().first()
    ):
        raise ValueError(
            f"Too long for the name of a partition folder: {violation[0][:80]}..."
        )


def normalize_partition_values(
    rows: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Convert empty partition values to null, matching how Spark reads them back."""
    string_columns = [
        name for name in partition_columns if rows.schema[name].dataType == StringType()
    ]
    return rows.withColumns(
        {name: empty_to_null(F.col(name)) for name in string_columns}
    )


def rebalance_by_partition(
    rows: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Cluster rows by the partition columns to avoid writing many small files.

    Unlike ``repartition``, rebalancing lets Spark split a skewed partition across many tasks.
    """
    if not partition_columns:
        return rows
    return normalize_partition_values(rows, partition_columns).hint(
        "rebalance", *partition_columns
    )


def create_layout_writer(
    rows: DataFrame, layout: Layout, cluster: bool = True
) -> DataFrameWriter:
    """Create a writer configured for ``layout``.

    Pass ``cluster=False`` to skip rebalancing if the input is already partitioned the same way.
    """
    writer = (
        rebalance_by_partition(
            rows.select(layout.schema.names),
            layout.partition_columns if cluster else (),
        )
        .write.format(layout.file_format.source)
        .options(**layout.file_format.options)
    )
    return (
        writer.partitionBy(*layout.partition_columns)
        if layout.partition_columns
        else writer
    )


def overwrite_folder(
    rows: DataFrame, folder: str, layout: Layout, cluster: bool = True, **options: str
) -> None:
    """Overwrite ``folder`` with ``rows``, removing all existing files and partitions."""
    writer = create_layout_writer(rows, layout, cluster).options(**options)
    writer.save(folder, mode="overwrite", partitionOverwriteMode="static")


def overwrite_partitions(rows: DataFrame, folder: str, layout: Layout) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    create_layout_writer(rows, layout).save(
        folder, mode="overwrite", partitionOverwriteMode="dynamic"
    )


def stage_partitions(
    rows: DataFrame, staging: Location, layout: Layout, cluster: bool = True
) -> dict[tuple, StagedPartition]:
    """Write ``rows`` to an empty staging folder and return each partition's row count and path."""
    create_layout_writer(rows, layout, cluster).save(str(staging), mode="append")
    depth = len(layout.partition_columns)
    relative_path = F.substring_index("_metadata.file_path", "/", -depth - 1)
    folder = F.substring_index(relative_path, "/", depth)
    staged_df = read_folder(rows.sparkSession, staging.as_pattern(), layout)
    partition_keys = staged_df.select(
        folder.alias("_folder"), *layout.partition_columns
    )
    return {
        tuple(partition): StagedPartition(count, str(staging), unquote(name))
        for name, *partition, count in partition_keys.groupBy(partition_keys.columns)
        .count()
        .collect()
    }


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the relative ``file_path`` and ``length`` of files visible to Spark under ``folder``.

    Uses a distributed file listing and does not open any files.
    """
    root = Location(spark, folder)
    listing = spark.read.load(root.as_pattern(), "binaryFile", recursiveFileLookup=True)
    return listing.select(
        F.substr("path", F.lit(len(str(root)) + 2)).alias("file_path"), "length"
    )


def read_exact_path(read: Callable[[str], DataFrame], location: Location) -> DataFrame:
    """Read a literal file or folder path, raising if it has data but Spark finds no input files.

    By default, Spark would expand the path as a glob and silently skip hidden files.
    """
    df = read(location.as_pattern())
    if not df.inputFiles() and location.size() > 0:
        raise ValueError(
            f"Spark reads nothing of {location}; it hides names that start with _ or ."
        )
    return df


def read_folder(spark: SparkSession, folder: str, layout: Layout) -> DataFrame:
    """Read a folder with the layout's schema, so a partition value like ``07`` stays a string."""
    return (
        spark.read.format(layout.file_format.source)
        .options(**layout.file_format.options)
        .load(folder, schema=layout.schema)
        .select(layout.schema.names)
    )
