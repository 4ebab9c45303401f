"""Export a table as a sequence of files that are globally sorted by key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.ordering import sort_skewed_rows
from tillhouse.session import get_shuffle_partitions

# Spark pads part file numbers to five digits; beyond that, file names would sort out of order.
_MAX_FILES = 100_000


def export_in_order(df: DataFrame, key: str, output_dir: str) -> DataFrame:
    """Write Parquet files to a new ``output_dir``, sorted by ``key`` when read in file name order.

    Returns the exported rows, each with its 1-based ``position`` in the export.
    """
    spark = df.sparkSession
    num_partitions = min(get_shuffle_partitions(spark), _MAX_FILES)
    sort_skewed_rows(df, key, num_partitions).write.save(
        output_dir, "parquet", maxRecordsPerFile=0
    )

    exported = (
        spark.read.schema(df.schema)
        .parquet(output_dir)
        .withColumns(
            {
                "_file": F.col("_metadata.file_name"),
                "_row": F.col("_metadata.row_index"),
            }
        )
    )
    # One row per file, so at most _MAX_FILES rows go through this window and are broadcast.
    preceding_files = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        exported.groupBy("_file")
        .count()
        .select(
            "_file", F.zeroifnull(F.sum("count").over(preceding_files)).alias("_offset")
        )
    )
    position = (F.col("_offset") + F.col("_row") + 1).alias("position")
    return exported.join(F.broadcast(offsets), "_file").select(position, *df.columns)
