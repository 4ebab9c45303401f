"""Streaming sources, micro-batch sizing and trigger configuration."""

import itertools
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse import schemas
from tillhouse.session import get_parallelism
from tillhouse.sources.csv_files import filled_lines

# Approximate input per task in a micro-batch. Splits up a backlog so failures are cheap to retry.
_BATCH_BYTES_PER_TASK = 512 * 1024 * 1024


def read_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream text files in ``folder`` through ``filled_lines``. Files never span micro-batches."""
    reader = spark.readStream.option("maxBytesPerTrigger", _max_batch_bytes(spark))
    return filled_lines(reader.text(folder))


def read_feed_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream the sales feed from a Parquet file or a folder that receives Parquet files."""
    # Spark only streams from directories and globs, so use a glob to support single files too.
    parent, name = posixpath.split(path.rstrip("/"))
    reader = spark.readStream.option("maxBytesPerTrigger", _max_batch_bytes(spark))
    return reader.schema(schemas.SALES_FEED).parquet(
        posixpath.join(parent, f"{{{name}}}")
    )


def split_feed_into_batches(feed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a static feed into at most ``num_batches`` similarly sized batches in arrival order."""
    feed_id = F.col("feed_id")
    percentiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        feed.agg(F.percentile_approx(feed_id, percentiles)).first()[0]
        if percentiles
        else None
    )
    if not bounds:
        return [feed]
    bounds = sorted(set(bounds))
    inner_ranges = [
        (feed_id > low) & (feed_id <= high) for low, high in itertools.pairwise(bounds)
    ]
    return [
        feed.filter(cond)
        for cond in [feed_id <= bounds[0], *inner_ranges, feed_id > bounds[-1]]
    ]


def create_stream_writer(
    df: DataFrame, checkpoint: str, every: str | None
) -> DataStreamWriter:
    """Create a checkpointed stream writer with trigger interval ``every``, e.g. ``"1 minute"``.

    Without an interval, the query processes all available data and then stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return df.writeStream.trigger(**trigger).option("checkpointLocation", checkpoint)


def _max_batch_bytes(spark: SparkSession) -> int:
    return _BATCH_BYTES_PER_TASK * get_parallelism(spark)
