"""Running aggregates over the sales feed, updated on every micro-batch.

Every feed row counts as a sale, including duplicates and corrections. Each job stores its table
and checkpoint in the same folder because the table relies on the checkpoint's batch IDs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType

from tillhouse import schemas
from tillhouse.functions.money import is_finite, round_to_cents, sale_amount
from tillhouse.operators import statistics
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.streaming.inputs import create_stream_writer

_HOURLY_REVENUE_SCHEMA = schemas.build_schema(
    hour_start=TimestampNTZType(),
    region=StringType(),
    sale_count=LongType(),
    revenue=DoubleType(),
)


def start_category_stats_stream(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stateful aggregation by category that writes statistics after each micro-batch."""
    table = KeyedTable(feed.sparkSession, folder, schemas.CATEGORY_STATS)
    # Sorting samples its input first, which would update the state twice per batch.
    stats_df = statistics.compute_category_stats(
        statistics.aggregate_totals(feed, "category"), ordered=False
    )
    writer = create_stream_writer(stats_df, f"{folder}/checkpoint", every)
    return writer.outputMode("complete").foreachBatch(table.replace).start()


def read_category_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The category statistics as of the last finished batch."""
    return KeyedTable(spark, folder, schemas.CATEGORY_STATS).read().orderBy("category")


def start_hourly_revenue_stream(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch into the stored totals by ``sent_at`` hour and region.

    Rows can arrive weeks late. A watermark would drop them, and without one the streaming state
    would grow unbounded, so the query is stateless and the totals are kept in the table.
    """
    sales_df = feed.select(
        # Unlike date_trunc, window does not shift TIMESTAMP_NTZ values at DST transitions.
        F.window("sent_at", "1 hour")["start"].alias("hour_start"),
        "region",
        F.lit(1).cast("long").alias("sale_count"),
        F.when(is_finite(sale_amount()), sale_amount()).otherwise(0.0).alias("revenue"),
    )
    table = _hourly_table(feed.sparkSession, folder)
    return (
        create_stream_writer(sales_df, f"{folder}/checkpoint", every)
        .foreachBatch(table.upsert)
        .start()
    )


def read_hourly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return sale counts and revenue by hour and region as of the last completed micro-batch."""
    return (
        _hourly_table(spark, folder)
        .read()
        .withColumn("revenue", round_to_cents(F.col("revenue")))
    )


def _hourly_table(spark: SparkSession, folder: str) -> KeyedTable:
    def aggregate_hourly_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("hour_start", "region").agg(
            F.sum("sale_count").alias("sale_count"), F.sum("revenue").alias("revenue")
        )

    return KeyedTable(
        spark,
        folder,
        _HOURLY_REVENUE_SCHEMA,
        ["hour_start", "region"],
        aggregate_hourly_totals,
    )
