"""Streaming queries that each run until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.sql_fragments import (
    CSV_SALES,
    FINITE_REVENUE,
    SALES_COLUMNS,
    category_stats_sql,
    enriched_sql,
)
from tillhouse.queries.working_copies import stage_as_csv_files
from tillhouse.sources.datasets import dataset_path, read_dataset
from tillhouse.sources.folders import read_folder
from tillhouse.streaming import running_totals, sale_versions
from tillhouse.streaming.inputs import split_feed_into_batches, read_feed_stream
from tillhouse.streaming.sales_files import STREAMED_DETAIL, start_detail_stream
from tillhouse.workspace import Workspace


def stream_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the staged CSV files as a stream and return the enriched output rows."""
    workspace = Workspace(spark, "stream")
    landing_dir = stage_as_csv_files(spark, data_dir, "sales_csv_lines")
    detail_dir = workspace.path("detail")
    start_detail_stream(
        spark, landing_dir, detail_dir, workspace.path("checkpoint")
    ).awaitTermination()
    return read_folder(spark, detail_dir, STREAMED_DETAIL)


STREAM_SALES_FILES_SQL = f"SELECT * FROM {enriched_sql(CSV_SALES)}"


def stream_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into running category statistics, and return the last ones published."""
    output_dir = Workspace(spark, "stream").root
    running_totals.start_category_stats_stream(
        _read_feed_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return running_totals.read_category_stats(spark, output_dir)


STREAM_CATEGORY_STATS_SQL = category_stats_sql("sales_feed")


def stream_hourly_region_revenue(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Stream the feed in arrival order into hourly totals per region, including late rows.

    The feed is replayed in ``num_batches`` batches, and the stream resumes for each batch.
    """
    workspace = Workspace(spark, "stream")
    landing_dir = workspace.path("inbox")
    output_dir = workspace.path("hours")
    for batch in split_feed_into_batches(
        read_dataset(spark, data_dir, "sales_feed"), num_batches
    ):
        batch.write.parquet(landing_dir, mode="append")
        running_totals.start_hourly_revenue_stream(
            read_feed_stream(spark, landing_dir), output_dir
        ).awaitTermination()
    return running_totals.read_hourly_revenue(spark, output_dir)


STREAM_HOURLY_REGION_REVENUE_SQL = f"""
    SELECT date_trunc('hour', sent_at) AS hour_start, region, count(*) AS sale_count,
        {FINITE_REVENUE} AS revenue
    FROM sales_feed GROUP BY hour_start, region
"""


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a table of deduplicated sale versions and read it back."""
    workspace = Workspace(spark, "stream")
    table = workspace.table("sale_versions")
    checkpoint_dir = workspace.path("checkpoint")
    sale_versions.start_deduplication_stream(
        _read_feed_stream(spark, data_dir), table, checkpoint_dir
    ).awaitTermination()
    return spark.table(table)


STREAM_DROP_RESENDS_SQL = f"SELECT DISTINCT {SALES_COLUMNS} FROM sales_feed"


def stream_latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a table with the latest version of each sale and read it back."""
    output_dir = Workspace(spark, "stream").root
    sale_versions.start_latest_sales_stream(
        _read_feed_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return sale_versions.read_latest_sales(spark, output_dir)


STREAM_LATEST_SALES_SQL = f"""
    SELECT {SALES_COLUMNS}, feed_id, sent_at, count(*) OVER (PARTITION BY id) AS times_sent
    FROM sales_feed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, feed_id DESC) = 1
"""


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_stream(spark, dataset_path(data_dir, "sales_feed"))
