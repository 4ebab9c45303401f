"""Feed upserts, incremental statistics, revenue restatements and sale version history."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.operators.versions import build_version_history
from tillhouse.plans.incremental_stats import IncrementalCategoryStats
from tillhouse.plans.upsert import merge_feed
from tillhouse.queries.sql_fragments import (
    MERGED_SALES,
    SALES_COLUMNS,
    category_stats_sql,
    day_sql,
    finite_sum_sql,
    money_sql,
    partition_round_trip_sql,
)
from tillhouse.queries.working_copies import stage_as_table
from tillhouse.reports.trends import compute_restatement
from tillhouse.sources.datasets import read_dataset
from tillhouse.streaming.inputs import split_feed_into_batches
from tillhouse.workspace import Workspace


def upsert_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a partitioned sales table by id and return the table."""
    table = stage_as_table(spark, data_dir, "sales_data")
    merge_feed(read_dataset(spark, data_dir, "sales_feed"), table)
    return spark.table(table).select(schemas.SALES.names)


UPSERT_SALES_FEED_SQL = f"SELECT * FROM {partition_round_trip_sql(MERGED_SALES)}"


def refresh_stats_incrementally(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Store the category statistics of the sales, then update them with the feed batch by batch."""
    workspace = Workspace(spark, "statistics")
    stats = IncrementalCategoryStats(
        spark, workspace.table("ledger"), workspace.path("statistics")
    )
    stats.start(read_dataset(spark, data_dir, "sales_data"))
    for batch in split_feed_into_batches(
        read_dataset(spark, data_dir, "sales_feed"), num_batches
    ):
        stats.apply(batch)
    return stats.read()


REFRESH_STATS_INCREMENTALLY_SQL = category_stats_sql(MERGED_SALES)


def restated_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sale counts and revenue per region, before and after merging the feed."""
    sales = read_dataset(spark, data_dir, "sales_data")
    return compute_restatement(sales, read_dataset(spark, data_dir, "sales_feed"))


RESTATED_MONTH_REVENUE_SQL = f"""
    SELECT date_trunc('month', {day_sql()})::DATE AS month_start, region,
        count(*) FILTER (is_before) AS count_before, count(*) FILTER (NOT is_before) AS count_after,
        {money_sql(finite_sum_sql("if(is_before, price * quantity, NULL)"))} AS revenue_before,
        {money_sql(finite_sum_sql("if(is_before, NULL, price * quantity)"))} AS revenue_after
    FROM (
        SELECT *, true AS is_before FROM sales_data UNION ALL SELECT *, false FROM {MERGED_SALES}
    )
    WHERE month_start IS NOT NULL GROUP BY month_start, region
"""


def sale_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale version in the feed with its validity period, for point-in-time lookups."""
    return build_version_history(read_dataset(spark, data_dir, "sales_feed"))


SALE_VERSION_HISTORY_SQL = f"""
    SELECT {SALES_COLUMNS}, sent_at AS valid_from,
        lead(sent_at) OVER (PARTITION BY id ORDER BY sent_at, feed_id) AS valid_to
    FROM sales_feed WHERE id IS NOT NULL QUALIFY valid_to IS DISTINCT FROM valid_from
"""
