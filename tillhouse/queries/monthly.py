"""Backfill, repair, export and archival of the sales table partitioned by year and month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_all
from tillhouse.plans.export import export_in_order
from tillhouse.plans.maintenance import (
    archive_partitions_before,
    drop_copies,
    compute_partition_totals,
    reassign_partitions_by_date,
)
from tillhouse.plans.monthly import backfill_months, select_month_sales, seed_months
from tillhouse.queries.sql_fragments import MONTHLY_ROWS, day_sql
from tillhouse.queries.working_copies import stage_as_table
from tillhouse.sources.datasets import read_dataset
from tillhouse.workspace import Workspace


def seed_month_partitions(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[tuple[int, int]] = ((2024, 1), (2024, 2)),
) -> DataFrame:
    """Overwrite each given month's partition with its sales and return the table ordered by id."""
    sales = read_dataset(spark, data_dir, "sales_data")
    sales_by_month = {month: select_month_sales(sales, *month) for month in months}
    return seed_months(
        spark, stage_as_table(spark, data_dir, "monthly_sales"), sales_by_month
    )


SEED_MONTH_PARTITIONS_SQL = f"""
    SELECT * FROM monthly_sales WHERE NOT (year = 2024 AND month IN (1, 2))
    UNION ALL SELECT * FROM {MONTHLY_ROWS} WHERE year = 2024 AND month IN (1, 2)
"""


def sales_to_month_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a monthly table from the sales, quarantining undated rows, and return it."""
    workspace = Workspace(spark, "backfill")
    table = workspace.table("monthly_sales")
    sales = read_dataset(spark, data_dir, "sales_data")
    backfill_months(
        sales, table, workspace.path("monthly_sales"), workspace.path("undated")
    )
    return spark.table(table)


SALES_TO_MONTH_TABLE_SQL = f"SELECT * FROM {MONTHLY_ROWS}"


def export_ordered_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the monthly sales ordered by id and return each row with its position in the files."""
    monthly_sales = read_dataset(spark, data_dir, "monthly_sales")
    return export_in_order(monthly_sales, "id", Workspace(spark, "export").root)


def drop_repeated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the monthly table and return each row with its original occurrence count."""
    return drop_copies(spark, stage_as_table(spark, data_dir, "monthly_sales"))


DROP_REPEATED_SALES_SQL = """
    SELECT id, product, amount, sale_date, year, month, count(*) AS copies
    FROM monthly_sales GROUP BY ALL
"""


def refile_misfiled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move rows to the partition matching their sale date and count the moved rows per month."""
    return reassign_partitions_by_date(
        spark, stage_as_table(spark, data_dir, "monthly_sales")
    )


REFILE_MISFILED_ROWS_SQL = f"""
    WITH routed AS (
        SELECT year, month, coalesce(year({day_sql()}), year)::INT AS to_year,
            coalesce(month({day_sql()}), month)::INT AS to_month,
            (year, month) <> (to_year, to_month) AS moves
        FROM monthly_sales
    )
    SELECT year, month, count(*) FILTER (is_before) AS rows_before,
        count(*) FILTER (is_before AND moves) AS moved_out,
        count(*) FILTER (NOT is_before AND moves) AS moved_in,
        count(*) FILTER (NOT is_before) AS rows_after
    FROM (
        SELECT year, month, moves, true AS is_before FROM routed
        UNION ALL SELECT to_year, to_month, moves, false FROM routed
    )
    GROUP BY year, month
"""


def expire_old_partitions(
    spark: SparkSession,
    data_dir: str,
    first_retained_month: tuple[int, int] = (2024, 4),
) -> DataFrame:
    """Move expired partitions to an archive table and return monthly totals for both tables."""
    live_table = stage_as_table(spark, data_dir, "monthly_sales")
    archive_table = f"{live_table}_archive"
    archive_partitions_before(spark, live_table, archive_table, first_retained_month)
    return union_all(
        compute_partition_totals(spark, table, "amount").withColumn("tier", F.lit(tier))
        for tier, table in (("live", live_table), ("archive", archive_table))
    ).select("year", "month", "tier", "row_count", "total_amount")


EXPIRE_OLD_PARTITIONS_SQL = """
    SELECT year, month, if((year, month) < (2024, 4), 'archive', 'live') AS tier,
        count(*) AS row_count, sum(amount) AS total_amount
    FROM monthly_sales GROUP BY year, month
"""
