"""Queries for enriched sales, category and region statistics, and standard top-N rankings."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.operators.enrich import enrich
from tillhouse.operators.rankings import (
    top_selling_products,
    top_sales_by_amount,
    product_totals,
)
from tillhouse.operators.statistics import (
    compute_category_stats,
    compute_pair_stats,
    compute_region_stats,
    aggregate_totals,
)
from tillhouse.queries.sql_fragments import (
    TOTAL_REVENUE,
    category_stats_sql,
    enriched_sql,
    money_sql,
)
from tillhouse.sources.datasets import read_dataset


def preview_sales(spark: SparkSession, data_dir: str, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` arbitrary sales without a full table scan."""
    return read_dataset(spark, data_dir, "sales_data").limit(num_rows)


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale with its parsed date, total amount and price band."""
    return enrich(read_dataset(spark, data_dir, "sales_data"))


ENRICH_SALES_SQL = f"SELECT * FROM {enriched_sql('sales_data')}"


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sale count, units sold, average price and revenue per category."""
    return compute_category_stats(
        aggregate_totals(read_dataset(spark, data_dir, "sales_data"), "category")
    )


CATEGORY_STATS_SQL = category_stats_sql("sales_data")


def region_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sale count, revenue and average sale amount per region."""
    return compute_region_stats(
        aggregate_totals(read_dataset(spark, data_dir, "sales_data"), "region")
    )


REGION_STATS_SQL = f"""
    SELECT region, count(*) AS sale_count, {TOTAL_REVENUE} AS total_revenue,
        {money_sql("avg(price * quantity)")} AS avg_sale_amount
    FROM sales_data GROUP BY region
"""


def category_region_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sale count and revenue per (category, region) pair."""
    return compute_pair_stats(
        aggregate_totals(
            read_dataset(spark, data_dir, "sales_data"),
            *schemas.CATEGORY_REGION_COLUMNS,
        )
    )


CATEGORY_REGION_STATS_SQL = f"""
    SELECT category, region, count(*) AS sale_count, {TOTAL_REVENUE} AS total_revenue
    FROM sales_data GROUP BY category, region
"""


def top_electronics_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five sales by amount in the Electronics category."""
    return top_sales_by_amount(read_dataset(spark, data_dir, "sales_data"))


TOP_ELECTRONICS_SALES_SQL = """
    SELECT product_name, price, quantity, price * quantity AS total_sale_amount, region
    FROM sales_data WHERE category = 'Electronics'
    ORDER BY total_sale_amount DESC NULLS LAST, product_name NULLS FIRST, region NULLS FIRST,
        price NULLS FIRST, quantity NULLS FIRST
    LIMIT 5
"""


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue, with their units sold."""
    return top_selling_products(
        product_totals(read_dataset(spark, data_dir, "sales_data"))
    )


TOP_PRODUCTS_BY_REVENUE_SQL = """
    SELECT product_name, category, sum(price * quantity) AS total_revenue,
        sum(quantity)::BIGINT AS total_quantity
    FROM sales_data GROUP BY product_name, category
    ORDER BY total_revenue DESC NULLS LAST, product_name NULLS FIRST, category NULLS FIRST
    LIMIT 5
"""
