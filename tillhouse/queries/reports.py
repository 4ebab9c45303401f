"""Reports on totals, trends, products and prices."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.sql_fragments import (
    DATED_SALES,
    FINITE_REVENUE,
    HAS_USABLE_PRICE,
    PRICE_BAND,
    day_sql,
    finite_sum_sql,
    money_sql,
)
from tillhouse.reports.prices import (
    forward_fill_prices,
    find_price_outliers,
    build_price_history,
)
from tillhouse.reports.products import (
    classify_products_abc,
    group_product_aliases,
    find_assortment_gaps,
    get_top_products_by_category_region,
)
from tillhouse.reports.totals import compute_price_band_distribution, cube
from tillhouse.reports.trends import compute_category_growth, compute_region_trend
from tillhouse.sources.datasets import read_dataset


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per category-region pair, category, region and overall in a single cube."""
    return cube(read_dataset(spark, data_dir, "sales_data"))


SALES_CUBE_SQL = f"""
    SELECT ['pair', 'category', 'region', 'total'][grouping(category, region) + 1] AS level,
        category, region, count(*) AS sale_count,
        coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
        count(DISTINCT product_name) AS distinct_products, {FINITE_REVENUE} AS revenue
    FROM sales_data GROUP BY CUBE (category, region)
"""


def price_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's distribution of sales and revenue across the three price bands."""
    return compute_price_band_distribution(read_dataset(spark, data_dir, "sales_data"))


PRICE_BAND_MIX_SQL = f"""
    SELECT category, {PRICE_BAND} AS price_category, count(*) AS sale_count,
        count(*) FILTER (price IS NULL OR isnan(price)) AS unpriced_count,
        count(*) / sum(count(*)) OVER (PARTITION BY category) AS sale_share,
        {FINITE_REVENUE} AS revenue
    FROM sales_data GROUP BY category, price_category
"""


def monthly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per category with month-over-month and year-over-year ratios."""
    return compute_category_growth(read_dataset(spark, data_dir, "sales_data"))


MONTHLY_CATEGORY_GROWTH_SQL = f"""
    WITH months AS MATERIALIZED (
        SELECT category, date_trunc('month', sale_date)::DATE AS month_start,
            count(*) AS sale_count, {FINITE_REVENUE} AS revenue
        FROM {DATED_SALES} GROUP BY category, month_start
    )
    SELECT now.*, now.revenue / last_month.revenue AS month_ratio,
        now.revenue / last_year.revenue AS year_ratio
    FROM months now
    LEFT JOIN months last_month ON last_month.category IS NOT DISTINCT FROM now.category
        AND last_month.month_start = now.month_start - INTERVAL 1 MONTH AND last_month.revenue > 0
    LEFT JOIN months last_year ON last_year.category IS NOT DISTINCT FROM now.category
        AND last_year.month_start = now.month_start - INTERVAL 1 YEAR AND last_year.revenue > 0
"""


def daily_region_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per region with rolling seven-day and year-to-date totals."""
    return compute_region_trend(read_dataset(spark, data_dir, "sales_data"))


DAILY_REGION_TREND_SQL = f"""
    SELECT region, sale_date, sale_count, {money_sql("amount")} AS revenue,
        {money_sql("sum(amount) OVER last_week")} AS revenue_7d,
        {money_sql("sum(amount) OVER this_year")} AS revenue_ytd
    FROM (
        SELECT region, sale_date, count(*) AS sale_count, {finite_sum_sql()} AS amount
        FROM {DATED_SALES} GROUP BY region, sale_date
    )
    WINDOW last_week AS (PARTITION BY region ORDER BY sale_date RANGE INTERVAL 6 DAYS PRECEDING),
        this_year AS (PARTITION BY region, year(sale_date) ORDER BY sale_date)
"""


def top_products_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each category-region pair."""
    return get_top_products_by_category_region(
        read_dataset(spark, data_dir, "sales_data")
    )


TOP_PRODUCTS_PER_PAIR_SQL = f"""
    SELECT category, region,
        row_number() OVER (PARTITION BY category, region ORDER BY revenue DESC, product_name)::INT
            AS place,
        product_name, revenue, total_quantity
    FROM (
        SELECT category, region, product_name, {FINITE_REVENUE} AS revenue,
            coalesce(sum(quantity), 0)::BIGINT AS total_quantity
        FROM sales_data WHERE product_name IS NOT NULL GROUP BY category, region, product_name
    )
    QUALIFY place <= 5
"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and classify them as A, B or C by cumulative revenue share."""
    return classify_products_abc(read_dataset(spark, data_dir, "sales_data"))


PRODUCT_ABC_CLASSES_SQL = f"""
    WITH products AS (
        SELECT product_name, {FINITE_REVENUE} AS revenue, round(revenue * 100) AS cents
        FROM sales_data WHERE product_name IS NOT NULL GROUP BY product_name HAVING revenue > 0
    )
    SELECT product_name, revenue, place, so_far / total AS cumulative_share,
        CASE
            WHEN (so_far - cents) * 100 < total * 80 THEN 'A'
            WHEN (so_far - cents) * 100 < total * 95 THEN 'B'
            ELSE 'C'
        END AS abc_class
    FROM (
        SELECT *, row_number() OVER ranking AS place, sum(cents) OVER ranking AS so_far,
            sum(cents) OVER () AS total
        FROM products WINDOW ranking AS (ORDER BY revenue DESC, product_name)
    )
"""


def regional_assortment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that never sold in a region although their sales elsewhere suggest demand."""
    return find_assortment_gaps(read_dataset(spark, data_dir, "sales_data"))


REGIONAL_ASSORTMENT_GAPS_SQL = """
    WITH sold AS (SELECT * FROM sales_data WHERE product_name <> '' AND region <> ''),
    products AS (SELECT product_name, count(*) AS product_rows FROM sold GROUP BY product_name),
    regions AS (SELECT region, count(*) AS region_rows, sum(count(*)) OVER () AS all_rows
        FROM sold GROUP BY region)
    SELECT product_name, region, product_rows, region_rows,
        product_rows * region_rows / all_rows AS expected_count
    FROM products JOIN regions ON product_rows * region_rows >= all_rows
    ANTI JOIN sold USING (product_name, region)
"""


def product_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the feed's product names into connected components linked by sale corrections."""
    return group_product_aliases(read_dataset(spark, data_dir, "sales_feed"))


PRODUCT_ALIAS_GROUPS_SQL = """
    WITH RECURSIVE uses AS (
        SELECT DISTINCT id, product_name FROM sales_feed WHERE id IS NOT NULL AND product_name <> ''
    ), links AS (
        SELECT DISTINCT one.product_name AS here, other.product_name AS there
        FROM uses one JOIN uses other USING (id)
    ), reached(product_name, origin) AS (
        SELECT product_name, product_name FROM uses
        UNION SELECT there, origin FROM reached JOIN links ON here = product_name
    )
    SELECT product_name, min(origin) AS group_name,
        count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY product_name
"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's price history from its sales, with one row per constant-price period."""
    return build_price_history(read_dataset(spark, data_dir, "sales_data"))


PRODUCT_PRICE_HISTORY_SQL = f"""
    WITH days AS (
        SELECT product_name, sale_date, price FROM {DATED_SALES} WHERE {HAS_USABLE_PRICE}
        GROUP BY product_name, sale_date, price
        QUALIFY row_number()
            OVER (PARTITION BY product_name, sale_date ORDER BY count(*) DESC, price) = 1
    ), runs AS (
        SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY sale_date)
            - row_number() OVER (PARTITION BY product_name, price ORDER BY sale_date) AS run
        FROM days
    )
    SELECT product_name, min(sale_date) AS valid_from,
        lead(min(sale_date)) OVER (PARTITION BY product_name ORDER BY min(sale_date)) AS valid_to,
        price, count(*) AS selling_days
    FROM runs GROUP BY product_name, price, run
"""


def fill_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with a null price, forward-filled with the product's last known price."""
    return forward_fill_prices(read_dataset(spark, data_dir, "sales_data"))


FILL_MISSING_PRICES_SQL = f"""
    WITH known AS (
        SELECT product_name, sale_date AS price_date, max(price) AS filled_price
        FROM {DATED_SALES} WHERE {HAS_USABLE_PRICE} GROUP BY product_name, sale_date
    ), unpriced AS (SELECT *, {day_sql()} AS sale_day FROM sales_data WHERE price IS NULL)
    SELECT id, unpriced.product_name, sale_date, price_date, filled_price
    FROM unpriced ASOF LEFT JOIN known
        ON known.product_name = unpriced.product_name AND sale_day >= price_date
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose price is at least 10x or at most 0.1x the product's median price."""
    return find_price_outliers(read_dataset(spark, data_dir, "sales_data"))


PRICE_OUTLIERS_SQL = f"""
    SELECT id, product_name, sale_date, price,
        quantile_disc(price, 0.5) OVER product AS median_price, price / median_price AS price_ratio
    FROM sales_data WHERE {HAS_USABLE_PRICE}
    WINDOW product AS (PARTITION BY product_name)
    QUALIFY count(*) OVER product >= 5 AND (price_ratio >= 10 OR price_ratio <= 0.1)
"""
