"""Sales models: price bands, category prediction, elasticity, forecasts and recommendations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models.assortment import suggest_products
from tillhouse.models.categories import predict_categories
from tillhouse.models.elasticity import estimate_category_elasticity
from tillhouse.models.forecast import forecast_counts
from tillhouse.models.price_bands import refit_bands
from tillhouse.queries.sql_fragments import HAS_USABLE_PRICE
from tillhouse.sources.datasets import read_dataset


def fit_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the three price bands to observed sale prices."""
    return refit_bands(read_dataset(spark, data_dir, "sales_data"))


def predict_product_category(
    spark: SparkSession, data_dir: str, training_year: int = 2023
) -> DataFrame:
    """Predict each product name's category, training on one year and holding out the others."""
    sales = read_dataset(spark, data_dir, "sales_data")
    return predict_categories(sales, F.col("sale_date").startswith(str(training_year)))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percent change in units per sale for a 1% price increase, by category."""
    return estimate_category_elasticity(read_dataset(spark, data_dir, "sales_data"))


PRICE_ELASTICITY_SQL = f"""
    WITH kept AS (
        SELECT category, product_name, price, quantity,
            quantile_disc(price, 0.5) OVER (PARTITION BY category, product_name) AS usual
        FROM sales_data WHERE {HAS_USABLE_PRICE} AND quantity > 0
        QUALIFY price BETWEEN usual / 2 AND usual * 2
    )
    SELECT category, count(*) AS sale_count,
        sum(x * y) FILTER (varies) / sum(x * x) FILTER (varies) AS elasticity
    FROM (
        SELECT category, ln(price) - avg(ln(price)) OVER product AS x,
            ln(quantity) - avg(ln(quantity)) OVER product AS y,
            min(price) OVER product < max(price) OVER product AS varies
        FROM kept WINDOW product AS (PARTITION BY category, product_name)
    )
    GROUP BY category
"""


def forecast_daily_sales(
    spark: SparkSession, data_dir: str, last_training_day: date = date(2024, 12, 3)
) -> DataFrame:
    """Forecast daily sale counts per category four weeks ahead, alongside the actual counts."""
    return forecast_counts(
        read_dataset(spark, data_dir, "sales_data"), last_training_day
    )


def suggest_regional_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked recommendations of products that each region does not sell yet."""
    return suggest_products(read_dataset(spark, data_dir, "sales_data"))
