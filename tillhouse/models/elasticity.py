"""Estimate the price elasticity of the quantity per sale."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.enrich import filter_priced_sales
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.medians import compute_median_prices
from tillhouse.workspace import materialize

_PRODUCT_KEYS = ("category", "product_name")


def estimate_category_elasticity(
    sales: DataFrame, max_price_factor: float = 2
) -> DataFrame:
    """Estimate the least-squares slope of log quantity on log price for each category.

    Each product has its own intercept (fixed effect), so only within-product price variation
    contributes, and the slope is null if no product has two distinct prices. Returned items are
    excluded, as are prices that differ from the product's median by more than a factor of
    ``max_price_factor``, which are treated as data entry errors.
    """
    histogram = materialize(
        filter_priced_sales(sales)
        .filter(F.col("quantity") > 0)
        .groupBy(*_PRODUCT_KEYS, "price")
        .agg(
            F.count("*").alias("sale_count"),
            F.avg(F.log("quantity")).alias("log_quantity"),
        )
    )
    price = F.col("price")
    median = F.col("median_price")
    inliers = join_lookup(
        histogram, compute_median_prices(histogram, _PRODUCT_KEYS), _PRODUCT_KEYS
    ).filter(price.between(median / max_price_factor, median * max_price_factor))
    # Centring on the median makes the log price exactly zero for a product with a single price.
    log_price = F.log(price / median)
    product_moments = inliers.groupBy(*_PRODUCT_KEYS).agg(
        F.sum("sale_count").alias("sale_count"),
        _co_moment(log_price, F.col("log_quantity")).alias("covariation"),
        _co_moment(log_price, log_price).alias("variation"),
    )
    return product_moments.groupBy("category").agg(
        F.sum("sale_count").alias("sale_count"),
        F.try_divide(F.sum("covariation"), F.sum("variation")).alias("elasticity"),
    )


def _co_moment(x: Column, y: Column) -> Column:
    """Build an aggregate summing ``(x - mean(x)) * (y - mean(y))``, weighted by ``sale_count``."""
    weight = F.col("sale_count")
    return F.sum(weight * x * y) - F.sum(weight * x) * F.sum(weight * y) / F.sum(weight)
