"""Sketch-based approximate aggregates, for when exact computation is too expensive."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports import estimates
from tillhouse.sources.datasets import read_dataset
from tillhouse.workspace import Workspace


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per category and month; estimate distinct products by month, year and overall."""
    sketch_dir = Workspace(spark, "sketches").root
    estimates.store_product_sketches(
        read_dataset(spark, data_dir, "sales_data"), sketch_dir
    )
    return estimates.distinct_products(spark, sketch_dir)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the 90th and 99th percentiles of sale amounts per region."""
    return estimates.estimate_amount_quantiles(
        read_dataset(spark, data_dir, "sales_data")
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that account for at least 0.5% of sales, with their estimated counts."""
    return estimates.find_frequent_products(read_dataset(spark, data_dir, "sales_data"))
