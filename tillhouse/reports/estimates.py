"""Approximate aggregations using sketches: bounded-size summaries built per task and merged."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType

from tillhouse.functions.dates import parse_date_strict
from tillhouse.functions.money import is_finite, sale_amount
from tillhouse.schemas import build_schema
from tillhouse.session import override_session_conf
from tillhouse.sources.folders import read_folder, overwrite_folder
from tillhouse.sources.layouts import Layout

PRODUCT_SKETCHES = Layout(
    build_schema(
        category=StringType(),
        month=StringType(),
        sale_count=LongType(),
        sketch=BinaryType(),
    )
)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# Sketches a task may hold (64 MB) before falling back to sort-based aggregation; default is 128.
_SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}

# A quantile's rank error is roughly the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 10_000

# Enough counters to keep a frequent product's count error below 0.03% of all sales.
_PRODUCT_COUNTERS = 10_000

# Per-task sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def store_product_sketches(sales: DataFrame, sketch_dir: str) -> None:
    """Write the sale count and an HLL sketch of non-null product names per category and month."""
    # Hash the names first: the sketch ignores empty strings, which are valid names here.
    sketch = F.hll_sketch_agg(F.xxhash64("product_name"), _HLL_LG_CONFIG_K)
    sketches = (
        sales.filter(
            F.col("product_name").isNotNull()
            & parse_date_strict(F.col("sale_date")).isNotNull()
        )
        .groupBy("category", F.substring("sale_date", 1, len("yyyy-MM")).alias("month"))
        .agg(F.count("*").alias("sale_count"), sketch.alias("sketch"))
    )
    with override_session_conf(sales.sparkSession, _SKETCH_AGGREGATION_CONF):
        overwrite_folder(sketches, sketch_dir, PRODUCT_SKETCHES)


def distinct_products(spark: SparkSession, sketch_dir: str) -> DataFrame:
    """Estimate distinct products per category by month, year and ``all`` from stored sketches."""
    periods = F.array("month", F.substring("month", 1, len("yyyy")), F.lit("all"))
    return (
        read_folder(spark, sketch_dir, PRODUCT_SKETCHES)
        .withColumn("period", F.explode(periods))
        .groupBy("category", "period")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_products"),
        )
    )


def estimate_amount_quantiles(sales: DataFrame) -> DataFrame:
    """Compute the count and approximate ``QUANTILES`` of finite sale amounts per region."""
    estimates = F.percentile_approx(
        sale_amount(), list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        sales.filter(is_finite(sale_amount()))
        .groupBy("region")
        .agg(
            F.count("*").alias("amount_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_frequent_products(sales: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Estimate counts for products making up at least ``min_share`` of sales with a product name.

    Only fixed-size sketches are shuffled, regardless of product cardinality. The threshold is 10%
    below ``min_share`` so that an underestimated count does not exclude a frequent product.
    """
    threshold = 0.9 * min_share
    max_items_tracked = F.lit(max(_PRODUCT_COUNTERS, math.ceil(50 / min_share)))
    partial_sketches = (
        sales.filter(F.col("product_name").isNotNull())
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.count("*").alias("sales"),
            F.call_function(
                "approx_top_k_accumulate", "product_name", max_items_tracked
            ).alias("sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows; Spark cannot merge zero sketches.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("sales").alias("sales"),
        F.call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(math.ceil(2 / threshold))
    )
    return (
        merged_sketch.select(
            "sales", F.inline(top_k).alias("product_name", "estimated_count")
        )
        .filter(F.col("estimated_count") >= F.col("sales") * threshold)
        .drop("sales")
    )
