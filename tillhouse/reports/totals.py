"""Sales aggregates by category, region and price band."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    finite_sum,
    round_to_cents,
    price_band,
    revenue,
    sale_amount,
    units_sold,
)
from tillhouse.operators.joins import union_all
from tillhouse.session import create_literal_df

# Cube level names, indexed by Spark's grouping id.
_GROUPING_LEVELS = ["pair", "category", "region", "total"]


def cube(sales: DataFrame) -> DataFrame:
    """Compute sale count, units, distinct products and revenue over a category/region cube.

    Sales are pre-aggregated by category, region and product, so only the aggregated rows are
    expanded into the four grouping sets. The grand total row is returned even for empty input.
    """
    product_totals = sales.groupBy("category", "region", "product_name").agg(
        F.count("*").alias("sales"),
        units_sold().alias("units"),
        finite_sum(sale_amount()).alias("amount"),
    )
    zero_row = create_literal_df(
        sales.sparkSession, [(0, 0, 0.0)], "sales long, units long, amount double"
    )
    cube_df = (
        union_all([product_totals, zero_row])
        .cube("category", "region")
        .agg(
            F.get(F.lit(_GROUPING_LEVELS), F.grouping_id().cast("int")).alias("level"),
            F.sum("sales").alias("sale_count"),
            F.sum("units").alias("total_quantity"),
            F.count_distinct("product_name").alias("distinct_products"),
            round_to_cents(F.sum("amount")).alias("revenue"),
        )
    )
    return cube_df.filter(
        (F.col("sale_count") > 0) | (F.col("level") == "total")
    ).select("level", *(name for name in cube_df.columns if name != "level"))


def compute_price_band_distribution(sales: DataFrame) -> DataFrame:
    """Compute the distribution of each category's sales and revenue across price bands.

    ``unpriced_count`` counts the sales assigned to a band only because their price is null or NaN.
    """
    price = F.col("price")
    band_totals = sales.groupBy(
        "category", price_band(price).alias("price_category")
    ).agg(
        F.count("*").alias("sale_count"),
        F.count_if(price.isNull() | price.isNaN()).alias("unpriced_count"),
        revenue().alias("revenue"),
    )
    sale_share = F.col("sale_count") / F.sum("sale_count").over(
        Window.partitionBy("category")
    )
    return band_totals.withColumn("sale_share", sale_share).select(
        "category",
        "price_category",
        "sale_count",
        "unpriced_count",
        "sale_share",
        "revenue",
    )
