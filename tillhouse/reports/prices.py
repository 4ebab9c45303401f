"""Product price reports derived from sales: history, forward fill and outliers.

Sales are pre-aggregated to one row per product and day, or per product and price, before any
window function, so best-selling products do not cause data skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_date_strict
from tillhouse.functions.money import is_usable_price
from tillhouse.operators.enrich import filter_dated_sales, filter_priced_sales
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.medians import compute_median_prices
from tillhouse.operators.rankings import top_n_per_group
from tillhouse.workspace import materialize


def build_price_history(sales: DataFrame) -> DataFrame:
    """Return one row per product and run of consecutive selling days at the same price.

    The daily price is that day's most frequent price, or the lowest on ties. ``valid_to`` is the
    first day of the next period, and null for the current period.
    """
    price_counts = (
        filter_dated_sales(filter_priced_sales(sales))
        .groupBy("product_name", "sale_date", "price")
        .count()
    )
    daily_prices = top_n_per_group(
        price_counts, ["product_name", "sale_date"], [F.desc("count"), "price"]
    )

    product_window = Window.partitionBy("product_name")
    date_window = product_window.orderBy("sale_date")
    price_changes = daily_prices.withColumns(
        {
            "price_before": F.lag("price").over(date_window),
            "days_before": F.row_number().over(date_window) - 1,
            "all_days": F.count("*").over(product_window),
        }
    ).filter(~F.col("price").eqNullSafe(F.col("price_before")))
    period_end_index = F.coalesce(F.lead("days_before").over(date_window), "all_days")
    return price_changes.select(
        "product_name",
        F.col("sale_date").alias("valid_from"),
        F.lead("sale_date").over(date_window).alias("valid_to"),
        "price",
        (period_end_index - F.col("days_before")).alias("selling_days"),
    )


def forward_fill_prices(sales: DataFrame) -> DataFrame:
    """Return each unpriced sale with its product's latest daily maximum price as of the sale date.

    ``price_date`` and ``filled_price`` are null if there is no price on or before that date, or if
    the sale itself has no product name or no valid date.
    """
    price = F.col("price")
    daily_prices = (
        filter_dated_sales(sales.filter(F.col("product_name").isNotNull()))
        .groupBy("product_name", F.col("sale_date").alias("day"))
        .agg(
            F.max(F.when(is_usable_price(price), price)).alias("known"),
            F.bool_or(price.isNull()).alias("wanted"),
        )
    )
    running_window = Window.partitionBy("product_name").orderBy("day")
    priced_day = F.when(F.col("known").isNotNull(), F.col("day"))
    price_lookup = daily_prices.withColumns(
        {
            "price_date": F.max(priced_day).over(running_window),
            "filled_price": F.last("known", ignorenulls=True).over(running_window),
        }
    ).filter("wanted")

    unpriced_sales = sales.filter(price.isNull()).withColumn(
        "day", parse_date_strict(F.col("sale_date"))
    )
    return join_lookup(
        unpriced_sales, price_lookup, ["product_name", "day"], "left"
    ).select("id", "product_name", "sale_date", "price_date", "filled_price")


def find_price_outliers(
    sales: DataFrame, factor: float = 10, min_sales: int = 5
) -> DataFrame:
    """Return sales priced at least ``factor`` times above or below their product's exact median.

    Products with fewer than ``min_sales`` priced sales have no reliable baseline and are excluded.
    """
    candidates = filter_priced_sales(sales).select(
        "id", "product_name", "sale_date", "price"
    )
    histogram = materialize(
        candidates.groupBy("product_name", "price").agg(
            F.count("*").alias("sale_count")
        )
    )
    medians = compute_median_prices(histogram, ["product_name"])
    baseline_prices = medians.filter(F.col("group_sales") >= min_sales).drop(
        "group_sales"
    )
    ratio = F.col("price") / F.col("median_price")
    return (
        join_lookup(candidates, baseline_prices, ["product_name"])
        .filter((ratio >= factor) | (ratio <= 1 / factor))
        .withColumn("price_ratio", ratio)
    )
