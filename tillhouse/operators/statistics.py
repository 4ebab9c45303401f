"""The three published statistics, all derived from the same additive totals.

Totals are counts and sums, so they can be rolled up across groups or batches. This lets the sales
job compute all three statistics in a single pass over the data.
Sums and averages ignore nulls, are null if there are no values, and are NaN if any value is NaN.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import round_to_cents, sale_amount

TOTAL_COLUMNS = (
    "sale_count",
    "quantity_sum",
    "price_count",
    "price_sum",
    "amount_count",
    "amount_sum",
)


def aggregate_totals(
    sales: DataFrame, *keys: str, **extra_aggregates: Column
) -> DataFrame:
    """Compute ``TOTAL_COLUMNS`` and any ``extra_aggregates`` for each group of sales."""
    return sales.groupBy(*keys).agg(
        F.count("*").alias("sale_count"),
        F.sum("quantity").alias("quantity_sum"),
        F.count("price").alias("price_count"),
        F.sum("price").alias("price_sum"),
        F.count(sale_amount()).alias("amount_count"),
        F.sum(sale_amount()).alias("amount_sum"),
        *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
    )


def roll_up(totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up totals to the coarser grain defined by ``keys``."""
    return totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS)
    )


def compute_category_stats(
    category_totals: DataFrame, ordered: bool = True
) -> DataFrame:
    """Compute sale count, quantity, average price and revenue, sorted by category by default.

    ``product_count`` counts sales rather than products; its published name is kept for consumers.
    """
    stats = category_totals.select(
        "category",
        F.col("sale_count").alias("product_count"),
        F.col("quantity_sum").alias("total_quantity"),
        round_to_cents(F.try_divide("price_sum", "price_count")).alias("avg_price"),
        _total_revenue(),
    )
    return stats.orderBy("category") if ordered else stats


def compute_region_stats(region_totals: DataFrame) -> DataFrame:
    """Compute sale count, revenue and average sale amount, sorted by region."""
    return region_totals.select(
        "region",
        "sale_count",
        _total_revenue(),
        round_to_cents(F.try_divide("amount_sum", "amount_count")).alias(
            "avg_sale_amount"
        ),
    ).orderBy("region")


def compute_pair_stats(pair_totals: DataFrame) -> DataFrame:
    """Compute sale count and revenue, sorted by category and then region."""
    stats = pair_totals.select("category", "region", "sale_count", _total_revenue())
    return stats.orderBy("category", "region")


def _total_revenue() -> Column:
    return round_to_cents(F.col("amount_sum")).alias("total_revenue")
