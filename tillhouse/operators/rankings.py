"""Top-N rankings. Each task keeps only its local top rows, which avoids a global sort.

Descending order puts NaN first and null last. Ties are broken by the remaining columns, so the
results are deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import sale_amount

DEFAULT_TOP_N = 5

# The category whose top sales are listed in the standard report.
FEATURED_CATEGORY = "Electronics"


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in the ``place`` column.

    For ``n`` below 1000 Spark applies the limit before the shuffle, so each input task shuffles at
    most ``n`` rows per group, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def top_sales_by_amount(
    sales: DataFrame, category: str = FEATURED_CATEGORY, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top ``n`` individual sales in ``category`` by amount."""
    amount = sale_amount().alias("total_sale_amount")
    return (
        sales.filter(F.col("category") == category)
        .select("product_name", "price", "quantity", amount, "region")
        .orderBy(
            F.desc("total_sale_amount"), "product_name", "region", "price", "quantity"
        )
        .limit(n)
    )


def product_totals(sales: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute unrounded revenue, quantity and any ``aggregates`` per product name and category."""
    return sales.groupBy("product_name", "category").agg(
        F.sum(sale_amount()).alias("total_revenue"),
        F.sum("quantity").alias("total_quantity"),
        *aggregates,
    )


def top_selling_products(products: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top ``n`` rows of a ``product_totals`` result by revenue."""
    return products.orderBy(F.desc("total_revenue"), "product_name", "category").limit(
        n
    )
