"""Row-level transformations on sales. None of them triggers a shuffle."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_date_strict
from tillhouse.functions.money import (
    PRICE_BANDS,
    is_usable_price,
    price_band,
    sale_amount,
)


def enrich(sales: DataFrame, bands: Mapping[str, float] = PRICE_BANDS) -> DataFrame:
    """Parse each sale's date and add its amount and price band. No rows are dropped."""
    return sales.withColumns(
        {
            "sale_date": parse_date_strict(F.col("sale_date")),
            "total_sale_amount": sale_amount(),
            "price_category": price_band(F.col("price"), bands),
        }
    )


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    """Return the sales that have a valid date, with ``sale_date`` parsed."""
    raw_date = F.col("sale_date")
    # Filtering first validates the format once per row; a pushed-down filter would do it twice.
    return sales.filter(parse_date_strict(raw_date).isNotNull()).withColumn(
        "sale_date", raw_date.try_cast("date")
    )


def filter_priced_sales(sales: DataFrame) -> DataFrame:
    """Return the sales that have a non-null product name and a finite, positive price."""
    return sales.filter(
        F.col("product_name").isNotNull() & is_usable_price(F.col("price"))
    )


def as_monthly_rows(sales: DataFrame) -> DataFrame:
    """Project sales to the monthly table schema. Year and month are null without a valid date."""
    parsed_date = parse_date_strict(F.col("sale_date"))
    return sales.select(
        "id",
        F.col("product_name").alias("product"),
        sale_amount().alias("amount"),
        "sale_date",
        F.year(parsed_date).alias("year"),
        F.month(parsed_date).alias("month"),
    )
