"""Revenue trends, computed from sales with a valid date.

Window functions run over daily or monthly aggregates, so window size is bounded by the date range
rather than the number of sales.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import to_month_index
from tillhouse.functions.money import finite_sum, round_to_cents, revenue, sale_amount
from tillhouse.operators.enrich import filter_dated_sales
from tillhouse.operators.joins import join_lookup, union_all
from tillhouse.operators.versions import get_latest_versions


def compute_category_growth(sales: DataFrame) -> DataFrame:
    """Compute monthly revenue per category with month-over-month and year-over-year ratios.

    A ratio is null if the calendar month it compares against has no positive revenue.
    """
    monthly_totals = (
        filter_dated_sales(sales)
        .groupBy("category", _month_start())
        .agg(F.count("*").alias("sale_count"), revenue().alias("revenue"))
    )
    month_window = Window.partitionBy("category").orderBy(
        to_month_index(F.col("month_start"))
    )

    def growth_ratio(lag_months: int) -> Column:
        prior_revenue = F.max("revenue").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return F.when(prior_revenue > 0, F.try_divide("revenue", prior_revenue))

    return monthly_totals.withColumns(
        {"month_ratio": growth_ratio(1), "year_ratio": growth_ratio(12)}
    )


def compute_region_trend(sales: DataFrame) -> DataFrame:
    """Compute daily revenue per region with rolling 7-calendar-day and year-to-date totals."""
    daily_totals = (
        filter_dated_sales(sales)
        .groupBy("region", "sale_date")
        .agg(
            F.count("*").alias("sale_count"), finite_sum(sale_amount()).alias("amount")
        )
    )
    rolling_window = (
        Window.partitionBy("region")
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("region", F.year("sale_date")).orderBy("sale_date")
    return daily_totals.select(
        "region",
        "sale_date",
        "sale_count",
        round_to_cents(F.col("amount")).alias("revenue"),
        round_to_cents(F.sum("amount").over(rolling_window)).alias("revenue_7d"),
        round_to_cents(F.sum("amount").over(ytd_window)).alias("revenue_ytd"),
    )


def compute_restatement(sales: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute monthly sale count and revenue per region before and after the feed's corrections.

    Each row is flagged as counting toward the before totals, the after totals or both, so
    ``sales`` is scanned only once.
    """
    required_columns = ["id", "region", "sale_date", "price", "quantity"]
    corrections = get_latest_versions(
        feed.select(*required_columns, "sent_at", "feed_id")
    )
    replaced_ids = corrections.select("id", F.lit(True).alias("replaced"))
    published = join_lookup(
        filter_dated_sales(sales.select(required_columns)), replaced_ids, ["id"], "left"
    )
    combined = union_all(
        [
            published.withColumn("published", F.lit(True)),
            filter_dated_sales(corrections),
        ]
    )

    is_published = F.col("published").isNotNull()
    is_current = F.col("replaced").isNull()
    return combined.groupBy(_month_start(), "region").agg(
        F.count_if(is_published).alias("count_before"),
        F.count_if(is_current).alias("count_after"),
        round_to_cents(finite_sum(F.when(is_published, sale_amount()))).alias(
            "revenue_before"
        ),
        round_to_cents(finite_sum(F.when(is_current, sale_amount()))).alias(
            "revenue_after"
        ),
    )


def _month_start() -> Column:
    return F.trunc("sale_date", "month").alias("month_start")
