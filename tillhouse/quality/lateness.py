"""Measure late-arriving data in the feed to determine how long a period must stay open."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_date_strict
from tillhouse.operators.ordering import RunningAggregate, with_preceding_aggregates


def compute_lateness_by_region(feed: DataFrame) -> DataFrame:
    """Count late and out-of-order rows per region, with the maximum delay and lag.

    A row is late if it was sent after its sale date. It is out of order if any earlier arrival,
    from any region, has a later ``sent_at``.
    """
    delay = F.datediff(
        F.col("sent_at").cast("date"), parse_date_strict(F.col("sale_date"))
    )
    arrivals = with_preceding_aggregates(
        feed.select("feed_id", "sent_at", "region", delay.alias("delay_days")),
        ["feed_id"],
        newest_before=RunningAggregate(F.max, "sent_at"),
    )
    is_out_of_order = F.col("newest_before") > F.col("sent_at")
    lag = F.when(
        is_out_of_order, (F.col("newest_before") - F.col("sent_at")).cast("long")
    )
    return arrivals.groupBy("region").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("delay_days") > 0).alias("late_rows"),
        F.max("delay_days").alias("max_delay_days"),
        F.count_if(is_out_of_order).alias("out_of_order_rows"),
        F.zeroifnull(F.max(lag)).alias("max_lag_seconds"),
    )
