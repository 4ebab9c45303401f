"""Forecast daily sale counts per category.

The forecast is the product of three components:

* level: the category's average daily sales over the last four weeks;
* seasonal factor: the ratio of the forecast period to those four weeks, measured a year earlier.
  For low-volume categories it is shrunk towards the factor pooled across all categories;
* weekday factor: based on the weekday's historical share of all sales.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.enrich import filter_dated_sales
from tillhouse.operators.joins import join_lookup
from tillhouse.workspace import materialize

HORIZON_DAYS = 28

_LEVEL_DAYS = 28
_YEAR = timedelta(days=365)

# Prior-year sale count at which a category's own seasonal factor has the same weight as the
# pooled factor.
_SEASON_PRIOR_SALES = 200

# Pseudocount that shrinks the pooled factors towards 1 when history is short.
_NEUTRAL_SALES = 10


def forecast_counts(
    sales: DataFrame, last_training_day: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return forecast and actual daily sale counts per category after ``last_training_day``.

    Later sales are used only for ``actual_count``. Categories with no history get no forecast.
    """
    daily_counts = materialize(
        filter_dated_sales(sales).groupBy("category", "sale_date").count()
    )
    history = daily_counts.filter(F.col("sale_date") <= last_training_day)
    horizon_end = last_training_day + timedelta(days=horizon_days)

    recent_count = _trailing_sales_count(last_training_day, _LEVEL_DAYS)
    prior_year_base = _trailing_sales_count(last_training_day - _YEAR, _LEVEL_DAYS)
    prior_year_horizon = _trailing_sales_count(horizon_end - _YEAR, horizon_days) * (
        _LEVEL_DAYS / horizon_days
    )
    # For a new category, prior-year counts would reflect its launch rather than seasonality.
    has_full_history = F.min("sale_date") <= last_training_day - _YEAR - timedelta(
        days=_LEVEL_DAYS - 1
    )
    category_stats = history.groupBy("category").agg(
        (recent_count / _LEVEL_DAYS).alias("level"),
        F.when(has_full_history, prior_year_base).otherwise(0).alias("then"),
        F.when(has_full_history, prior_year_horizon).otherwise(0).alias("thereafter"),
    )
    pooled_factor = category_stats.agg(
        (F.sum("thereafter") + _NEUTRAL_SALES) / (F.sum("then") + _NEUTRAL_SALES)
    ).scalar()
    seasonal_factor = (F.col("thereafter") + pooled_factor * _SEASON_PRIOR_SALES) / (
        F.col("then") + _SEASON_PRIOR_SALES
    )

    horizon = F.sequence(
        F.lit(last_training_day + timedelta(days=1)), F.lit(horizon_end)
    )
    daily_levels = category_stats.select(
        "category",
        (F.col("level") * seasonal_factor).alias("level"),
        F.explode(horizon).alias("sale_date"),
    )
    weekday_factor = F.get(
        F.lit(_compute_weekday_factors(history)), F.weekday("sale_date")
    )
    return join_lookup(
        daily_levels, daily_counts, ["category", "sale_date"], "left"
    ).select(
        "category",
        "sale_date",
        F.zeroifnull("count").alias("actual_count"),
        (F.col("level") * weekday_factor).alias("forecast_count"),
    )


def _trailing_sales_count(end_date: date, window_days: int) -> Column:
    """Build an aggregate counting sales in the ``window_days`` days ending on ``end_date``."""
    in_window = F.col("sale_date").between(
        end_date - timedelta(days=window_days - 1), end_date
    )
    return F.sum(F.when(in_window, F.col("count")).otherwise(0))


def _compute_weekday_factors(history: DataFrame) -> list[float]:
    """Return the seven weekday factors, Monday first, normalized to a mean of 1."""
    weekday_counts = dict(
        history.groupBy(F.weekday("sale_date")).agg(F.sum("count")).collect()
    )
    smoothed_counts = [
        weekday_counts.get(weekday, 0) + _NEUTRAL_SALES for weekday in range(7)
    ]
    return [7 * count / sum(smoothed_counts) for count in smoothed_counts]
