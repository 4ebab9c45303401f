"""Exact median prices per group, without loading all of a group's sales into one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.workspace import materialize

MAX_PRICES_PER_TASK = 1 << 22

# Resolutions of a coarse and a fine grid over log price. Positive doubles span about two million
# coarse cells, each with about two million fine cells, each with a few million doubles. Every step
# is therefore bounded to a few million rows per group, regardless of the price distribution.
_CELLS_PER_DOUBLING = (1 << 10, 1 << 31)


def compute_median_prices(
    histogram: DataFrame, keys: Sequence[str], max_prices: int = MAX_PRICES_PER_TASK
) -> DataFrame:
    """Compute each group's lower median (``median_price``) and sale count (``group_sales``).

    ``histogram`` has one row per group and distinct valid ``price``, with its ``sale_count``. It
    is read more than once, so it should be materialized. While any group has more than
    ``max_prices`` distinct prices, each group's price range is first narrowed around its median.
    """
    for cells_per_doubling in _CELLS_PER_DOUBLING:
        if (
            histogram.groupBy(*keys)
            .count()
            .filter(F.col("count") > max_prices)
            .isEmpty()
        ):
            break
        histogram = materialize(
            _clamp_to_median_cell(histogram, keys, cells_per_doubling)
        )
    median_rows = _select_median_rows(histogram, keys, "price")
    return median_rows.select(
        *keys, F.col("price").alias("median_price"), "group_sales"
    )


def _clamp_to_median_cell(
    histogram: DataFrame, keys: Sequence[str], cells_per_doubling: int
) -> DataFrame:
    """Clamp prices to the price range of the median's grid cell, which preserves the median."""
    cell = F.floor(F.log2("price") * cells_per_doubling).alias("cell")
    cells = histogram.groupBy(*keys, cell).agg(
        F.sum("sale_count").alias("sale_count"),
        F.min("price").alias("lowest"),
        F.max("price").alias("highest"),
    )
    bounds = _select_median_rows(cells, keys, "cell").select(*keys, "lowest", "highest")
    clamped = F.least(F.greatest("price", "lowest"), "highest").alias("price")
    return (
        join_lookup(histogram, bounds, keys)
        .groupBy(*keys, clamped)
        .agg(F.sum("sale_count").alias("sale_count"))
    )


def _select_median_rows(
    histogram: DataFrame, keys: Sequence[str], sort_key: str
) -> DataFrame:
    """Select the first row per group whose cumulative sale count reaches half the group total."""
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy(sort_key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_totals = histogram.withColumns(
        {
            "reached": F.sum("sale_count").over(running_window),
            "group_sales": F.sum("sale_count").over(group_window),
        }
    )
    cumulative = F.col("reached")
    total = F.col("group_sales")
    return with_totals.filter(
        (2 * cumulative >= total) & (2 * (cumulative - F.col("sale_count")) < total)
    )
