"""Refit the price bands to observed prices using k-means on log price."""

import itertools
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.functions.money import PRICE_BANDS, is_usable_price, price_band
from tillhouse.session import create_literal_df
from tillhouse.workspace import materialize, materialization_scope

MAX_ITERATIONS = 50

# A log price this close to the midpoint of two centroids is a tie and goes to the lower band.
_TIE_TOLERANCE = 1e-12


@materialization_scope()
def refit_bands(
    sales: DataFrame,
    bands: Mapping[str, float] = PRICE_BANDS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Starting from ``bands``, reassign each sale to the nearest centroid until convergence.

    Returns the sale count, price range and geometric mean price of each band; empty bands are
    dropped. ``sales`` is scanned once, and the iterations run over the distinct prices.
    """
    price_counts = materialize(
        sales.filter(is_usable_price(F.col("price"))).groupBy("price").count()
    )
    fitted = _summarize_bands(price_counts, price_band(F.col("price"), bands))
    for _ in range(max_iterations if fitted else 0):
        previous, fitted = fitted, _summarize_bands(price_counts, _nearest_band(fitted))
        if _get_band_sizes(fitted) == _get_band_sizes(previous):
            break
    return create_literal_df(
        sales.sparkSession,
        [
            (band.name, band.sales, band.low, band.high, math.exp(band.centre))
            for band in fitted
        ],
        "price_category string, sale_count long, min_price double, max_price double, "
        "typical_price double",
    )


def _summarize_bands(price_counts: DataFrame, band: Column) -> list[Row]:
    """Collect one summary row per non-empty band, in ascending price order."""
    summaries = price_counts.groupBy(band.alias("name")).agg(
        F.sum("count").alias("sales"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        (F.sum(F.log("price") * F.col("count")) / F.sum("count")).alias("centre"),
    )
    return sorted(summaries.collect(), key=lambda summary: summary.low)


def _nearest_band(bands: list[Row]) -> Column:
    lower_bounds = {bands[0].name: -math.inf}
    for lower, upper in itertools.pairwise(bands):
        lower_bounds[upper.name] = (lower.centre + upper.centre) / 2 + _TIE_TOLERANCE
    return price_band(F.log("price"), lower_bounds)


def _get_band_sizes(bands: list[Row]) -> list[tuple[str, int]]:
    """Return each band's name and sale count for the convergence check.

    Bands are contiguous price ranges, so unchanged sizes imply that no sale was reassigned.
    """
    return [(band.name, band.sales) for band in bands]
