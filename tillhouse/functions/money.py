"""Column expressions for prices, amounts and revenue."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive lower bound of each price band, in ascending order.
PRICE_BANDS = {"Cheap": -math.inf, "Medium": 100.0, "Expensive": 500.0}


def sale_amount() -> Column:
    """Return price times quantity, unrounded, or null if either is null."""
    return F.col("price") * F.col("quantity")


def price_band(price: Column, bands: Mapping[str, float] = PRICE_BANDS) -> Column:
    """Return the name of the highest band whose lower bound is at most ``price``.

    A null price defaults to the lowest band. NaN falls into the highest, because Spark orders it
    above every number.
    """
    lowest_band, *higher_bands = sorted(bands, key=bands.get)
    band = F.lit(lowest_band)
    for name in higher_bands:
        band = F.when(price >= bands[name], name).otherwise(band)
    return band


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < math.inf


def is_usable_price(price: Column) -> Column:
    """Check that ``price`` is finite and positive, in a form that supports predicate pushdown."""
    return (price > 0) & (price < math.inf)


def finite_sum(value: Column) -> Column:
    """Sum the finite values, returning zero if there are none."""
    return F.coalesce(F.sum(F.when(is_finite(value), value)), F.lit(0.0))


def round_to_cents(value: Column) -> Column:
    """Round ``value`` to the nearest cent, with ties rounded away from zero."""
    return F.round(value, 2)


def revenue() -> Column:
    """Sum revenue for reports, rounded to cents. NaN and infinite amounts are ignored."""
    return round_to_cents(finite_sum(sale_amount()))


def units_sold() -> Column:
    """Sum the non-null quantities, returning zero if there are none."""
    return F.coalesce(F.sum("quantity"), F.lit(0))
