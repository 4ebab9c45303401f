"""Suggest products that are likely to sell in regions that do not carry them yet.

Products are segmented by category and price band, and the model learns each region's share of a
segment's demand. A product's demand is its observed sales, extrapolated to the regions where it
is not sold. Multiplying demand by a region's share gives the expected number of sales in that
region over a period of the same length as the input.

Spellings are normalized first. Otherwise one shop's spelling variant of a best seller would look
like a product that is missing from every other region.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import price_band
from tillhouse.functions.text import is_blank
from tillhouse.operators.joins import join_likely_outlets, join_lookup
from tillhouse.operators.ordering import RunningAggregate, with_preceding_aggregates
from tillhouse.quality.repairs import normalize_spellings
from tillhouse.workspace import materialize

# Sale count at which a product reaches half of the maximum weight within its segment.
_HALF_WEIGHT_SALES = 20


def suggest_products(sales: DataFrame, min_chance: float = 0.5) -> DataFrame:
    """Return each region's unsold products that meet ``min_chance``, ranked by expected sales.

    ``sale_chance`` is the probability of at least one sale under a Poisson model with the expected
    rate. A product is only joined to regions whose share could be enough to reach ``min_chance``.
    """
    if not 0 < min_chance < 1:
        raise ValueError("min_chance must lie between 0 and 1")
    segment = F.struct("category", price_band(F.col("price")).alias("price_category"))
    sale_counts = materialize(
        sales.filter(~is_blank(F.col("product_name")) & ~is_blank(F.col("region")))
        .groupBy("product_name", "region", segment.alias("segment"))
        .agg(F.count("*").alias("sales"))
    )
    normalized = normalize_spellings(
        sale_counts, ["product_name", "region"], weight=F.col("sales")
    )
    regional_sales = materialize(_aggregate_regional_sales(normalized))
    shares = materialize(_compute_regional_shares(regional_sales))

    expected = F.col("demand") * F.col("share")
    suggestions = (
        join_likely_outlets(
            _estimate_demand(regional_sales, shares),
            shares,
            -math.log1p(-min_chance),
            "segment",
        )
        .withColumns({"expected_sales": expected, "sale_chance": -F.expm1(-expected)})
        .filter(F.col("sale_chance") >= min_chance)
        .join(regional_sales, ["product_name", "region"], "left_anti")
    )
    return _rank_suggestions(materialize(suggestions)).select(
        "region", "place", "product_name", "segment.*", "expected_sales", "sale_chance"
    )


def _aggregate_regional_sales(sale_counts: DataFrame) -> DataFrame:
    """Sum sales by product and region, adding each product's most frequent segment and total."""
    products = (
        sale_counts.groupBy("product_name", "segment")
        .agg(F.sum("sales").alias("sales"))
        .groupBy("product_name")
        .agg(
            F.max(F.struct("sales", "segment"))["segment"].alias("segment"),
            F.sum("sales").alias("product_sales"),
        )
    )
    regional_sales = sale_counts.groupBy("product_name", "region").agg(
        F.sum("sales").alias("sales")
    )
    return join_lookup(regional_sales, products, ["product_name"])


def _compute_regional_shares(regional_sales: DataFrame) -> DataFrame:
    """Compute the product count and weighted mean sales share per segment and region."""
    weighted_share = F.col("sales") / (F.col("product_sales") + _HALF_WEIGHT_SALES)
    region_totals = regional_sales.groupBy("segment", "region").agg(
        F.sum(weighted_share).alias("votes"), F.count("*").alias("products_sold")
    )
    segment_totals = regional_sales.groupBy("segment").agg(
        F.sum(weighted_share).alias("all_votes")
    )
    return join_lookup(region_totals, segment_totals, ["segment"]).select(
        "segment",
        "region",
        "products_sold",
        (F.col("votes") / F.col("all_votes")).alias("share"),
    )


def _estimate_demand(regional_sales: DataFrame, shares: DataFrame) -> DataFrame:
    """Estimate each product's total sales if it were sold in every region."""
    # A region is only observed once it has a sale, so exclude that first sale when extrapolating.
    extrapolated = F.sum(F.col("sales") - 1) / F.sum("share")
    # Six decimals are enough, and rounding stops summation order from breaking ties.
    demand = F.round(F.greatest(extrapolated, F.sum("sales")), 6)
    with_shares = join_lookup(regional_sales, shares, ["segment", "region"])
    return with_shares.groupBy("product_name", "segment").agg(demand.alias("demand"))


def _rank_suggestions(suggestions: DataFrame) -> DataFrame:
    """Rank each region's suggestions, best first, without sorting a whole region in one task."""
    ranked = with_preceding_aggregates(
        suggestions.withColumn("one", F.lit(1)),
        ["region", F.desc("expected_sales"), "product_name"],
        ahead=RunningAggregate(F.sum, "one"),
    ).fillna(0, ["ahead"])
    region_offsets = ranked.groupBy("region").agg(
        F.min("ahead").alias("in_earlier_regions")
    )
    rank = F.col("ahead") - F.col("in_earlier_regions") + 1
    return join_lookup(ranked, region_offsets, ["region"]).withColumn("place", rank)
