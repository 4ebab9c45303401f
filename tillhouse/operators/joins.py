"""Joins that tolerate skewed keys."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    # Chaining the unions one at a time would make Spark re-analyse the growing plan at each step.
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def combine_counts(count_dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Sum the count columns of several DataFrames by key, filling missing counts with zero."""
    combined = union_all(count_dfs)
    count_columns = [name for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns)
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on ``keys`` that is eligible for Spark's skew join optimization.

    Spark broadcasts ``lookup`` if it is small enough. Otherwise it splits skewed partitions of
    ``df`` across tasks, but only if both sides come directly from a shuffle. A lookup that was
    just aggregated by the join keys would skip its shuffle and disable the optimization;
    null-safe keys force that shuffle.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_likely_outlets(
    items: DataFrame, outlets: DataFrame, min_expected: float, *keys: str
) -> DataFrame:
    """Join items to candidate outlets where expected sales are roughly ``min_expected`` or more.

    Expected sales are the item's ``demand`` times the outlet's ``share`` (between 0 and 1).
    Outlets are bucketed by ``floor(log2(share))``, and each item is joined only to the buckets
    that can reach the threshold. The result contains every qualifying pair plus false positives
    down to half the threshold, so callers must apply their own exact filter. Because shares sum
    to 1, an item matches at most about ``2 * demand / min_expected`` outlets. ``keys`` are
    additional join keys.
    """
    # The tolerance stops floating-point error from dropping pairs exactly at the threshold.
    min_share = F.lit(min_expected * (1 - 1e-9)) / F.col("demand")
    item_buckets = items.filter(min_share <= 1).withColumn(
        "_share_class", F.explode(F.sequence(_share_class(min_share), F.lit(0)))
    )
    outlet_buckets = outlets.withColumn("_share_class", _share_class(F.col("share")))
    return join_lookup(item_buckets, outlet_buckets, [*keys, "_share_class"]).drop(
        "_share_class"
    )


def _share_class(share: Column) -> Column:
    return F.floor(F.log2(share))
