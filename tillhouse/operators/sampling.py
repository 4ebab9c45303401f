"""Deterministic stratified sampling with a fixed sample size per group.

Randomness comes from hashing row values with the seed, so the sample is independent of storage
layout and partitioning. Each row gets a random arrival time (an exponential clock), and the
earliest arrivals form the sample. Interchangeable rows, such as duplicates, are collapsed into one
weighted row, because their first few arrival times can be generated from their count alone.

Sampling runs in two stages to avoid shuffling the full table. The first counts rows per hash
bucket and allocates the draws to buckets. The second reads only the selected buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.hashing import row_hash
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.rankings import top_n_per_group
from tillhouse.workspace import materialize

_BUCKETS = 1024


def sample_per_group(
    df: DataFrame, keys: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows per group without replacement; smaller groups are returned in full.

    Sampling is uniform, and duplicates count as separate rows. ``sample_no`` is the row's 1-based
    position in its group's sample, and ``group_rows`` is the group's total row count.
    """
    columns = df.columns
    bucket_keys = [*keys, "_bucket"]
    bucketed = df.withColumn(
        "_bucket", F.pmod(row_hash(columns, seed), F.lit(_BUCKETS))
    )

    bucket_counts = _count_row_copies(bucketed, bucket_keys).withColumn(
        "group_rows", F.sum("_size").over(Window.partitionBy(*keys))
    )
    quotas = (
        _sample_by_exponential_clocks(bucket_counts, keys, bucket_keys, size, seed)
        .groupBy(*bucket_keys, "group_rows")
        .agg(F.array_sort(F.collect_list("place")).alias("_sample_numbers"))
    )

    candidates = join_lookup(bucketed, materialize(quotas), bucket_keys)
    sampled = _sample_by_exponential_clocks(
        _count_row_copies(candidates, candidates.columns),
        bucket_keys,
        columns,
        size,
        seed,
    )
    sample_no = F.try_element_at("_sample_numbers", "place")
    return sampled.filter(sample_no.isNotNull()).select(
        *columns, sample_no.alias("sample_no"), "group_rows"
    )


def _count_row_copies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("_size"))


def _sample_by_exponential_clocks(
    weighted_rows: DataFrame,
    keys: Sequence[str],
    id_columns: Sequence[str],
    size: int,
    seed: int,
) -> DataFrame:
    """Return each group's first ``size`` arrivals, repeating a weighted row once per arrival."""

    def draw_interarrival_time(index: Column) -> Column:
        """Draw an exponential delay whose rate is the number of copies that have yet to arrive."""
        bits = F.shiftrightunsigned(F.xxhash64(row_hash(id_columns, seed), index), 11)
        return -F.log((bits + 1) / float(1 << 53)) / (F.col("_size") - index)

    earliest = top_n_per_group(
        weighted_rows, keys, [draw_interarrival_time(F.lit(0)), *id_columns], size
    )
    last_index = F.least("_size", F.lit(size)).cast("int") - 1
    arrivals = earliest.withColumn("_ring", F.explode(F.sequence(F.lit(0), last_index)))
    arrival_window = Window.partitionBy(*keys, "place").orderBy("_ring")
    arrival_times = arrivals.withColumn(
        "_time", F.sum(draw_interarrival_time(F.col("_ring"))).over(arrival_window)
    )
    return top_n_per_group(arrival_times, keys, ["_time", "place", "_ring"], size)
