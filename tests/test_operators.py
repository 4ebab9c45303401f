"""Test the shared operators against Python reference implementations."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.builders import Sale, create_feed_df, create_sales_df, make_feed_row
from tests.comparison import assert_rows
from tillhouse import schemas
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import join_likely_outlets, join_lookup, combine_counts
from tillhouse.operators.medians import compute_median_prices
from tillhouse.operators.ordering import (
    RunningAggregate,
    sort_skewed_rows,
    with_preceding_aggregates,
)
from tillhouse.operators.sampling import sample_per_group
from tillhouse.operators.versions import upsert_versions, get_latest_versions
from tillhouse.session import create_literal_df, override_session_conf


def reference_connected_components(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]


def test_connected_components_resolve_long_chains_and_large_stars_across_tasks(spark):
    rng = random.Random(2)
    chain = rng.sample([f"chain {n}" for n in range(400)], 400)
    edges = [
        *itertools.pairwise(chain),
        *(("hub", f"{prefix} {n}") for prefix in "az" for n in range(100)),
        *((f"n{rng.randrange(150)}", f"n{rng.randrange(150)}") for _ in range(90)),
        ("alone", "alone"),
        ("\uff21", "\U0001f9f8"),
    ]
    # Tiny Arrow batches prevent a single task from resolving the whole graph.
    with override_session_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    ):
        result_df = find_connected_components(
            create_literal_df(spark, edges, "one string, other string")
        )
    assert_rows(result_df, reference_connected_components(edges))


@pytest.mark.parametrize("max_prices", [1000, 5])
def test_medians_are_exact_regardless_of_max_prices(spark, max_prices):
    rng = random.Random(3)
    prices = {
        "spread": [round(rng.lognormvariate(3, 2), 2) + 0.01 for _ in range(300)],
        "crowded": [1 + rng.randrange(200) * 1e-13 for _ in range(301)],
        "extreme": [5e-324, 1e-300, 1e300, 1.7e308],
        None: [7.0],
    }
    rows = [
        (key, *price_and_count)
        for key in prices
        for price_and_count in Counter(prices[key]).items()
    ]
    histogram_df = create_literal_df(
        spark, rows, "key string, price double, sale_count long"
    )
    expected = [
        (key, statistics.median_low(values), len(values))
        for key, values in prices.items()
    ]
    actual = compute_median_prices(histogram_df, ["key"], max_prices).collect()
    assert set(map(tuple, actual)) == set(expected)


def test_running_aggregates_span_range_partitions(spark):
    values = random.Random(4).choices([None, *range(-50, 50)], k=200)
    df = create_literal_df(spark, enumerate(values), "place long, value long")
    with override_session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = with_preceding_aggregates(
            df,
            ["place"],
            total=RunningAggregate(F.sum, "value"),
            top=RunningAggregate(F.max, "value"),
        )

    def build_expected_row(index):
        preceding = [value for value in values[:index] if value is not None]
        return (
            index,
            values[index],
            sum(preceding) if preceding else None,
            max(preceding, default=None),
        )

    assert_rows(result_df, map(build_expected_row, range(200)))


def test_sort_splits_hot_key_across_partitions(spark):
    key = (
        F.when(F.col("id") % 2 == 0, 2000)
        .when(F.col("id") > 10, F.col("id"))
        .alias("key")
    )
    sorted_df = sort_skewed_rows(
        spark.range(4000, numPartitions=8).select(key), "key", ranges=8
    )
    rows = sorted_df.withColumn("task", F.spark_partition_id()).collect()
    keys = [-1 if row.key is None else row.key for row in rows]
    assert len(keys) == 4000 and keys == sorted(keys)
    assert max(Counter(row.task for row in rows).values()) < 1000


def test_join_lookup_is_null_safe(spark):
    df = create_literal_df(spark, [(None,), ("",), ("a",)], "key string")
    lookup_df = create_literal_df(spark, [(None, 1), ("", 2)], "key string, found int")
    assert_rows(
        join_lookup(df, lookup_df, ["key"], "left"), [(None, 1), ("", 2), ("a", None)]
    )


def test_combine_counts_fills_missing_counts_with_zero(spark):
    left_df = create_literal_df(spark, [(None, 1), ("a", 2)], "key string, before long")
    right_df = create_literal_df(spark, [(None, 3), ("b", 4)], "key string, after long")
    assert_rows(
        combine_counts([left_df, right_df], ["key"]),
        [(None, 1, 3), ("a", 2, 0), ("b", 0, 4)],
    )


def test_join_likely_outlets_has_full_recall_and_bounded_false_positives(spark):
    sizes = [1, 1, 2, 3, 7, 49, 64, 385, 512]
    shares = {outlet: size / sum(sizes) for outlet, size in enumerate(sizes)}
    demands = [1, 2, 3, 16, 20, 21, 147, 512, 1023, 1024]
    pairs_df = join_likely_outlets(
        create_literal_df(spark, [(demand,) for demand in demands], "demand long"),
        create_literal_df(spark, shares.items(), "outlet long, share double"),
        min_expected=1,
    )
    pair_counts = Counter((row.demand, row.outlet) for row in pairs_df.collect())

    def get_qualifying_pairs(threshold):
        return {
            (d, outlet)
            for d in demands
            for outlet in shares
            if d * shares[outlet] >= threshold
        }

    assert get_qualifying_pairs(1) <= pair_counts.keys() <= get_qualifying_pairs(0.49)
    assert set(pair_counts.values()) == {1}


def test_upsert_replaces_all_rows_for_id_with_latest_version(spark):
    existing = [Sale(1), Sale(1, price=11.0), Sale(2), Sale(2), Sale(None)]
    latest = Sale(1, None, None, None, None, None, None)
    feed = [
        make_feed_row(Sale(1, price=20.0), feed_id=1, minute=5),
        make_feed_row(latest, feed_id=2, minute=5),
        make_feed_row(Sale(1, price=30.0), feed_id=3, minute=4),
        make_feed_row(Sale(3), feed_id=4),
        make_feed_row(Sale(None, price=40.0), feed_id=5),
    ]
    merged_df = upsert_versions(
        create_sales_df(spark, existing),
        get_latest_versions(create_feed_df(spark, feed)),
    )
    assert_rows(merged_df, [latest, Sale(2), Sale(2), Sale(None), Sale(3)])


def test_sample_depends_on_seed_but_not_partitioning(spark):
    sales_df = create_sales_df(spark, [Sale(n, region=f"r{n % 2}") for n in range(300)])

    def draw_sample(df, seed):
        return sorted(
            sample_per_group(df, schemas.CATEGORY_REGION_COLUMNS, 5, seed).collect()
        )

    assert (
        draw_sample(sales_df, 1)
        == draw_sample(sales_df.repartition(3), 1)
        != draw_sample(sales_df, 2)
    )


def test_sampling_is_uniform_and_counts_duplicates_separately(spark):
    num_groups = 2000
    sample_size = 3
    values = [0] * 6 + [1] * 2 + [2, 3]
    df = spark.range(num_groups).select("id", F.explode(F.lit(values)).alias("value"))
    samples = defaultdict(list)
    for row in sample_per_group(df, ["id"], sample_size).collect():
        samples[row.sample_no].append(row.value)

    assert sorted(samples) == [1, 2, 3] and all(
        len(sample) == num_groups for sample in samples.values()
    )
    for sample, value in itertools.product(samples.values(), set(values)):
        probability = values.count(value) / len(values)
        stddev = math.sqrt(num_groups * probability * (1 - probability))
        assert abs(sample.count(value) - num_groups * probability) < 4 * stddev
