"""Test that incrementally maintained statistics match a full recomputation."""

import math

import pytest

from tests.builders import (
    Sale,
    InjectedFailure,
    create_feed_df,
    local_path,
    create_sales_df,
    make_feed_row,
    inject_failure,
)
from tests.comparison import assert_rows
from tillhouse.plans.incremental_stats import IncrementalCategoryStats
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.streaming.inputs import split_feed_into_batches


@pytest.fixture
def open_stats(spark, workspace):
    return lambda: IncrementalCategoryStats(
        spark, workspace.table("ledger"), workspace.path("s")
    )


def test_corrections_retract_nan_infinite_and_extreme_values(spark, open_stats):
    bad_prices = {2: math.nan, 3: math.inf, 4: 1e300}
    sales = [Sale(1, price=0.25), Sale(5, category="Gone"), Sale(6, category="Counted")]
    stats = open_stats()
    stats.start(
        create_sales_df(
            spark, sales + [Sale(n, price=price) for n, price in bad_prices.items()]
        )
    )
    assert math.isnan(stats.read().filter("category = 'Kitchen'").first().total_revenue)

    corrected = [
        Sale(2),
        Sale(3),
        Sale(4),
        Sale(5),
        Sale(6, None, "Counted", None, None),
    ]
    stats.apply(
        create_feed_df(
            spark, [make_feed_row(sale, n) for n, sale in enumerate(corrected)]
        )
    )
    assert_rows(
        stats.read(), [("Counted", 1, None, None, None), ("Kitchen", 5, 5, 8.05, 40.25)]
    )


def test_failed_replayed_and_stale_batches_leave_stats_unchanged(spark, open_stats):
    open_stats().start(create_sales_df(spark, [Sale(1), Sale(1)]))
    latest_df = create_feed_df(
        spark, [make_feed_row(Sale(1, price=30.0), feed_id=1, minute=9)]
    )
    stale_df = create_feed_df(
        spark, [make_feed_row(Sale(1, price=70.0), feed_id=2, minute=1)]
    )

    with pytest.raises(InjectedFailure), inject_failure(KeyedTable, "replace"):
        open_stats().apply(latest_df)
    assert_rows(open_stats().read(), [("Kitchen", 2, 2, 10.0, 20.0)])

    for batch_df in (latest_df, latest_df, stale_df):
        open_stats().apply(batch_df)
        assert_rows(open_stats().read(), [("Kitchen", 1, 1, 30.0, 30.0)])


def test_small_batch_reads_only_affected_ledger_partitions(
    spark, workspace, open_stats
):
    open_stats().start(
        create_sales_df(spark, [Sale(n) for n in range(39)]), id_ranges=4
    )
    pruned_files = list(
        local_path(workspace.path("s")).glob("ledger/*/id_range=[013]/*.parquet")
    )
    for file in pruned_files:
        file.write_text("Spoiled for the test, so that opening it fails.")
    open_stats().apply(create_feed_df(spark, [make_feed_row(Sale(25, price=49.0), 1)]))
    assert len(pruned_files) == 3
    assert_rows(open_stats().read(), [("Kitchen", 39, 39, 11.0, 429.0)])


def test_apply_raises_if_stats_are_not_initialized(spark, open_stats):
    with pytest.raises(RuntimeError, match="started"):
        open_stats().apply(create_feed_df(spark, []))


@pytest.mark.parametrize(("rows", "count"), [(0, 3), (1, 3), (10, 1), (10, 4)])
def test_batches_contain_each_feed_row_once_and_in_order(spark, rows, count):
    feed_ids = [n**3 - 5 for n in range(rows)]
    batches = split_feed_into_batches(
        create_feed_df(spark, [make_feed_row(Sale(), n) for n in feed_ids]), count
    )
    ids_per_batch = [
        sorted(row.feed_id for row in batch_df.collect()) for batch_df in batches
    ]
    assert len(batches) <= count and sum(ids_per_batch, []) == feed_ids
