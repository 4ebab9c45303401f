"""Test approximate aggregations and samples against exact results."""

import bisect
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparison import run_sql
from tillhouse.queries import estimates
from tillhouse.queries.quality import sample_sales_per_pair
from tillhouse.queries.sql_fragments import DATED_SALES
from tillhouse.queries.statistics import preview_sales
from tillhouse.reports.estimates import find_frequent_products

parametrize_with_large_data = pytest.mark.parametrize(
    "data_dir", ["odd_dir", "empty_dir", "large_dir"], indirect=True
)


def query_exact_rows(query, data_dir):
    return run_sql(query, data_dir)[1]


def count_row_occurrences(rows):
    """Count occurrences of each row, treating NaN as equal to NaN and 0.0 as equal to -0.0."""
    return Counter(
        repr([x + 0.0 if isinstance(x, float) else x for x in row]) for row in rows
    )


@parametrize_with_large_data
def test_approx_distinct_products_is_within_five_percent(spark, data_dir):
    query = f"""
        SELECT category, period, count(*), count(DISTINCT product_name)
        FROM {DATED_SALES},
            unnest([strftime(sale_date, '%Y-%m'), strftime(sale_date, '%Y'), 'all']) periods(period)
        WHERE product_name IS NOT NULL GROUP BY category, period
    """
    expected = {row[:2]: row[2:] for row in query_exact_rows(query, data_dir)}
    actual = estimates.approx_distinct_products(spark, data_dir).collect()
    assert Counter(row[:2] for row in actual) == Counter(expected.keys())
    for category, period, sale_count, estimate in actual:
        exact_sales, exact_products = expected[category, period]
        assert sale_count == exact_sales
        assert estimate >= 1 and abs(estimate - exact_products) <= max(
            2, 0.05 * exact_products
        )


@parametrize_with_large_data
def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    query = """
        SELECT region, list_sort(list(price * quantity)) FROM sales_data
        WHERE isfinite(price * quantity) GROUP BY region
    """
    amounts_by_region = dict(query_exact_rows(query, data_dir))
    actual = estimates.approx_amount_quantiles(spark, data_dir).collect()
    assert Counter(row.region for row in actual) == Counter(amounts_by_region.keys())
    for region, count, *quantiles in actual:
        amounts = amounts_by_region[region]
        tolerance = 0.001 * count + 1
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            first = bisect.bisect_left(amounts, value) + 1
            last = bisect.bisect(amounts, value)
            assert (
                first <= last
                and first - tolerance <= probability * count <= last + tolerance
            )


def assert_frequent_items(actual_df, counts):
    total = sum(counts.values())
    estimated = dict(actual_df.collect())
    assert {
        name for name, count in counts.items() if count >= 0.005 * total
    } <= estimated.keys()
    for name, estimate in estimated.items():
        assert (
            counts[name] >= 0.004 * total
            and abs(estimate - counts[name]) <= 0.001 * total
        )


@parametrize_with_large_data
def test_approx_frequent_product_counts_are_within_tolerance(spark, data_dir):
    query = """
        SELECT product_name, count(*) FROM sales_data WHERE product_name IS NOT NULL GROUP BY ALL
    """
    assert_frequent_items(
        estimates.approx_frequent_products(spark, data_dir),
        dict(query_exact_rows(query, data_dir)),
    )


def test_finds_frequent_products_in_high_cardinality_data(spark):
    n = F.col("id")
    name = (
        F.when(n % 200 == 0, "just frequent")
        .when(n % 3 == 0, "")
        .when(n < 5900, "not quite")
        .otherwise(n.cast("string"))
    )
    df = spark.range(1_000_000, numPartitions=8).select(name.alias("product_name"))
    assert_frequent_items(
        find_frequent_products(df), Counter(df.toArrow()[0].to_pylist())
    )


def test_stratified_sample_returns_up_to_ten_rows_per_category_and_region(
    spark, data_dir
):
    sales = query_exact_rows("SELECT * FROM sales_data", data_dir)
    sizes = Counter((sale[2], sale[6]) for sale in sales)
    sample = sample_sales_per_pair(spark, data_dir).collect()
    assert count_row_occurrences(row[:7] for row in sample) <= count_row_occurrences(
        sales
    )

    row_numbers = defaultdict(list)
    for row in sorted(sample, key=lambda row: row.sample_no):
        assert row.pair_rows == sizes[row.category, row.region]
        row_numbers[row.category, row.region].append(row.sample_no)
    assert row_numbers == {
        key: list(range(1, min(size, 10) + 1)) for key, size in sizes.items()
    }


def test_preview_returns_up_to_ten_source_rows(spark, data_dir):
    sales = query_exact_rows("SELECT * FROM sales_data", data_dir)
    preview = preview_sales(spark, data_dir).collect()
    assert len(preview) == min(10, len(sales)) and count_row_occurrences(
        preview
    ) <= count_row_occurrences(sales)
