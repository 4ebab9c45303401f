"""Test edge cases of the reports and quality checks against hand-calculated results."""

import math
from datetime import date, timedelta

import pytest

from tests.builders import FEED_START, Sale, make_feed_row
from tests.comparison import assert_rows
from tests.odd_data import HEADER, build_line_rows, write_datasets
from tillhouse.queries import corrections, loads, quality, repairs, reports


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **datasets: query(spark, write_datasets(tmp_path, datasets))


def make_sale(sale_date: str, price: float | None = 10.0, **overrides) -> Sale:
    return Sale(sale_date=sale_date, price=price, **overrides)


def test_lateness_is_measured_against_entire_feed(run):
    feed = [
        make_feed_row(make_sale("2024-12-30"), feed_id=1, minute=10),
        make_feed_row(make_sale("2025-01-01"), feed_id=2, minute=10),
        make_feed_row(make_sale("2025-01-03", region="South"), feed_id=3, minute=8.51),
        make_feed_row(make_sale("soon", region=None), feed_id=4, minute=11),
    ]
    expected = [
        ("North", 2, 1, 2, 0, 0),
        ("South", 1, 0, -2, 1, 89),
        (None, 1, 0, None, 0, 0),
    ]
    assert_rows(run(quality.feed_lateness, sales_feed=feed), expected)


def test_abc_class_changes_when_preceding_cumulative_share_reaches_threshold(run):
    revenues = {"a": 80.0, "b": 15.0, "c": 2.5, "C": 2.5, "none": 0.0, None: 7.0}
    sales = [Sale(product_name=name, price=price) for name, price in revenues.items()]
    actual_df = run(reports.product_abc_classes, sales_data=sales).drop("revenue")
    expected = [
        ("a", 1, 0.8, "A"),
        ("b", 2, 0.95, "B"),
        ("C", 3, 0.975, "C"),
        ("c", 4, 1.0, "C"),
    ]
    assert_rows(actual_df, expected)


def test_price_history_spans_gaps_and_breaks_ties_by_lowest_price(run):
    prices = [(1, 5.0), (4, 5.0), (4, 6.0), (5, 6.0), (6, 0.0), (7, 5.0)]
    sales = [make_sale(f"2024-01-0{day}", price) for day, price in prices]
    jan_1, jan_5, jan_7 = (date(2024, 1, day) for day in (1, 5, 7))
    actual_df = run(reports.product_price_history, sales_data=sales).drop(
        "product_name"
    )
    assert_rows(
        actual_df,
        [(jan_1, jan_5, 5.0, 2), (jan_5, jan_7, 6.0, 1), (jan_7, None, 5.0, 1)],
    )


def test_forward_fills_missing_price_with_max_of_latest_priced_day(run):
    priced_sales = [
        make_sale("2024-01-02", 4.0),
        make_sale("2024-01-02", 6.0),
        make_sale("2024-01-03", -1.0),
    ]
    days = ["2024-01-01", "2024-01-02", "2024-01-04", "2024-1-4"]
    sales = priced_sales + [make_sale(day, None, id=n) for n, day in enumerate(days)]
    actual_df = run(reports.fill_missing_prices, sales_data=sales).drop(
        "product_name", "sale_date"
    )
    jan_2 = date(2024, 1, 2)
    assert_rows(
        actual_df, [(0, None, None), (1, jan_2, 6.0), (2, jan_2, 6.0), (3, None, None)]
    )


def test_outlier_threshold_includes_factor_of_ten_from_lower_median(run):
    sales = [Sale(price=price) for price in (1.0, 1.5, 10.0, 20.0, 99.0, 100.0)]
    sales += [
        Sale(product_name="Too few", price=price)
        for price in (1.0, 1.0, 1.0, 50.0, 0.0)
    ]
    actual_df = run(reports.price_outliers, sales_data=sales)
    expected = [(1.0, 10.0, 0.1), (100.0, 10.0, 10.0)]
    assert_rows(actual_df["price", "median_price", "price_ratio"], expected)


def test_growth_compares_calendar_months_with_positive_revenue(run):
    revenue_by_month = {
        "2023-01": 10.0,
        "2023-11": 0.0,
        "2023-12": 20.0,
        "2024-01": 30.0,
        "2024-03": 5.0,
    }
    sales = [
        make_sale(f"{month}-28", price) for month, price in revenue_by_month.items()
    ]
    actual_df = run(reports.monthly_category_growth, sales_data=sales)
    expected = [(price, None, None) for price in (10.0, 0.0, 20.0, 5.0)] + [
        (30.0, 1.5, 3.0)
    ]
    assert_rows(actual_df["revenue", "month_ratio", "year_ratio"], expected)


def test_seven_day_window_spans_year_boundary_while_ytd_resets(run):
    sales = [
        make_sale("2023-12-26", 1.0),
        make_sale("2023-12-27", 2.0),
        make_sale("2024-01-02", 4.0),
    ]
    actual_df = run(
        reports.daily_region_trend,
        sales_data=[*sales, make_sale("2024-01-02", math.nan)],
    )
    expected = [(1, 1.0, 1.0, 1.0), (1, 2.0, 3.0, 3.0), (2, 4.0, 6.0, 4.0)]
    assert_rows(actual_df.drop("region", "sale_date"), expected)


def test_correction_removes_all_duplicates_from_original_month(run):
    feed = [
        make_feed_row(make_sale("2024-02-01", 7.0), 1, 5),
        make_feed_row(make_sale("2024-03-01"), 2),
        make_feed_row(Sale(None), 3),
    ]
    sales = [Sale(1), Sale(1), Sale(None)]
    actual_df = run(
        corrections.restated_month_revenue, sales_data=sales, sales_feed=feed
    )
    expected = [
        (date(2024, 1, 1), 3, 1, 30.0, 10.0),
        (date(2024, 2, 1), 0, 1, 0.0, 7.0),
    ]
    assert_rows(actual_df.drop("region"), expected)


def test_cube_distinguishes_null_dimension_from_total(run):
    sales = [
        Sale(),
        Sale(category=None, quantity=None),
        Sale(product_name=None, quantity=-3),
    ]
    assert_rows(
        run(reports.sales_cube, sales_data=sales),
        [
            ("pair", "Kitchen", "North", 2, -2, 1, -20.0),
            ("pair", None, "North", 1, 0, 1, 0.0),
            ("category", "Kitchen", None, 2, -2, 1, -20.0),
            ("category", None, None, 1, 0, 1, 0.0),
            ("region", None, "North", 3, -2, 1, -20.0),
            ("total", None, None, 3, -2, 1, -20.0),
        ],
    )


def test_overlap_counts_each_valid_id_once(run):
    actual_df = run(
        loads.load_overlap_check,
        monthly_sales=[(n, None, None, None, 2024, 1) for n in (1, 1, 2, 4, None)],
        load_file_lines=build_line_rows(
            {7: ["1,a", "1,b", '"3"', " 4,padded", ",none"]}
        ),
        load_requests=[(n, 7, f"year=2024,month={n}", False) for n in (1, 2, 12345)],
    )
    assert_rows(actual_df, [(1, 2024, 1, 1, 1, 2), (2, 2024, 2, 2, 0, 0)])


def test_duplicate_check_matches_nans_but_distinguishes_null_from_empty_string(run):
    sales = [Sale(1, price=math.nan), Sale(None)] * 2 + [Sale(3)]
    sales += [Sale(2, region=""), Sale(2, "kettle", region=None), Sale(2, region="")]
    actual_df = run(quality.repeated_id_report, sales_data=sales)
    assert_rows(actual_df, [(1, 2, 1, ""), (2, 3, 2, "product_name,region")])


def test_profile_counts_null_and_invalid_values_separately(run):
    sales = [
        make_sale("2024-02-30", 0.0, region=" "),
        make_sale(None, -0.0),
        make_sale("2024-02-29", math.nan, id=None),
    ]
    actual_df = run(quality.profile_sales_columns, sales_data=sales).filter(
        "row_count = 3"
    )
    expected_clean = [
        (name, 0, 1, 0) for name in ("product_name", "category", "quantity")
    ]
    expected_dirty = [
        ("id", 1, 1, 0),
        ("price", 0, 2, 1),
        ("sale_date", 1, 2, 1),
        ("region", 0, 2, 1),
    ]
    assert_rows(actual_df.drop("row_count"), expected_clean + expected_dirty)


def test_history_excludes_version_superseded_at_same_timestamp(run):
    feed = [
        make_feed_row(Sale(price=3.0), 1, minute=9),
        make_feed_row(Sale(price=1.0), 2),
        make_feed_row(Sale(price=2.0), 3),
    ]
    actual_df = run(
        corrections.sale_version_history, sales_feed=[*feed, make_feed_row(Sale(2), 4)]
    )
    updated_at = FEED_START + timedelta(minutes=9)
    expected = [
        (2.0, FEED_START, updated_at),
        (3.0, updated_at, None),
        (10.0, FEED_START, None),
    ]
    assert_rows(actual_df["price", "valid_from", "valid_to"], expected)


def test_realigns_columns_using_per_file_header(run):
    swapped_header = HEADER.replace("price,quantity", "Quantity, price")
    files = {1: [swapped_header, "1,,,2,9.5", swapped_header], 2: ["2,,,9.5,2"]}
    actual_df = run(repairs.realign_sales_files, sales_csv_lines=build_line_rows(files))
    assert_rows(
        actual_df["file_id", "id", "price", "quantity"],
        [(1, 1, 9.5, 2), (2, 2, 9.5, 2)],
    )
