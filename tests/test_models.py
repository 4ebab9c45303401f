"""Test the models against Python reference implementations, known results and held-out sales."""

import math
import statistics
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import Sale, create_sales_df
from tests.comparison import assert_rows, run_sql
from tillhouse.models.assortment import suggest_products
from tillhouse.models.categories import predict_categories
from tillhouse.models.elasticity import estimate_category_elasticity
from tillhouse.models.forecast import forecast_counts
from tillhouse.models.price_bands import refit_bands
from tillhouse.queries import models
from tillhouse.queries.sql_fragments import DATED_SALES
from tillhouse.sources.datasets import read_dataset

LAST_TRAINING_DAY = date(2024, 12, 3)

parametrize_data_sizes = pytest.mark.parametrize(
    "data_dir", ["small_dir", "medium_dir", "large_dir"], indirect=True
)


def read_all_sales(data_dir):
    return [Sale(*row) for row in run_sql("SELECT * FROM sales_data", data_dir)[1]]


def reference_price_bands(prices, iterations=50):
    prices = sorted(
        price for price in prices if price is not None and 0 < price < math.inf
    )
    labels = [
        "Cheap" if p < 100 else "Medium" if p < 500 else "Expensive" for p in prices
    ]

    def group_by_band():
        assignments = list(zip(prices, labels, strict=True))
        return {
            band: [p for p, label in assignments if label == band]
            for band in dict.fromkeys(labels)
        }

    for _ in range(iterations):
        centroids = {
            band: statistics.fmean(map(math.log, cluster))
            for band, cluster in group_by_band().items()
        }
        labels = [
            min(centroids, key=lambda band: abs(centroids[band] - math.log(p)))
            for p in prices
        ]
    return [
        (
            band,
            len(cluster),
            cluster[0],
            cluster[-1],
            statistics.geometric_mean(cluster),
        )
        for band, cluster in group_by_band().items()
    ]


def test_price_bands_match_reference_implementation(spark, data_dir):
    expected = reference_price_bands(sale.price for sale in read_all_sales(data_dir))
    assert_rows(models.fit_price_bands(spark, data_dir), expected)


@pytest.mark.parametrize("iterations", [1, 50])
def test_refit_bands_drops_empty_band(spark, iterations):
    prices = [90.0, 99.0, 100.0, 499.0, 500.0, 500.0, 550.0]
    sales_df = create_sales_df(spark, [Sale(price=price) for price in prices])
    expected = reference_price_bands(prices, iterations)
    assert len(expected) == 2
    assert_rows(refit_bands(sales_df, max_iterations=iterations), expected)


def test_elasticity_uses_within_product_price_variation(spark):
    sales = [
        Sale(
            product_name=name, price=base_price * price, quantity=units * 36 // price**2
        )
        for name, base_price, units in (("Mug", 1.0, 1), ("Oven", 500.0, 50))
        for price in (2, 3, 3)
    ]
    sales += [
        Sale(product_name="Mug", price=300.0),
        Sale(category="Fixed"),
        Sale(category="Fixed"),
    ]
    assert_rows(
        estimate_category_elasticity(create_sales_df(spark, sales)),
        [("Kitchen", 6, -2.0), ("Fixed", 2, None)],
    )


@parametrize_data_sizes
def test_category_prediction_accuracy_on_held_out_sales(spark, data_dir):
    predictions = {
        row[0]: row
        for row in models.predict_product_category(spark, data_dir).collect()
    }
    held_out = [
        (predictions[sale.product_name], sale.category)
        for sale in read_all_sales(data_dir)
        if sale.product_name is not None and sale.category
        if not (sale.sale_date or "").startswith("2023")
    ]
    assert (
        statistics.fmean(row.predicted_category == label for row, label in held_out)
        >= 0.88
    )
    unseen_matches = [
        row.predicted_category == label
        for row, label in held_out
        if not row.in_training
    ]
    assert len(unseen_matches) < 1000 or statistics.fmean(unseen_matches) >= 0.75


def test_predicts_a_training_label_for_every_product(spark, data_dir):
    named_sales = [
        sale for sale in read_all_sales(data_dir) if sale.product_name is not None
    ]
    training = [
        s for s in named_sales if s.category and (s.sale_date or "").startswith("2023")
    ]
    predictions = models.predict_product_category(spark, data_dir).collect()
    assert sorted(row.product_name for row in predictions) == sorted(
        {s.product_name for s in named_sales}
    )
    assert {row.product_name for row in predictions if row.in_training} == {
        s[1] for s in training
    }
    assert {row.predicted_category for row in predictions} <= {
        sale.category for sale in training
    }


def test_unseen_names_are_classified_by_tokens_without_label_leakage(spark):
    training = {"Red Kettle": "Kitchen", "Red Pan": "Kitchen", "Steel Spade": "Garden"}
    held_out = dict.fromkeys(["red SPADE xl", "Widget", "Red Pan"], "Garden") | {
        "SPADE": "Kitchen"
    }
    sales = [Sale(0, *pair) for pair in training.items()] + [
        Sale(1, *p) for p in held_out.items()
    ]
    assert_rows(
        predict_categories(create_sales_df(spark, sales), F.col("id") == 0),
        [(name, True, label) for name, label in training.items()]
        + [("SPADE", False, "Garden"), ("Widget", False, "Kitchen")]
        # In the training set, "red" occurs in two Kitchen names and "spade" in one Garden name.
        + [("red SPADE xl", False, "Kitchen")],
    )


def daily_counts(data_dir):
    statement = f"SELECT category, sale_date, count(*) FROM {DATED_SALES} GROUP BY ALL"
    return Counter({row[:2]: row[2] for row in run_sql(statement, data_dir)[1]})


@parametrize_data_sizes
def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    counts = daily_counts(data_dir)
    forecasts = models.forecast_daily_sales(spark, data_dir).collect()

    def predict_seasonal_naive(row):
        days_back = (LAST_TRAINING_DAY - row.sale_date).days % 7
        return counts[row.category, LAST_TRAINING_DAY - timedelta(days=days_back)]

    forecast_error = sum(
        abs(row.forecast_count - row.actual_count) for row in forecasts
    )
    baseline_error = sum(
        abs(predict_seasonal_naive(row) - row.actual_count) for row in forecasts
    )
    is_small_sample = sum(row.actual_count for row in forecasts) < 1000
    assert forecast_error <= baseline_error * (1.25 if is_small_sample else 0.9)


def test_forecast_covers_four_weeks_per_known_category(spark, data_dir):
    counts = daily_counts(data_dir)
    forecast_df = models.forecast_daily_sales(spark, data_dir)
    known_categories = {
        category for category, day in counts if day <= LAST_TRAINING_DAY
    }
    days = [LAST_TRAINING_DAY + timedelta(days=n) for n in range(1, 29)]
    is_valid = (F.col("forecast_count") >= 0) & (F.col("forecast_count") < math.inf)
    assert_rows(
        forecast_df.withColumn("forecast_count", is_valid),
        [
            (category, day, counts[category, day], True)
            for category in known_categories
            for day in days
        ],
    )


def test_forecast_ignores_sales_after_training_cutoff(spark, small_dir):
    sales_df = read_dataset(spark, small_dir, "sales_data")
    training_df = sales_df.filter(F.col("sale_date") <= LAST_TRAINING_DAY.isoformat())
    assert_rows(
        forecast_counts(sales_df, LAST_TRAINING_DAY).drop("actual_count"),
        forecast_counts(training_df, LAST_TRAINING_DAY).drop("actual_count").collect(),
    )


def test_suggestions_are_unsold_and_ranked_without_gaps(spark, data_dir):
    sold_pairs = {(sale.region, sale.product_name) for sale in read_all_sales(data_dir)}
    suggestions = sorted(models.suggest_regional_assortment(spark, data_dir).collect())
    assert not sold_pairs & {(row.region, row.product_name) for row in suggestions}
    for region in {row.region for row in suggestions}:
        rows = [row for row in suggestions if row.region == region]
        assert [row.place for row in rows] == list(range(1, len(rows) + 1))
        assert rows == sorted(rows, key=lambda row: -row.expected_sales)
        assert all(0.5 <= row.sale_chance <= 1 for row in rows)


def test_suggestions_include_all_pairs_above_threshold(spark):
    common_pairs = [
        (f"Both {n}", region) for n in range(60) for region in ("North", "South")
    ]
    sold_pairs = (
        common_pairs + [(f"Northern {n}", "North") for n in range(30)]
    ) * 10 + [("Rare", "North")]
    sales_df = create_sales_df(
        spark, [Sale(product_name=name, region=region) for name, region in sold_pairs]
    )
    suggestions_df = suggest_products(sales_df).select("region", "product_name")
    assert_rows(suggestions_df, [("South", f"Northern {n}") for n in range(30)])


def test_pruning_by_share_preserves_suggestions(spark, small_dir):
    sales_df = read_dataset(spark, small_dir, "sales_data")
    unpruned_df = suggest_products(sales_df, min_chance=1e-12)
    assert_rows(
        suggest_products(sales_df), unpruned_df.filter("sale_chance >= 0.5").collect()
    )


def test_suggestions_normalize_product_and_region_names(spark):
    sold_pairs = [("Kettle", "North"), ("KETTLE ", "South"), ("Pan", "North")] * 10
    sold_pairs += [("Pan", "north")] * 9
    sales_df = create_sales_df(
        spark, [Sale(product_name=name, region=region) for name, region in sold_pairs]
    )
    assert_rows(
        suggest_products(sales_df).select("region", "product_name"), [("South", "Pan")]
    )


def test_suggestions_recover_held_out_region_product_pairs(spark, large_dir):
    sales_df = read_dataset(spark, large_dir, "sales_data")
    is_held_out = F.pmod(F.xxhash64("product_name", "region"), F.lit(10)) == 0
    held_out = set(
        sales_df.filter(is_held_out)
        .select("region", "product_name")
        .distinct()
        .collect()
    )
    suggestions = (
        suggest_products(sales_df.filter(~is_held_out))
        .filter("sale_chance > 0.99")
        .collect()
    )
    assert len(suggestions) >= 100
    assert (
        statistics.fmean(
            (row.region, row.product_name) in held_out for row in suggestions
        )
        >= 0.9
    )
