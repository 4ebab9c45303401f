"""Test the column functions for dates, money, text and partition paths."""

import math
import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows
from tillhouse.functions.dates import parse_date_lenient, parse_date_strict
from tillhouse.functions.hashing import row_hash
from tillhouse.functions.money import finite_sum, round_to_cents, price_band
from tillhouse.functions.partition_paths import is_data_file, with_partition_values
from tillhouse.functions.text import is_blank, normalize_label
from tillhouse.session import create_literal_df, override_session_conf


def assert_maps(spark, column_fn, cases, data_type="string"):
    """Assert that ``column_fn`` maps each key of ``cases`` to its value."""
    df = create_literal_df(spark, [(value,) for value in cases], f"value {data_type}")
    assert_rows(df.select("value", column_fn(F.col("value"))), cases.items())


def reference_strict_date(text):
    try:
        return (
            date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        )
    except ValueError:
        return None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_strict_matches_python_on_malformed_dates(spark, ansi):
    # Generate synthetic inputs by replacing, inserting or deleting one character of a date.
    rng = random.Random(1)
    texts = {"2024-02-29", "2023-02-29", "0000-01-01", "1582-10-10"}
    for original in sorted(texts) * 300:
        index = rng.randrange(11)
        replacement = rng.choice([*"0139-+ T\n", ""])
        texts.add(original[:index] + replacement + original[index + rng.randrange(2) :])
    with override_session_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(
            spark,
            parse_date_strict,
            {text: reference_strict_date(text) for text in texts},
        )


def test_parse_date_lenient_accepts_only_supported_formats(spark):
    valid = [
        "2024-01-05",
        " 2024-1-5\t",
        "2024-01-05 23:59:59",
        "2024-01-05T08:00",
        "5.01.2024",
    ]
    invalid = [
        None,
        "",
        "01/05/2024",
        "2024-01",
        "24-01-05",
        "30.02.2024",
        "1.1.0000",
        "2024-1-5x",
    ]
    cases = dict.fromkeys(valid, date(2024, 1, 5)) | dict.fromkeys(invalid)
    assert_maps(spark, parse_date_lenient, cases)


def test_price_band_lower_bounds_are_inclusive(spark):
    cases = (
        dict.fromkeys([None, -math.inf, -1.0, 0.0, 99.99], "Cheap")
        | dict.fromkeys([100.0, 499.99], "Medium")
        | dict.fromkeys([500.0, math.inf, math.nan], "Expensive")
    )
    assert_maps(spark, price_band, cases, "double")


def test_price_band_accepts_custom_bands_in_any_order(spark):
    bands = {"high": 10.0, "low": 0.0}
    cases = {-5.0: "low", 10.0: "high"}
    assert_maps(spark, lambda price: price_band(price, bands), cases, "double")


def test_round_to_cents_rounds_half_away_from_zero(spark):
    cases = {1.005: 1.01, -2.675: -2.68, 0.004: 0.0, math.nan: math.nan, None: None}
    assert_maps(spark, round_to_cents, cases, "double")


def test_finite_sum_ignores_null_and_non_finite_values(spark):
    rows = [("a", 1.5), ("a", math.nan), ("a", -math.inf), ("a", 2.0), ("b", None)]
    df = create_literal_df(spark, rows, "key string, value double")
    assert_rows(
        df.groupBy("key").agg(finite_sum(F.col("value"))), [("a", 3.5), ("b", 0.0)]
    )


def test_is_blank_matches_only_empty_or_all_space_strings(spark):
    assert_maps(spark, is_blank, {"": True, "   ": True, "\t": False, " x ": False})


def test_normalize_label_normalizes_unicode_case_and_whitespace_but_keeps_accents(
    spark,
):
    variants = dict.fromkeys(["Café Mug", " CAFE\u0301\t\n mug "], "café mug")
    assert_maps(
        spark, normalize_label, variants | {"Cafe Mug": "cafe mug", " ": "", None: None}
    )


def test_partition_values_are_decoded_once(spark):
    cases = {
        "a=1/b=x%2Fy": "x/y",
        "a=1/b=1+1 %252F": "1+1 %2F",
        "a=1/b=07": "07",
        "a=1/b=J%C3%BCngst": "Jüngst",
        "a=1/b=50% off%3a 5%": "50% off: 5%",
        "a=1/b=__HIVE_DEFAULT_PARTITION__": None,
    }
    paths_df = create_literal_df(spark, zip(cases), "path string")
    decoded_df = with_partition_values(paths_df, paths_df.path, ["a", "b"])
    assert dict(decoded_df.drop("a").collect()) == cases


def test_is_data_file_matches_only_visible_files_directly_under_partition(spark):
    invalid = [
        "a=1/b=2/_x",
        "a=1/b=2/.x",
        "a=1/x",
        "a=1/b=2/c/x",
        "b=2/a=1/x",
        "_t/a=1/b=2/x",
    ]
    cases = {"a=1/b=2/x.json": True} | dict.fromkeys(invalid, False)
    assert_maps(spark, lambda path: is_data_file(path, ["a", "b"]), cases)


def test_row_hash_distinguishes_null_positions(spark):
    rows = [("x", None), (None, "x"), ("x", ""), ("", "x")]
    df = create_literal_df(spark, rows, "a string, b string")
    assert df.select(row_hash(["a", "b"])).distinct().count() == 4
