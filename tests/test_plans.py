"""Test the optimizations queries need at scale: pruning, partial aggregation and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import Sale, read_data_files, local_path, create_sales_table
from tillhouse.operators.joins import join_lookup
from tillhouse.queries import available_queries
from tillhouse.session import override_session_conf
from tillhouse.sources.folders import overwrite_folder
from tillhouse.sources.layouts import Layout

# Makes Spark treat a few megabytes as it would treat a large table.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


@pytest.fixture
def explained(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan_of(spark, small_dir, explained):
    return lambda name: explained(available_queries()[name](spark, small_dir))


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which about a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 100)
    return spark.range(300_000, numPartitions=8).select(
        F.xxhash64("id").alias("value"), key.alias("key")
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("category_stats", "category price quantity"),
        ("region_stats", "price quantity region"),
        ("top_products_by_revenue", "product_name category price quantity"),
        ("sales_cube", "product_name category price quantity region"),
        ("daily_region_trend", "price quantity sale_date region"),
        ("product_price_history", "product_name price sale_date"),
        ("approx_frequent_products", "product_name"),
    ],
)
def test_reports_scan_pruned_columns_once_and_aggregate_before_shuffle(
    plan_of, name, columns
):
    plan = plan_of(name)
    [schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == columns.split()
    assert plan.index("partial_") < re.search(r"\(\d+\) Exchange", plan).start()


def test_enrich_sales_uses_no_shuffle_or_python_udf(plan_of):
    assert not re.search("Exchange|Python", plan_of("enrich_sales"))


def test_top_n_pushes_down_filter_and_avoids_global_sort(plan_of):
    plan = plan_of("top_electronics_sales")
    assert "EqualTo(category,Electronics)" in plan and "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


def test_top_n_per_group_applies_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 5, Partial", plan_of("top_products_per_pair"))


@pytest.mark.parametrize(
    "name",
    ["regional_assortment_gaps", "suggest_regional_assortment", "fill_missing_prices"],
)
def test_joins_avoid_cartesian_products_and_forced_broadcasts(spark, plan_of, name):
    with override_session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search("Cartesian|Broadcast", plan_of(name))


@pytest.mark.parametrize("regions", [["North"], ["North", None]])
def test_read_prunes_unselected_partitions(spark, regions):
    table = create_sales_table(
        spark, [Sale(region=region) for region in ("North", "South", None)]
    )
    for file in local_path(table.folder(("Kitchen", "South"))).glob("*.parquet"):
        file.write_text("Spoiled for the test, so that opening it fails.")
    assert table.read([("Kitchen", region) for region in regions]).count() == len(
        regions
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, skewed, tmp_path):
    with override_session_conf(spark, LARGE_DATA_CONF):
        overwrite_folder(skewed, str(tmp_path), Layout(skewed.schema, ("key",)))
    assert len(read_data_files(tmp_path / "key=0")) >= 4


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_skew_join_applies_when_lookup_derives_from_same_source(
    spark, skewed, explained, how
):
    lookup_df = skewed.groupBy("key").agg(F.min("value").alias("lowest"))
    with override_session_conf(spark, LARGE_DATA_CONF):
        joined_df = join_lookup(skewed, lookup_df, ["key"], how)
        aggregated_df = joined_df.groupBy("key").agg(F.max(F.struct("*")))
        assert len(aggregated_df.collect()) == 100
        assert "skew=true" in explained(aggregated_df)
