"""Product reports: revenue rankings, ABC classification, assortment gaps and alias groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.money import revenue, units_sold
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import join_likely_outlets, join_lookup
from tillhouse.operators.ordering import RunningAggregate, with_preceding_aggregates
from tillhouse.operators.rankings import DEFAULT_TOP_N, top_n_per_group
from tillhouse.workspace import materialize

# A product qualifies for a class if higher-ranked products total less than this revenue percentage.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def get_top_products_by_category_region(
    sales: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top products by revenue per category and region, excluding null product names."""
    products = (
        sales.filter(F.col("product_name").isNotNull())
        .groupBy(*schemas.CATEGORY_REGION_COLUMNS, "product_name")
        .agg(revenue().alias("revenue"), units_sold().alias("total_quantity"))
    )
    top_products = top_n_per_group(
        products,
        schemas.CATEGORY_REGION_COLUMNS,
        [F.desc("revenue"), "product_name"],
        top_n,
    )
    return top_products.select(
        *schemas.CATEGORY_REGION_COLUMNS,
        "place",
        "product_name",
        "revenue",
        "total_quantity"
    )


def classify_products_abc(sales: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share.

    Revenue is summed in whole cents so a product exactly on a class boundary is not misclassified.
    """
    products = materialize(
        sales.filter(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(revenue().alias("revenue"))
        .filter(F.col("revenue") > 0)
    ).withColumns({"cents": F.rint(F.col("revenue") * 100), "one": F.lit(1)})
    ranked = with_preceding_aggregates(
        products,
        [F.desc("revenue"), "product_name"],
        products_before=RunningAggregate(F.sum, "one"),
        cents_before=RunningAggregate(F.sum, "cents"),
    ).withColumn("all_cents", products.agg(F.sum("cents")).scalar())

    preceding_cents = F.zeroifnull("cents_before")
    total_cents = F.col("all_cents")
    return ranked.select(
        "product_name",
        "revenue",
        (F.zeroifnull("products_before") + 1).alias("place"),
        ((preceding_cents + F.col("cents")) / total_cents).alias("cumulative_share"),
        F.when(preceding_cents * 100 < total_cents * CLASS_A_PERCENT, "A")
        .when(preceding_cents * 100 < total_cents * CLASS_B_PERCENT, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def find_assortment_gaps(sales: DataFrame) -> DataFrame:
    """Find product-region pairs with no sales where their overall volumes predict at least one."""
    observed_counts = materialize(
        sales.filter((F.col("product_name") != "") & (F.col("region") != ""))
        .groupBy("product_name", "region")
        .count()
    )
    total_rows = observed_counts.agg(F.sum("count")).first()[0] or 1
    products = observed_counts.groupBy("product_name").agg(
        F.sum("count").alias("demand")
    )
    regions = observed_counts.groupBy("region").agg(
        F.sum("count").alias("region_rows"),
        (F.sum("count") / total_rows).alias("share"),
    )
    candidate_pairs = join_likely_outlets(products, regions, min_expected=1).select(
        "product_name",
        "region",
        F.col("demand").alias("product_rows"),
        "region_rows",
        (F.col("demand").cast("double") * F.col("region_rows") / total_rows).alias(
            "expected_count"
        ),
    )
    expected_pairs = candidate_pairs.filter(F.col("expected_count") >= 1)
    return expected_pairs.join(observed_counts, ["product_name", "region"], "left_anti")


def group_product_aliases(feed: DataFrame) -> DataFrame:
    """Group product names that are linked by corrections, directly or transitively.

    Names are linked when they share a sale ID. An edge from each name to that ID's minimum name
    yields the same connected components as all pairs would. Groups are labeled by minimum name.
    """
    id_name_pairs = (
        feed.filter(F.col("id").isNotNull() & (F.col("product_name") != ""))
        .select("id", "product_name")
        .distinct()
    )
    renamed_sales = (
        id_name_pairs.groupBy("id")
        .agg(F.min("product_name").alias("first_name"), F.count("*").alias("names"))
        .filter(F.col("names") > 1)
    )
    edges = join_lookup(id_name_pairs, renamed_sales, ["id"]).select(
        "product_name", "first_name"
    )
    component_members = find_connected_components(edges).toDF(
        "product_name", "group_name"
    )

    product_groups = (
        id_name_pairs.select("product_name")
        .distinct()
        .join(component_members, "product_name", "left")
        .withColumn("group_name", F.coalesce("group_name", "product_name"))
    )
    alias_counts = component_members.groupBy("group_name").agg(
        F.count("*").alias("others")
    )
    return join_lookup(product_groups, alias_counts, ["group_name"], "left").select(
        "product_name", "group_name", (F.zeroifnull("others") + 1).alias("group_size")
    )
