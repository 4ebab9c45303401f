"""Post-run validation and reconciliation of the sales job's outputs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.catalog.inspection import (
    describe_tables,
    list_partitions,
    get_table_info,
)
from tillhouse.catalog.quoting import quote_identifier
from tillhouse.operators.joins import union_all
from tillhouse.operators.rankings import (
    top_selling_products,
    top_sales_by_amount,
    product_totals,
)
from tillhouse.plans.publishing import TABLES, open_tables
from tillhouse.plans.sales_job import CATEGORY_STATS, DETAIL, PAIR_STATS, REGION_STATS
from tillhouse.session import create_literal_df, log_dataframe
from tillhouse.sources.filesystem import Location
from tillhouse.workspace import materialize

SAMPLE_ROWS = 10

_SALE_COUNT_COLUMNS = {
    CATEGORY_STATS: "product_count",
    REGION_STATS: "sale_count",
    PAIR_STATS: "sale_count",
}


def build_overview(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Return catalog listings, the detail table's schema, sample and partitions, and statistics."""
    tables = open_tables(spark, database)
    return {
        "Databases": spark.sql("SHOW DATABASES"),
        "Tables": spark.sql(f"SHOW TABLES IN {quote_identifier(database)}"),
        "Columns of the detail": describe_tables(spark, [f"{database}.{DETAIL}"]),
        "Some detail rows": tables[DETAIL].limit(SAMPLE_ROWS),
        "Partitions of the detail": list_partitions(spark, f"{database}.{DETAIL}"),
        "Statistics by category": tables[CATEGORY_STATS].orderBy("category"),
        "Statistics by region": tables[REGION_STATS].orderBy("region"),
        "Statistics by category and region": tables[PAIR_STATS].orderBy(
            *schemas.CATEGORY_REGION_COLUMNS
        ),
    }


def verify_tables(spark: SparkSession, database: str) -> DataFrame:
    """Validate the tables, log the result of ``build_overview`` and return summary metrics.

    Raises if a table directory is missing, a record is malformed, or the sale counts in the
    statistics do not match the detail row count.

    The metrics have four sections, each ranked by ``figure``: ``rows`` per table, the number of
    detail ``partitions``, the featured category's ``top_sales``, and the ``top_products``.
    """
    tables = {name: _read_table_strict(spark, f"{database}.{name}") for name in TABLES}
    for title, df in build_overview(spark, database).items():
        log_dataframe(title, df)

    detail = tables[DETAIL]
    # Compute the row count and product revenue in a single scan of the detail table.
    products = materialize(product_totals(detail, F.count("*").alias("rows")))
    sale_count = products.agg(F.sum("rows")).first()[0] or 0
    row_counts = [*check_statistics(tables, sale_count).items(), (DETAIL, sale_count)]
    partition_count = list_partitions(spark, f"{database}.{DETAIL}").count()
    sections = {
        "rows": create_literal_df(spark, row_counts, "item string, figure long"),
        "partitions": create_literal_df(
            spark, [(DETAIL, partition_count)], "item string, figure long"
        ),
        "top_sales": top_sales_by_amount(detail).select(
            "product_name", "total_sale_amount"
        ),
        "top_products": top_selling_products(products).select(
            "product_name", "total_revenue"
        ),
    }
    metrics = union_all(
        section_df.toDF("item", "figure").withColumn("section", F.lit(section))
        for section, section_df in sections.items()
    )
    rank = F.row_number().over(
        Window.partitionBy("section").orderBy(F.desc("figure"), "item")
    )
    return metrics.select("section", rank.alias("place"), "item", "figure")


def check_statistics(
    tables: dict[str, DataFrame], expected_count: int
) -> dict[str, int]:
    """Raise unless each statistics table covers ``expected_count`` sales; return the row counts."""
    summaries = union_all(
        # The hash forces the reader to parse every column.
        tables[name]
        .agg(
            F.lit(name),
            F.count("*"),
            F.zeroifnull(F.sum(count_column)),
            F.max(F.hash("*")),
        )
        .toDF("name", "rows", "sales", "hash")
        for name, count_column in _SALE_COUNT_COLUMNS.items()
    ).collect()
    if mismatches := {
        summary.name: summary.sales
        for summary in summaries
        if summary.sales != expected_count
    }:
        raise ValueError(
            f"The detail holds {expected_count} sales, but the statistics disagree: {mismatches}"
        )
    return {summary.name: summary.rows for summary in summaries}


def count_sales_per_output(outputs: dict[str, DataFrame]) -> DataFrame:
    """Count the sales covered by each of the four outputs. Counts from the same run all match."""
    count_exprs = {DETAIL: F.count("*")} | {
        name: F.sum(count_column) for name, count_column in _SALE_COUNT_COLUMNS.items()
    }
    return union_all(
        outputs[name].agg(
            F.lit(name).alias("table_name"),
            F.zeroifnull(count_expr).alias("sale_count"),
        )
        for name, count_expr in count_exprs.items()
    )


def reconcile_pairs(detail: DataFrame, pair_stats: DataFrame) -> DataFrame:
    """Return detail row counts and published totals for each category/region in either output."""
    detail_counts = detail.groupBy(*schemas.CATEGORY_REGION_COLUMNS).agg(
        F.count("*").alias("detail_rows")
    )
    return (
        union_all([detail_counts, pair_stats])
        .groupBy(*schemas.CATEGORY_REGION_COLUMNS)
        .agg(
            F.zeroifnull(F.sum("detail_rows")).alias("detail_rows"),
            F.zeroifnull(F.sum("sale_count")).alias("sale_count"),
            F.sum("total_revenue").alias("total_revenue"),
        )
    )


def _read_table_strict(spark: SparkSession, table: str) -> DataFrame:
    """Read a table, failing on a missing directory or malformed record, which Spark tolerates."""
    location = Location(spark, get_table_info(spark, table).location)
    if not location.exists():
        raise FileNotFoundError(f"The folder of {table} is missing: {location}")
    spark.catalog.refreshTable(quote_identifier(table))
    return spark.read.option("mode", "FAILFAST").table(quote_identifier(table))
