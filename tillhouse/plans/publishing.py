"""Publish the sales job's outputs as external tables for SQL users."""

import dataclasses
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillhouse import schemas
from tillhouse.catalog.inspection import list_tables
from tillhouse.catalog.quoting import quote_identifier
from tillhouse.catalog.tables import create_database, register_external_table
from tillhouse.functions.money import round_to_cents
from tillhouse.operators.joins import union_all
from tillhouse.plans.sales_job import DETAIL, OUTPUTS, output_folder, run_sales_job

log = logging.getLogger(__name__)

# The detail table exposes sale_date as a string, exactly as it is stored in the files.
TABLES = OUTPUTS | {
    DETAIL: dataclasses.replace(
        OUTPUTS[DETAIL],
        schema=schemas.extend_schema(schemas.ENRICHED_SALES, sale_date=StringType()),
    )
}


def publish(
    sales: DataFrame, output_root: str, database: str, run_id: str | None = None
) -> None:
    """Run the sales job and register its outputs. If the job fails, nothing is registered."""
    run_sales_job(sales, output_root, run_id=run_id)
    register_outputs(sales.sparkSession, output_root, database)


def register_outputs(
    spark: SparkSession, output_root: str, database: str, suffix: str = ""
) -> None:
    """Register the four output folders as external tables named ``<output><suffix>``.

    Existing table definitions are replaced without modifying any files.
    """
    create_database(spark, database)
    for output, layout in TABLES.items():
        table = f"{database}.{output}{suffix}"
        folder = output_folder(output_root, output)
        register_external_table(
            spark, table, folder, layout, comment="Output of the sales job"
        )
    log.info("Tables in %s: %s", database, ", ".join(list_tables(spark, database)))


def open_tables(
    spark: SparkSession, database: str, suffix: str = ""
) -> dict[str, DataFrame]:
    """Return the four registered tables, keyed by output name."""
    return {
        output: spark.table(quote_identifier(f"{database}.{output}{suffix}"))
        for output in TABLES
    }


def collect_published_stats(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the three statistics tables with a grand total row for the detail table."""
    detail_total = tables[DETAIL].agg(
        F.count("*").alias("sale_count"),
        round_to_cents(F.sum("total_sale_amount")).alias("total_revenue"),
    )
    return union_all(
        df.withColumnRenamed("product_count", "sale_count").withColumn(
            "table_name", F.lit(name)
        )
        for name, df in (tables | {DETAIL: detail_total}).items()
    ).select(
        "table_name",
        "category",
        "region",
        "sale_count",
        "total_revenue",
        "total_quantity",
        "avg_price",
        "avg_sale_amount",
    )
