"""Populate the sales table partitioned by year and month."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.catalog.tables import (
    create_database,
    create_table,
    register_external_table,
)
from tillhouse.functions.dates import parse_date_strict
from tillhouse.operators.enrich import as_monthly_rows
from tillhouse.operators.joins import union_all
from tillhouse.operators.ordering import sort_skewed_rows
from tillhouse.plans.rewrites import open_for_writing
from tillhouse.session import create_literal_df
from tillhouse.sources.folders import (
    check_paths_disjoint,
    check_input_not_overwritten,
    overwrite_folder,
)
from tillhouse.sources.layouts import SALES_BY_MONTH, Layout

COMMENT = "Sales by year and month"

# Rows of (id, product, amount, sale_date), as a DataFrame or a sequence of tuples.
SeedRows = DataFrame | Sequence[Sequence]


def select_month_sales(sales: DataFrame, year: int, month: int) -> DataFrame:
    """Return the sales for the given month, in the monthly table's schema."""
    # Unlike date validation, the string prefix filter can be pushed down to the file scan.
    candidates = sales.filter(F.col("sale_date").startswith(f"{year:04}-{month:02}-"))
    return as_monthly_rows(candidates).filter(F.col("year").isNotNull())


def seed_months(
    spark: SparkSession, table: str, seeds: Mapping[tuple[int, int], SeedRows]
) -> DataFrame:
    """Overwrite each ``(year, month)`` partition in ``seeds`` and return the table sorted by id.

    The database and table are created if missing. A month seeded with no rows is truncated, and
    months not in ``seeds`` are left unchanged.
    """
    if database := table.rpartition(".")[0]:
        create_database(spark, database)
    create_table(spark, table, SALES_BY_MONTH, comment=COMMENT)
    target = open_for_writing(spark, table)

    rows_by_partition = {}
    for (year, month), rows in seeds.items():
        if not isinstance(rows, DataFrame):
            rows = create_literal_df(spark, rows, target.data_schema)
        partition = target.partition({"year": year, "month": month})
        rows_by_partition[partition] = target.assign(
            rows.select(target.data_schema.names), partition
        )
    if rows_by_partition:
        target.overwrite(union_all(rows_by_partition.values()), rows_by_partition)
    return sort_skewed_rows(target.read(), "id")


def backfill_months(
    sales: DataFrame, table: str, folder: str, undated_folder: str
) -> None:
    """Rebuild the monthly table in ``folder``, partitioning sales by their sale date.

    Sales without a valid date are quarantined unchanged in ``undated_folder``, overwriting it, so
    they can be fixed and resubmitted. Raises if the folders overlap or contain the input.
    """
    check_paths_disjoint(sales.sparkSession, folder, undated_folder)
    check_input_not_overwritten(sales, folder, undated_folder)
    is_undated = parse_date_strict(F.col("sale_date")).isNull()
    overwrite_folder(
        sales.filter(is_undated).hint("rebalance"), undated_folder, Layout(sales.schema)
    )
    overwrite_folder(as_monthly_rows(sales.filter(~is_undated)), folder, SALES_BY_MONTH)
    register_external_table(
        sales.sparkSession, table, folder, SALES_BY_MONTH, comment=COMMENT
    )
