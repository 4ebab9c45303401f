"""Atomically republish the four sales tables while they are being queried.

Regular publishing overwrites the folders sequentially, so readers can encounter missing files or
new detail rows with stale statistics. Here, every run creates a *release* with its own immutable
folders and tables. One view, ``sales_release``, unions the four tables of the current release, and
the four public views select from it. A single ``ALTER VIEW`` therefore switches all four
atomically, and only after the new release is complete.

Previous releases are retained for in-flight queries and rollback. Since each release is a full
snapshot of the sales, its detail table is written as gzipped JSON Lines.
"""

import logging
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.catalog.inspection import list_tables
from tillhouse.catalog.quoting import quote_literal, quote_identifier
from tillhouse.plans.publishing import TABLES, open_tables, register_outputs
from tillhouse.plans.sales_job import run_sales_job

log = logging.getLogger(__name__)

RELEASE_VIEW = "sales_release"


def publish_release(
    sales: DataFrame,
    releases_root: str,
    database: str,
    on_written: Callable[[str], None] = lambda output: None,
) -> str:
    """Build a new release from ``sales``, switch to it and return its name.

    Readers see the previous release until the switch. If the build fails, no switch happens.
    """
    spark = sales.sparkSession
    release = f"r{time.strftime('%Y%m%d_%H%M%S', time.gmtime())}_{uuid.uuid4().hex[:8]}"
    output_root = f"{releases_root}/{release}"
    run_sales_job(sales, output_root, on_written=on_written, detail_compression="gzip")
    register_outputs(spark, output_root, database, suffix=f"_{release}")
    switch_release(spark, database, release)
    return release


def switch_release(spark: SparkSession, database: str, release: str) -> None:
    """Point the four public views at ``release``. Pass an earlier release to roll back."""
    if conflicting_names := TABLES.keys() & set(list_tables(spark, database)):
        raise ValueError(
            f"Tables in {database} hold the names of the views: {sorted(conflicting_names)}"
        )
    view = quote_identifier(f"{database}.{RELEASE_VIEW}")
    ddl_command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
    spark.sql(
        f"{ddl_command} VIEW {view} AS {_build_release_view_sql(database, release)}"
    )
    for output in TABLES:
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {quote_identifier(f'{database}.{output}')} AS "
            f"SELECT {output}.* FROM {view} WHERE output = {quote_literal(output)}"
        )
    log.info("%s now shows release %s", database, release)


def get_current_release(spark: SparkSession, database: str) -> str:
    view = spark.table(quote_identifier(f"{database}.{RELEASE_VIEW}"))
    return view.filter(F.col("output").isNull()).select("release").first()[0]


def open_release(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Return the current release's four tables, for consistent reads across multiple queries."""
    return open_tables(
        spark, database, suffix=f"_{get_current_release(spark, database)}"
    )


def _build_release_view_sql(database: str, release: str) -> str:
    """Build a ``UNION ALL`` query with one branch per table and one for the release name.

    Each table's rows are wrapped in a separate struct column. A filter on ``output`` is constant
    within a branch, so Spark prunes all but the requested branch.
    """

    def build_branch_sql(output: str | None) -> str:
        struct_columns = (
            f"{'struct(*)' if name == output else 'NULL'} AS {name}" for name in TABLES
        )
        from_clause = (
            f" FROM {quote_identifier(f'{database}.{output}_{release}')}"
            if output
            else ""
        )
        return (
            f"SELECT {quote_literal(release)} AS release, {quote_literal(output)} AS output, "
            f"{', '.join(struct_columns)}{from_clause}"
        )

    return "\nUNION ALL\n".join(map(build_branch_sql, [*TABLES, None]))
