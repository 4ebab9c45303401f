"""Sales pipeline queries, from CSV ingestion to published and verified tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.catalog.definitions import TableDefinitionStore
from tillhouse.catalog.inspection import count_column_values
from tillhouse.catalog.tables import save_partitioned_table
from tillhouse.operators.joins import union_all
from tillhouse.operators.versions import upsert_versions, get_latest_versions
from tillhouse.plans.late_sales import write_partition_files, load_late_files
from tillhouse.plans.publishing import open_tables, publish, collect_published_stats
from tillhouse.plans.releases import open_release, publish_release
from tillhouse.plans.sales_job import DETAIL, read_output, run_sales_job
from tillhouse.plans.verification import count_sales_per_output, verify_tables
from tillhouse.queries.sql_fragments import (
    CSV_SALES,
    MERGED_SALES,
    TOTAL_REVENUE,
    category_stats_sql,
    enriched_sql,
    money_sql,
    partition_round_trip_sql,
)
from tillhouse.queries.working_copies import stage_as_csv_files
from tillhouse.session import override_join_conf
from tillhouse.sources.csv_files import read_sales_files
from tillhouse.sources.datasets import read_dataset
from tillhouse.sources.deliveries import (
    write_whole_files,
    extract_file_id,
    with_file_id,
)
from tillhouse.sources.layouts import SALES_BY_MONTH
from tillhouse.sources.line_files import compute_line_file_stats
from tillhouse.workspace import Workspace, materialize


def land_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales CSV files to a landing directory and return per-file statistics."""
    landing_dir = Workspace(spark, "inbox").root
    write_whole_files(read_dataset(spark, data_dir, "sales_csv_lines"), landing_dir)
    return (
        compute_line_file_stats(spark, landing_dir)
        .select(extract_file_id("file_name"), "*")
        .drop("file_name")
    )


LAND_SALES_FILES_SQL = """
    SELECT file_id, count(*) AS line_count, sum(strlen(line_text) + 1)::BIGINT AS byte_count,
        arg_min(line_text, line_no) AS first_line, arg_max(line_text, line_no) AS last_line
    FROM sales_csv_lines GROUP BY file_id
"""


def read_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales CSV rows with their source file ID; malformed fields become null."""
    landing_dir = stage_as_csv_files(spark, data_dir, "sales_csv_lines")
    return with_file_id(read_sales_files(spark, landing_dir, with_path=True))


READ_SALES_CSV_SQL = f"SELECT * FROM {CSV_SALES}"


def sales_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sales job on the staged CSV files and read back its detail output."""
    output_root = Workspace(spark, "sales_job").root
    sales = read_sales_files(
        spark, stage_as_csv_files(spark, data_dir, "sales_csv_lines")
    )
    run_sales_job(sales, output_root)
    return read_output(spark, output_root, DETAIL)


SALES_BATCH_JOB_SQL = f"SELECT * EXCLUDE (file_id) FROM {enriched_sql(CSV_SALES)}"


def publish_sales_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged CSV files as four tables and read their statistics via the catalog."""
    workspace = Workspace(spark, "publish")
    sales = read_sales_files(
        spark, stage_as_csv_files(spark, data_dir, "sales_csv_lines")
    )
    publish(sales, workspace.path("output"), workspace.database)
    return collect_published_stats(open_tables(spark, workspace.database))


def _published_figures_sql(sales: str) -> str:
    return f"""
    WITH sales AS {sales}
    SELECT table_name, category, region, sale_count, total_revenue, total_quantity, avg_price,
        avg_sale_amount
    FROM (
        SELECT 'sales_category_stats' AS table_name, product_count AS sale_count, *
        FROM ({category_stats_sql("sales")})
        UNION ALL BY NAME
        SELECT 'sales_region_stats' AS table_name, region, count(*) AS sale_count,
            {TOTAL_REVENUE} AS total_revenue,
            {money_sql("avg(price * quantity)")} AS avg_sale_amount
        FROM sales GROUP BY region
        UNION ALL BY NAME
        SELECT 'sales_category_region_stats' AS table_name, category, region,
            count(*) AS sale_count, {TOTAL_REVENUE} AS total_revenue
        FROM sales GROUP BY category, region
        UNION ALL BY NAME
        SELECT 'sales_transformed' AS table_name, count(*) AS sale_count,
            {TOTAL_REVENUE} AS total_revenue
        FROM sales
    )
    """


PUBLISH_SALES_TABLES_SQL = _published_figures_sql(CSV_SALES)


def verify_sales_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales and verify the tables: row counts, partition counts and two top-N lists."""
    workspace = Workspace(spark, "verify")
    sales = read_dataset(spark, data_dir, "sales_data")
    publish(sales, workspace.path("output"), workspace.database)
    return verify_tables(spark, workspace.database)


VERIFY_SALES_TABLES_SQL = f"""
    WITH sales AS {partition_round_trip_sql("sales_data")},
    pairs AS (SELECT DISTINCT category, region FROM sales),
    figures(section, item, figure) AS (
        SELECT 'rows', 'sales_transformed', count(*)::DOUBLE FROM sales
        UNION ALL SELECT 'rows', 'sales_category_stats', count(DISTINCT [category]) FROM pairs
        UNION ALL SELECT 'rows', 'sales_region_stats', count(DISTINCT [region]) FROM pairs
        UNION ALL SELECT 'rows', 'sales_category_region_stats', count(*) FROM pairs
        UNION ALL SELECT 'partitions', 'sales_transformed', count(*) FROM pairs
        UNION ALL SELECT 'top_sales', product_name, price * quantity
            FROM sales WHERE category = 'Electronics'
        UNION ALL SELECT 'top_products', product_name, sum(price * quantity)
            FROM sales GROUP BY product_name, category
    )
    SELECT section,
        row_number() OVER (PARTITION BY section ORDER BY figure DESC NULLS LAST, item NULLS FIRST)
            ::INT AS place,
        item, figure
    FROM figures QUALIFY place <= 5
"""


def republish_while_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales, then republish with the feed's corrections to exercise read isolation.

    Returns the sale count covered by each of the four tables, as seen by three readers:
    ``before`` opens the tables before the second release and reads them once it completes;
    ``during`` reads when the new detail is written but its statistics are not; and ``after``
    opens the tables afterwards. Each reader sees consistent counts across all four tables.
    """
    workspace = Workspace(spark, "releases")
    root = workspace.path("releases")
    database = workspace.database
    sales, feed = (
        read_dataset(spark, data_dir, name) for name in ("sales_data", "sales_feed")
    )
    with override_join_conf(sales, feed):
        # A release reads its input twice, so materialize to avoid recomputing the join.
        corrected_sales = materialize(
            upsert_versions(sales, materialize(get_latest_versions(feed)))
        )

    publish_release(sales, root, database)
    reader_counts = [_count_sales_per_table("before", open_release(spark, database))]

    def read_during_publish(output: str) -> None:
        if output == DETAIL:
            reader_counts.append(
                materialize(
                    _count_sales_per_table("during", open_tables(spark, database))
                )
            )

    publish_release(corrected_sales, root, database, on_written=read_during_publish)
    return union_all(
        [*reader_counts, _count_sales_per_table("after", open_tables(spark, database))]
    )


REPUBLISH_WHILE_READING_SQL = f"""
    SELECT reader,
        unnest(['sales_transformed', 'sales_category_stats', 'sales_region_stats',
            'sales_category_region_stats']) AS table_name,
        sale_count
    FROM (
        SELECT 'before' AS reader, count(*) AS sale_count FROM sales_data
        UNION ALL SELECT 'during', count(*) FROM sales_data
        UNION ALL SELECT 'after', count(*) FROM {MERGED_SALES}
    )
"""


def reopen_sales_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish five tables, drop their database, and restore them from the warehouse directory.

    Returns each column of the restored tables with its data type, row count and value count.
    """
    workspace = Workspace(spark, "warehouse")
    sales = read_sales_files(
        spark, stage_as_csv_files(spark, data_dir, "sales_csv_lines")
    )
    publish(sales, workspace.path("output"), workspace.database)
    save_partitioned_table(
        read_dataset(spark, data_dir, "monthly_sales"),
        workspace.table("sales_data_sample"),
        SALES_BY_MONTH,
        comment="Copy of monthly_sales",
        location=workspace.path("sales_data_sample"),
    )
    TableDefinitionStore(spark, workspace.root).remember(workspace.database)
    workspace.drop_database()

    store = TableDefinitionStore(spark, workspace.root)
    tables = [
        table for database in store.databases() for table in store.reopen(database)
    ]
    column_stats = union_all(count_column_values(spark, table) for table in tables)
    return column_stats.drop("database_name", "position")


def load_published_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales, append the feed as one late file per partition, and return new stats."""
    workspace = Workspace(spark, "late")
    sales, feed = (
        read_dataset(spark, data_dir, name) for name in ("sales_data", "sales_feed")
    )
    publish(sales, workspace.path("output"), workspace.database)
    late_files = write_partition_files(feed, workspace.path("inbox"))
    load_late_files(spark, workspace.database, late_files, backlog="sales_feed")
    return collect_published_stats(open_tables(spark, workspace.database))


LOAD_PUBLISHED_PARTITIONS_SQL = _published_figures_sql(
    partition_round_trip_sql("(FROM sales_data UNION ALL BY NAME FROM sales_feed)")
)


def _count_sales_per_table(reader: str, tables: dict[str, DataFrame]) -> DataFrame:
    return count_sales_per_output(tables).select(F.lit(reader).alias("reader"), "*")
