"""Queries that create, save, list and overwrite catalog tables."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.catalog.inspection import (
    build_catalog_inventory,
    describe_tables,
    list_partitions,
)
from tillhouse.catalog.partitions import read_partition
from tillhouse.catalog.tables import (
    create_database,
    register_external_table,
    replace_registered_folder,
    save_table,
    save_partitioned_table,
)
from tillhouse.functions.money import round_to_cents
from tillhouse.operators.enrich import enrich
from tillhouse.operators.joins import combine_counts, union_all
from tillhouse.operators.rankings import product_totals
from tillhouse.plans.table_requests import STORAGE_FORMATS, apply_table_requests
from tillhouse.queries.sql_fragments import (
    TOTAL_REVENUE,
    enriched_sql,
    partition_round_trip_sql,
)
from tillhouse.queries.working_copies import stage_as_table
from tillhouse.sources.datasets import read_dataset
from tillhouse.sources.folders import (
    read_folder,
    overwrite_folder,
    overwrite_partitions,
)
from tillhouse.sources.layouts import SALES_AS_JSON, SALES_BY_MONTH
from tillhouse.workspace import Workspace, materialize


def create_partitioned_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create tables from the valid requests and return their column metadata."""
    requests = read_dataset(spark, data_dir, "table_requests")
    result = apply_table_requests(requests, Workspace(spark, "warehouse").root)
    return describe_tables(spark, result.tables)


CREATE_PARTITIONED_TABLES_SQL = """
    WITH requests AS (
        SELECT request_id, lower(coalesce(nullif(database_name, ''), 'default')) AS database_name,
            lower(table_name) AS table_name,
            lower(coalesce(nullif(storage_format, ''), 'parquet')) AS storage_format,
            len(split(column_list, ',')) AS data_columns,
            [trim(entry) FOR entry IN split(lower(column_list || ',' || partition_list), ',')]
                AS entries,
            [split_part(entry, ' ', 1) FOR entry IN entries] AS names
        FROM table_requests
    ), accepted AS (
        SELECT * FROM requests
        WHERE regexp_full_match(database_name, '[a-z][a-z0-9_]*')
            AND regexp_full_match(table_name, '[a-z][a-z0-9_]*')
            AND storage_format IN ('parquet', 'orc', 'textfile')
            AND list_unique(names) = len(names)
            AND list_bool_and([
                regexp_full_match(entry, '[a-z][a-z0-9_]* +(int|bigint|double|string)')
                FOR entry IN entries
            ])
        QUALIFY request_id = max(request_id) OVER (PARTITION BY database_name, table_name)
    )
    SELECT database_name, table_name, place::INT AS position, names[place] AS column_name,
        split_part(entries[place], ' ', -1) AS data_type, place > data_columns AS is_partition,
        storage_format
    FROM (SELECT *, generate_subscripts(entries, 1) AS place FROM accepted)
"""


def save_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the enriched sales as a table partitioned by category and region, and read it."""
    table = Workspace(spark, "saved").table("sales_transformed")
    save_table(
        enrich(read_dataset(spark, data_dir, "sales_data")),
        table,
        schemas.CATEGORY_REGION_COLUMNS,
    )
    return spark.table(table)


SAVE_SALES_TABLE_SQL = f"""
    SELECT * EXCLUDE (category, region), category, region
    FROM {enriched_sql(partition_round_trip_sql("sales_data"))}
"""


def save_product_totals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save revenue and units sold per product as an unpartitioned table, and read it back."""
    table = Workspace(spark, "saved").table("product_totals")
    totals = product_totals(read_dataset(spark, data_dir, "sales_data"))
    save_table(
        totals.withColumn("total_revenue", round_to_cents(F.col("total_revenue"))),
        table,
    )
    return spark.table(table)


SAVE_PRODUCT_TOTALS_TABLE_SQL = f"""
    SELECT product_name, category, {TOTAL_REVENUE} AS total_revenue,
        sum(quantity)::BIGINT AS total_quantity
    FROM sales_data GROUP BY product_name, category
"""


def read_single_partition(
    spark: SparkSession,
    data_dir: str,
    category: str = "Toys, Games",
    region: str = "Ashvarra",
) -> DataFrame:
    """Save the sales partitioned by category and region, and read a single partition's files."""
    table = stage_as_table(spark, data_dir, "sales_data")
    partition_df = read_partition(
        spark, table, {"category": category, "region": region}
    )
    return partition_df.select(schemas.SALES.names)


READ_ONE_PARTITION_SQL = """
    SELECT * FROM sales_data WHERE category = 'Toys, Games' AND region = 'Ashvarra'
"""


def list_sales_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the sales partitioned by category and region, and list the catalog's partition names."""
    return list_partitions(spark, stage_as_table(spark, data_dir, "sales_data"))


def _escape_partition_value_sql(expr: str) -> str:
    return rf"""coalesce(
        array_to_string([
            if(regexp_matches(c, '[\x01-\x1f\x7f"#%''*/:=?\\\[\]^{{]'), printf('%%%02X', ord(c)), c)
            FOR c IN split({expr}, '')
        ], ''),
        '__HIVE_DEFAULT_PARTITION__'
    )"""


LIST_SALES_PARTITIONS_SQL = f"""
    SELECT 'category=' || {_escape_partition_value_sql("category")} || '/region='
        || {_escape_partition_value_sql("region")} AS partition_name, category, region
    FROM (SELECT DISTINCT category, region FROM {partition_round_trip_sql("sales_data")})
"""


def list_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the sales and monthly sales in two databases, and return the catalog inventory.

    Writes ``analytics.sales_data`` and ``sample_db.sales_data_sample``, replacing any existing
    tables with those names.
    """
    workspace = Workspace(spark, "warehouse")
    table_specs = {
        "analytics.sales_data": ("sales_data", SALES_AS_JSON),
        "sample_db.sales_data_sample": ("monthly_sales", SALES_BY_MONTH),
    }
    for table, (dataset, layout) in table_specs.items():
        database, name = table.split(".")
        create_database(spark, database, workspace.path(f"{database}.db"))
        df = read_dataset(spark, data_dir, dataset)
        table_dir = workspace.path(f"{database}.db/{name}")
        save_partitioned_table(
            df, table, layout, comment=f"Copy of {dataset}", location=table_dir
        )
    return build_catalog_inventory(spark, table_specs)


CATALOG_LISTING_SQL = f"""
    SELECT 'analytics' AS database_name, 'sales_data' AS table_name, 'json' AS storage_format,
        'category,region' AS partition_columns, 7 AS column_count,
        count(DISTINCT [category, region]) AS partition_count, count(*) AS row_count,
        'Copy of sales_data' AS comment, 'tillhouse' AS created_by
    FROM {partition_round_trip_sql("sales_data")}
    UNION ALL
    SELECT 'sample_db', 'sales_data_sample', 'parquet', 'year,month', 6,
        count(DISTINCT [year, month]), count(*), 'Copy of monthly_sales', 'tillhouse'
    FROM monthly_sales
"""


def round_trip_storage_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the monthly sales as Parquet, ORC and delimited text, and read all three back."""
    workspace = Workspace(spark, "formats")
    monthly_sales = read_dataset(spark, data_dir, "monthly_sales")

    def round_trip(storage_format: str) -> DataFrame:
        layout = dataclasses.replace(SALES_BY_MONTH, storage_format=storage_format)
        table = workspace.table(f"monthly_sales_{storage_format}")
        saved_table = save_partitioned_table(
            monthly_sales, table, layout, comment="Copy of monthly_sales"
        )
        return saved_table.read().select(
            F.lit(storage_format).alias("storage_format"), "*"
        )

    return union_all(map(round_trip, STORAGE_FORMATS))


STORAGE_FORMAT_COPIES_SQL = """
    SELECT unnest(['parquet', 'orc', 'textfile']) AS storage_format, * FROM monthly_sales
"""


def overwrite_all_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an entire external sales table with the feed's rows.

    Returns each partition's row count before and after, and whether the catalog still lists it.
    """
    workspace = Workspace(spark, "overwrite")
    table = workspace.table("sales")
    table_dir = workspace.path("sales")
    overwrite_folder(
        read_dataset(spark, data_dir, "sales_data"), table_dir, SALES_AS_JSON
    )
    register_external_table(
        spark, table, table_dir, SALES_AS_JSON, comment="Copy of sales_data"
    )

    def count_by_partition(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy(*schemas.CATEGORY_REGION_COLUMNS).agg(
            F.count("*").alias(count_column)
        )

    counts_before = materialize(count_by_partition(spark.table(table), "rows_before"))
    replace_registered_folder(read_dataset(spark, data_dir, "sales_feed"), table)
    counts_after = count_by_partition(spark.table(table), "rows_after")
    catalog_counts = count_by_partition(list_partitions(spark, table), "still_listed")
    comparison = combine_counts(
        [counts_before, counts_after, catalog_counts], schemas.CATEGORY_REGION_COLUMNS
    )
    return comparison.withColumn("still_listed", F.col("still_listed") > 0)


OVERWRITE_WHOLE_OUTPUT_SQL = f"""
    SELECT category, region, count(*) FILTER (NOT is_new) AS rows_before,
        count(*) FILTER (is_new) AS rows_after, bool_or(is_new) AS still_listed
    FROM (
        SELECT *, false AS is_new FROM {partition_round_trip_sql("sales_data")}
        UNION ALL SELECT *, true FROM {partition_round_trip_sql("sales_feed")}
    )
    GROUP BY category, region
"""


def overwrite_dynamic_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed over the stored sales, overwriting only the partitions present in the feed."""
    output_dir = Workspace(spark, "overwrite").root
    overwrite_folder(
        read_dataset(spark, data_dir, "sales_data"), output_dir, SALES_AS_JSON
    )
    overwrite_partitions(
        read_dataset(spark, data_dir, "sales_feed"), output_dir, SALES_AS_JSON
    )
    return read_folder(spark, output_dir, SALES_AS_JSON)


OVERWRITE_TOUCHED_PARTITIONS_SQL = f"""
    SELECT * EXCLUDE (is_new) FROM (
        SELECT *, false AS is_new FROM {partition_round_trip_sql("sales_data")}
        UNION ALL SELECT *, true FROM {partition_round_trip_sql("sales_feed")}
    )
    QUALIFY is_new = bool_or(is_new) OVER (PARTITION BY category, region)
"""
