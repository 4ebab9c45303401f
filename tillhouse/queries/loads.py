"""Validation and execution of requests to load CSV files into the monthly table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.catalog.inspection import describe_tables
from tillhouse.catalog.partitions import PartitionedTable
from tillhouse.functions.money import finite_sum, round_to_cents
from tillhouse.operators.joins import combine_counts
from tillhouse.plans.loads import PartitionLoader, LoadReceipt, iter_valid_loads
from tillhouse.plans.maintenance import compact_small_files
from tillhouse.plans.table_requests import parse_table_request, create_defined_table
from tillhouse.quality.load_requests import validate_requests, compute_id_overlap
from tillhouse.queries.sql_fragments import (
    field_sql,
    finite_sum_sql,
    money_sql,
    split_lines_sql,
)
from tillhouse.queries.working_copies import stage_as_csv_files, stage_as_table
from tillhouse.session import create_literal_df, log_dataframe
from tillhouse.sources.datasets import read_dataset
from tillhouse.workspace import Workspace, materialize

_VALIDATED_REQUESTS = """(
    SELECT load_id, file_id, coalesce(is_overwrite, false) AS replaces,
        lower(replace(partition_spec, ' ', '')) AS spec,
        CASE
            WHEN file_id IS NULL OR coalesce(partition_spec, '') = '' THEN 'missing_argument'
            WHEN delivered IS NULL THEN 'missing_file'
            WHEN regexp_replace(spec, '=[0-9]{1,4}', '=#', 'g')
                IN ('year=#,month=#', 'month=#,year=#') AND spec NOT LIKE '%#%' THEN 'ok'
            ELSE 'bad_spec'
        END AS status,
        if(status = 'ok', regexp_extract(spec, 'year=([0-9]+)', 1), NULL)::INT AS year,
        if(status = 'ok', regexp_extract(spec, 'month=([0-9]+)', 1), NULL)::INT AS month
    FROM load_requests
    LEFT JOIN (SELECT DISTINCT file_id, true AS delivered FROM load_file_lines) USING (file_id)
)"""

_FILE_ROWS = f"""(
    SELECT file_id, {field_sql(1, "BIGINT")} AS id, {field_sql(2)} AS product,
        {field_sql(3, "DOUBLE")} AS amount, {field_sql(4)} AS sale_date
    FROM {split_lines_sql("load_file_lines")}
)"""


def _loaded_table_sql(condition: str, initial_table: str = "monthly_sales") -> str:
    """Build SQL for the monthly table after applying the valid requests matching ``condition``."""
    return f"""
        WITH loads AS (SELECT * FROM {_VALIDATED_REQUESTS} WHERE status = 'ok' AND {condition}),
        written AS (
            SELECT * FROM {initial_table}
            UNION ALL BY NAME SELECT * FROM loads JOIN {_FILE_ROWS} USING (file_id)
        )
        SELECT id, product, amount, sale_date, year, month FROM written
        WHERE NOT EXISTS (
            SELECT 1 FROM loads later
            WHERE later.replaces AND later.year = written.year AND later.month = written.month
                AND coalesce(later.load_id > written.load_id, true)
        )
    """


def validate_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load request's validation status and, if valid, its target partition."""
    return _read_validated_requests(spark, data_dir).select(
        "load_id", "status", "year", "month"
    )


VALIDATE_LOAD_REQUESTS_SQL = (
    f"SELECT load_id, status, year, month FROM {_VALIDATED_REQUESTS}"
)


def load_overlap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sale ids that each valid load request would add, duplicate or remove."""
    return compute_id_overlap(
        read_dataset(spark, data_dir, "monthly_sales"),
        read_dataset(spark, data_dir, "load_requests"),
        read_dataset(spark, data_dir, "load_file_lines"),
    )


LOAD_OVERLAP_CHECK_SQL = f"""
    WITH offered AS (SELECT DISTINCT file_id, id FROM {_FILE_ROWS} WHERE id IS NOT NULL),
    present AS (SELECT DISTINCT year, month, id FROM monthly_sales WHERE id IS NOT NULL)
    SELECT load_id, year, month, in_file - in_both AS new_ids, in_both AS shared_ids,
        in_month - in_both AS lost_ids
    FROM (
        SELECT *,
            (SELECT count(*) FROM offered WHERE file_id = r.file_id) AS in_file,
            (SELECT count(*) FROM present WHERE year = r.year AND month = r.month) AS in_month,
            (
                SELECT count(*) FROM offered JOIN present USING (id)
                WHERE file_id = r.file_id AND year = r.year AND month = r.month
            ) AS in_both
        FROM {_VALIDATED_REQUESTS} r WHERE status = 'ok'
    )
"""


def load_partition_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the append requests and return each load's row count and resulting partition totals."""
    _, receipts = _apply_requests(
        spark, data_dir, ~F.col("is_overwrite").eqNullSafe(True)
    )
    return create_literal_df(
        spark,
        [
            (
                receipt.load.load_id,
                receipt.load.partition["year"],
                receipt.load.partition["month"],
                receipt.rows_loaded,
                receipt.partition_rows,
                receipt.partition_sum,
            )
            for receipt in receipts
        ],
        "load_id long, year int, month int, rows_loaded long, partition_rows long, "
        "partition_amount double",
    )


LOAD_PARTITION_APPEND_SQL = f"""
    WITH loads AS (SELECT * FROM {_VALIDATED_REQUESTS} WHERE status = 'ok' AND NOT replaces),
    written AS (
        SELECT year, month, amount, NULL AS written_by FROM monthly_sales
        UNION ALL SELECT year, month, amount, load_id FROM loads JOIN {_FILE_ROWS} USING (file_id)
    )
    SELECT load_id, loads.year, loads.month, count(*) FILTER (written_by = load_id) AS rows_loaded,
        count(written.year) AS partition_rows, sum(amount) AS partition_amount
    FROM loads LEFT JOIN written ON written.year = loads.year AND written.month = loads.month
        AND coalesce(written_by, load_id) <= load_id
    GROUP BY load_id, loads.year, loads.month
"""


def load_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the overwrite requests and return the monthly table."""
    table, _ = _apply_requests(spark, data_dir, F.col("is_overwrite"))
    return spark.table(table)


LOAD_PARTITION_OVERWRITE_SQL = _loaded_table_sql("replaces")


def replay_partition_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each valid request in the backlog once and return the monthly table."""
    table, _ = _apply_requests(spark, data_dir, F.lit(True))
    return spark.table(table)


REPLAY_PARTITION_LOADS_SQL = _loaded_table_sql("true")


def merge_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all requests, compact the resulting small files, and return file and row counts."""
    table, _ = _apply_requests(spark, data_dir, F.lit(True))
    return compact_small_files(spark, table)


def recreate_loaded_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate a populated Parquet table as ORC at the same location and apply all load requests.

    Returns monthly row counts (initial, after recreation and after loading) and final amounts.
    """
    workspace = Workspace(spark, "recreate")

    def create_table(storage_format: str) -> PartitionedTable:
        definition = parse_table_request(
            database_name=workspace.database,
            table_name="monthly_sales",
            column_list="id bigint, product string, amount double, sale_date string",
            partition_list="year int, month int",
            storage_format=storage_format,
        )
        create_defined_table(
            spark, definition, workspace.path("tables"), workspace.path("outside")
        )
        log_dataframe("Created", describe_tables(spark, [definition.table]))
        return PartitionedTable(spark, definition.table)

    def aggregate_by_month(
        table: PartitionedTable, count_alias: str, *extra_aggs: Column
    ) -> DataFrame:
        return (
            table.read()
            .groupBy(*schemas.MONTH)
            .agg(F.count("*").alias(count_alias), *extra_aggs)
        )

    parquet_table = create_table("parquet")
    parquet_table.append(read_dataset(spark, data_dir, "monthly_sales"))
    initial_counts = materialize(aggregate_by_month(parquet_table, "rows_before"))
    orc_table = create_table("orc")
    recreated_counts = materialize(aggregate_by_month(orc_table, "rows_recreated"))
    _apply_requests(spark, data_dir, F.lit(True), orc_table.name)
    final_totals = aggregate_by_month(
        orc_table,
        "rows_after",
        round_to_cents(finite_sum(F.col("amount"))).alias("amount_after"),
    )
    return combine_counts(
        [initial_counts, recreated_counts, final_totals], schemas.MONTH
    )


RECREATE_LOADED_TABLE_SQL = f"""
    SELECT year, month, count(is_old) AS rows_before, 0::BIGINT AS rows_recreated,
        count(*) - count(is_old) AS rows_after,
        {money_sql(finite_sum_sql("amount"))} AS amount_after
    FROM (
        SELECT year, month, true AS is_old FROM monthly_sales
        UNION ALL BY NAME ({_loaded_table_sql("true", "(FROM monthly_sales LIMIT 0)")})
    )
    GROUP BY year, month
"""


def _read_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_dataset(spark, data_dir, "load_requests")
    return validate_requests(requests, read_dataset(spark, data_dir, "load_file_lines"))


def _apply_requests(
    spark: SparkSession, data_dir: str, condition: Column, table: str | None = None
) -> tuple[str, list[LoadReceipt]]:
    table = table or stage_as_table(spark, data_dir, "monthly_sales")
    staging_dir = stage_as_csv_files(spark, data_dir, "load_file_lines")
    loads = iter_valid_loads(
        _read_validated_requests(spark, data_dir).filter(condition), staging_dir
    )
    loader = PartitionLoader(spark, table, backlog="load_requests", sum_column="amount")
    return table, loader.apply(loads)
