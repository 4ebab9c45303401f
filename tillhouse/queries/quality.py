"""Data quality checks on the input files, the raw sales and the feed."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.operators.sampling import sample_per_group
from tillhouse.quality.csv_lines import validate_headers, validate_and_quarantine_lines
from tillhouse.quality.lateness import compute_lateness_by_region
from tillhouse.quality.profiles import (
    profile_columns,
    measure_partition_skew,
    find_duplicate_ids,
    find_spelling_variants,
)
from tillhouse.queries.sql_fragments import (
    SPELLING_VARIANTS,
    day_sql,
    field_sql,
    split_lines_sql,
    partition_round_trip_sql,
)
from tillhouse.sources.datasets import read_dataset
from tillhouse.workspace import Workspace


def check_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each sales file's header against the schema's column names and order."""
    return validate_headers(read_dataset(spark, data_dir, "sales_csv_lines"))


CHECK_CSV_HEADERS_SQL = f"""
    WITH files AS (
        SELECT file_id, arg_min(line_text, line_no) FILTER (trim(line_text, ' ') <> '') AS header,
            count(*) FILTER (trim(line_text, ' ') <> '') AS filled_lines
        FROM sales_csv_lines GROUP BY file_id
    )
    SELECT file_id, header,
        CASE
            WHEN header IS NULL THEN 'empty'
            WHEN names = {schemas.SALES.names} THEN 'ok'
            WHEN list_sort(names) = list_sort({schemas.SALES.names}) THEN 'reordered'
            ELSE 'mismatch'
        END AS status,
        greatest(filled_lines - 1, 0) AS data_lines
    FROM (SELECT *, [trim(name, ' ') FOR name IN split(lower(header), ',')] AS names FROM files)
"""


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid CSV lines as sales, quarantine invalid ones, and return the quarantined lines."""
    lines = read_dataset(spark, data_dir, "sales_csv_lines")
    return validate_and_quarantine_lines(
        lines, Workspace(spark, "screening").root
    ).quarantined


QUARANTINE_BAD_LINES_SQL = f"""
    SELECT file_id, line_no, line_text,
        CASE
            WHEN len(fields) <> 7 THEN 'field_count'
            WHEN fields[1] IS NOT NULL AND {field_sql(1, "BIGINT")} IS NULL THEN 'id'
            WHEN fields[4] IS NOT NULL AND isfinite({field_sql(4, "DOUBLE")}) IS NOT TRUE
                THEN 'price'
            WHEN fields[5] IS NOT NULL AND {field_sql(5, "INT")} IS NULL THEN 'quantity'
            WHEN fields[6] IS NOT NULL AND {day_sql("fields[6]")} IS NULL THEN 'sale_date'
        END AS reason
    FROM {split_lines_sql("sales_csv_lines")} WHERE nth > 1 AND reason IS NOT NULL
"""


def profile_sales_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, distinct and invalid values in each sales column."""
    return profile_columns(read_dataset(spark, data_dir, "sales_data"))


PROFILE_SALES_COLUMNS_SQL = "UNION ALL".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(DISTINCT {name}) AS distinct_count, count({name}) FILTER ({invalid_condition}) AS unusable_count
    FROM sales_data
    """
    for name, invalid_condition in {
        "id": "false",
        "product_name": "trim(product_name, ' ') = ''",
        "category": "trim(category, ' ') = ''",
        "price": "NOT isfinite(price)",
        "quantity": "false",
        "sale_date": f"{day_sql()} IS NULL",
        "region": "trim(region, ' ') = ''",
    }.items()
)


def repeated_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate sale ids, covering both exact duplicates and conflicting records."""
    return find_duplicate_ids(read_dataset(spark, data_dir, "sales_data"))


REPEATED_ID_REPORT_SQL = """
    SELECT id, count(*) AS row_count,
        count(DISTINCT (product_name, category, price, quantity, sale_date, region))
            AS version_count,
        concat_ws(
            ',',
            if(count(DISTINCT [product_name]) > 1, 'product_name', NULL),
            if(count(DISTINCT [category]) > 1, 'category', NULL),
            if(count(DISTINCT [price]) > 1, 'price', NULL),
            if(count(DISTINCT [quantity]) > 1, 'quantity', NULL),
            if(count(DISTINCT [sale_date]) > 1, 'sale_date', NULL),
            if(count(DISTINCT [region]) > 1, 'region', NULL)
        ) AS differing_columns
    FROM sales_data WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product, category and region spelling variants with their canonical spellings."""
    return find_spelling_variants(read_dataset(spark, data_dir, "sales_data"))


LABEL_SPELLING_VARIANTS_SQL = f"SELECT * FROM {SPELLING_VARIANTS}"


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew that partitioning the sales by category and region would produce."""
    return measure_partition_skew(read_dataset(spark, data_dir, "sales_data"))


PARTITION_SKEW_REPORT_SQL = f"""
    SELECT category, region, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share,
        count(*) / median(count(*)) OVER () AS times_median
    FROM {partition_round_trip_sql("sales_data")} GROUP BY category, region
"""


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and maximum delays of late and out-of-order feed rows per region."""
    return compute_lateness_by_region(read_dataset(spark, data_dir, "sales_feed"))


FEED_LATENESS_SQL = f"""
    SELECT region, count(*) AS row_count, count(*) FILTER (delay > 0) AS late_rows,
        max(delay)::INT AS max_delay_days, count(*) FILTER (lag_micros > 0) AS out_of_order_rows,
        greatest(max(lag_micros), 0) // 1000000 AS max_lag_seconds
    FROM (
        SELECT region, sent_at::DATE - {day_sql()} AS delay,
            epoch_us(max(sent_at) OVER (ORDER BY feed_id)) - epoch_us(sent_at) AS lag_micros
        FROM sales_feed
    )
    GROUP BY region
"""


def sample_sales_per_pair(
    spark: SparkSession, data_dir: str, sample_size: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, stratified audit sample covering every category-region pair."""
    sales = read_dataset(spark, data_dir, "sales_data")
    sample = sample_per_group(sales, schemas.CATEGORY_REGION_COLUMNS, sample_size, seed)
    return sample.withColumnRenamed("group_rows", "pair_rows")
