"""Repairs for data quality issues in the CSV files and sales data."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.quality.csv_lines import read_by_header
from tillhouse.quality.repairs import repair_invalid_dates, normalize_spellings
from tillhouse.queries.sql_fragments import (
    SPELLING_VARIANTS,
    TYPED_SALES_FIELDS,
    day_sql,
    split_lines_sql,
)
from tillhouse.sources.datasets import read_dataset


def realign_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales CSV files, mapping fields by header name rather than by position."""
    return read_by_header(read_dataset(spark, data_dir, "sales_csv_lines"))


REALIGN_SALES_FILES_SQL = f"""
    WITH lines AS (
        SELECT *, [trim(name, ' ') FOR name IN split(lower(line_text), ',')] AS words,
            list_sort(words) = list_sort({schemas.SALES.names}) AS is_header
        FROM {split_lines_sql("sales_csv_lines")}
    ), layouts AS (
        SELECT file_id, if(is_header, words, {schemas.SALES.names}) AS names
        FROM lines WHERE nth = 1
    )
    SELECT file_id, line_no, {TYPED_SALES_FIELDS}
    FROM (
        SELECT file_id, line_no,
            [fields[list_position(names, name)] FOR name IN {schemas.SALES.names}] AS fields
        FROM lines JOIN layouts USING (file_id) WHERE NOT is_header
    )
"""


def repair_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales that date-based reports exclude for malformed dates, with any repaired date."""
    return repair_invalid_dates(read_dataset(spark, data_dir, "sales_data"))


REPAIR_SALE_DATES_SQL = rf"""
    SELECT * EXCLUDE (written, meant), if(year(meant) >= 1, meant, NULL) AS repaired_date
    FROM (
        SELECT *,
            regexp_extract(
                sale_date,
                '^\s*(\d{{4}}-\d\d?-\d\d?|\d\d?\.\d\d?\.\d{{4}})([ T]\d\d?:\d\d[:.\d]*)?\s*$',
                1
            ) AS written,
            try_strptime(written, ['%Y-%m-%d', '%d.%m.%Y'])::DATE AS meant
        FROM sales_data WHERE sale_date IS NOT NULL AND {day_sql()} IS NULL
    )
"""


def unify_label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales with product, category and region normalized to canonical spellings."""
    return normalize_spellings(read_dataset(spark, data_dir, "sales_data"))


UNIFY_LABEL_SPELLINGS_SQL = f"""
    WITH variants AS {SPELLING_VARIANTS}
    SELECT id, coalesce(p.usual_spelling, product_name) AS product_name,
        coalesce(c.usual_spelling, category) AS category, price, quantity, sale_date,
        coalesce(r.usual_spelling, region) AS region
    FROM sales_data
    LEFT JOIN variants p ON p.column_name = 'product_name' AND p.spelling = product_name
    LEFT JOIN variants c ON c.column_name = 'category' AND c.spelling = category
    LEFT JOIN variants r ON r.column_name = 'region' AND r.spelling = region
"""
