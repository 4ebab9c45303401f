"""The warehouse's input datasets, each a Parquet file or folder under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas

DATASETS = {
    "sales_data": schemas.SALES,
    "sales_feed": schemas.SALES_FEED,
    "sales_csv_lines": schemas.NUMBERED_FILE_LINES,
    "archive_json_lines": schemas.NAMED_FILE_LINES,
    "monthly_sales": schemas.MONTHLY_SALES,
    "load_file_lines": schemas.NUMBERED_FILE_LINES,
    "load_requests": schemas.LOAD_REQUESTS,
    "table_requests": schemas.TABLE_REQUESTS,
}


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``DATASETS`` with its declared schema."""
    return spark.read.schema(DATASETS[name]).parquet(dataset_path(data_dir, name))
