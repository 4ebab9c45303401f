"""Stage unmodified copies of the datasets for jobs that take tables or files as input."""

from pyspark.sql import SparkSession

from tillhouse.catalog.tables import save_partitioned_table
from tillhouse.sources.datasets import read_dataset
from tillhouse.sources.deliveries import write_headerless_part_files, write_part_files
from tillhouse.sources.layouts import SALES_AS_PARQUET, SALES_BY_MONTH
from tillhouse.workspace import Workspace

_LAYOUTS = {"sales_data": SALES_AS_PARQUET, "monthly_sales": SALES_BY_MONTH}
_CSV_WRITERS = {
    "sales_csv_lines": write_part_files,
    "load_file_lines": write_headerless_part_files,
}


def stage_as_table(spark: SparkSession, data_dir: str, dataset: str) -> str:
    """Save a dataset as a partitioned table in a new database and return the table name."""
    table = Workspace(spark, "copy").table(dataset)
    df = read_dataset(spark, data_dir, dataset)
    return save_partitioned_table(
        df, table, _LAYOUTS[dataset], comment=f"Copy of {dataset}"
    ).name


def stage_as_csv_files(spark: SparkSession, data_dir: str, dataset: str) -> str:
    """Write a dataset of CSV lines as files in a new landing directory and return its path."""
    landing_dir = Workspace(spark, "inbox").root
    _CSV_WRITERS[dataset](read_dataset(spark, data_dir, dataset), landing_dir)
    return landing_dir
