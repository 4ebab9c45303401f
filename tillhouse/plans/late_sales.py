"""Append late-arriving files to the published detail table and recompute the statistics."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.catalog.specs import format_spec, parse_spec
from tillhouse.catalog.tables import replace_registered_folder
from tillhouse.operators import statistics
from tillhouse.operators.enrich import enrich
from tillhouse.plans.loads import Load, PartitionLoader, LoadReceipt
from tillhouse.plans.publishing import open_tables
from tillhouse.plans.sales_job import DETAIL, build_statistics_outputs
from tillhouse.plans.verification import check_statistics
from tillhouse.sources.filesystem import Location
from tillhouse.sources.folders import read_exact_path, stage_partitions
from tillhouse.sources.layouts import SALES_AS_PARQUET
from tillhouse.workspace import materialize, materialization_scope

_FILE_COLUMNS = StructType(
    [
        field
        for field in schemas.SALES
        if field.name not in schemas.CATEGORY_REGION_COLUMNS
    ]
)


def write_partition_files(sales: DataFrame, folder: str) -> Iterator[tuple[str, str]]:
    """Write sales as Parquet by category and region, and yield each partition's path and spec."""
    landing_dir = Location(sales.sparkSession, folder)
    for partition, staged in stage_partitions(
        sales, landing_dir, SALES_AS_PARQUET
    ).items():
        yield str(landing_dir / staged.folder), format_spec(
            dict(zip(schemas.CATEGORY_REGION_COLUMNS, partition, strict=True))
        )


@materialization_scope()
def load_late_files(
    spark: SparkSession, database: str, files: Iterable[tuple[str, str]], backlog: str
) -> list[LoadReceipt]:
    """Enrich the rows of each ``(path, spec)`` and append them to the specified partition.

    To resume an interrupted run, call again with the same files and ``backlog``; no file is loaded
    twice. Raises if the sale counts of the four tables do not match afterwards.
    """
    loads = [
        Load(load_id, path, parse_spec(spec))
        for load_id, (path, spec) in enumerate(sorted(files))
    ]
    loader = PartitionLoader(
        spark, f"{database}.{DETAIL}", backlog, read=_read, prepare=enrich
    )
    receipts = loader.apply(loads)

    totals = materialize(
        statistics.aggregate_totals(
            open_tables(spark, database)[DETAIL], *schemas.CATEGORY_REGION_COLUMNS
        )
    )
    for output, stats in build_statistics_outputs(totals).items():
        replace_registered_folder(stats, f"{database}.{output}")
    check_statistics(
        open_tables(spark, database), totals.agg(F.sum("sale_count")).first()[0] or 0
    )
    return receipts


def _read(spark: SparkSession, path: str, _table_columns: StructType) -> DataFrame:
    return read_exact_path(
        spark.read.schema(_FILE_COLUMNS).parquet, Location(spark, path)
    )
