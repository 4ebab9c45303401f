"""Sales ETL job: enrich sales and write the detail and three statistics outputs as JSON.

The input is scanned twice and never cached. The first pass reads only four columns and aggregates
by category and region, from which all three statistics are derived. Unreadable input fails in this
pass, before any existing output is overwritten. The second pass writes the detail output.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.hashing import row_checksum
from tillhouse.operators import statistics
from tillhouse.operators.enrich import enrich
from tillhouse.session import log_dataframe
from tillhouse.sources.filesystem import Location
from tillhouse.sources.folders import (
    normalize_partition_values,
    check_partition_values,
    check_input_not_overwritten,
    rebalance_by_partition,
    read_folder,
    overwrite_folder,
)
from tillhouse.sources.layouts import Layout
from tillhouse.workspace import materialize

log = logging.getLogger(__name__)

# Each output name is used as both the directory name and the table name.
DETAIL = "sales_transformed"
CATEGORY_STATS = "sales_category_stats"
REGION_STATS = "sales_region_stats"
PAIR_STATS = "sales_category_region_stats"

OUTPUTS = {
    DETAIL: Layout(schemas.ENRICHED_SALES, schemas.CATEGORY_REGION_COLUMNS, "json"),
    CATEGORY_STATS: Layout(schemas.CATEGORY_STATS, (), "json"),
    REGION_STATS: Layout(schemas.REGION_STATS, (), "json"),
    PAIR_STATS: Layout(schemas.CATEGORY_REGION_STATS, ("category",), "json"),
}

_RUN_ID_MARKER = "_RUN_ID"
_SAMPLE_ROWS = 5


def run_sales_job(
    sales: DataFrame,
    output_root: str,
    *,
    run_id: str | None = None,
    on_written: Callable[[str], None] = lambda output_name: None,
    detail_compression: str | None = None,
) -> int:
    """Overwrite the four output directories under ``output_root`` and return the input row count.

    A failed job can be rerun without cleanup. The detail write is skipped if an earlier attempt
    with the same ``run_id`` completed it and the input checksum is unchanged.
    ``on_written`` is called with each output's name as soon as that output is complete.
    ``detail_compression`` is the compression codec for the detail JSON files, such as ``gzip``.
    """
    check_input_not_overwritten(
        sales, *(output_folder(output_root, output_name) for output_name in OUTPUTS)
    )
    log_dataframe("Some of the sales", sales.limit(_SAMPLE_ROWS))

    checksum = row_checksum(schemas.SALES.names) if run_id else F.lit(0)
    totals = statistics.aggregate_totals(
        normalize_partition_values(sales, schemas.CATEGORY_REGION_COLUMNS),
        *schemas.CATEGORY_REGION_COLUMNS,
        checksum=checksum,
    )
    # There is only one row per detail partition, so coalesce to avoid further shuffles.
    pair_totals = materialize(totals).coalesce(1)
    check_partition_values(pair_totals, schemas.CATEGORY_REGION_COLUMNS)
    rows_read, input_checksum = pair_totals.agg(
        F.zeroifnull(F.sum("sale_count")), F.sum("checksum")
    ).first()

    # The marker is stored in the detail directory, so an overwrite by another run invalidates it.
    run_marker = (
        Location(sales.sparkSession, output_folder(output_root, DETAIL))
        / _RUN_ID_MARKER
    )
    run_fingerprint = f"{run_id} {rows_read} {input_checksum}"
    if run_id and run_marker.exists() and run_marker.read_text() == run_fingerprint:
        log.info("Run %s has written its detail already", run_id)
    else:
        _write_detail(sales, output_folder(output_root, DETAIL), detail_compression)
        if run_id:
            run_marker.write_text(run_fingerprint)
    on_written(DETAIL)

    for output_name, stats_df in build_statistics_outputs(pair_totals).items():
        log_dataframe(output_name, stats_df)
        overwrite_folder(
            stats_df, output_folder(output_root, output_name), OUTPUTS[output_name]
        )
        on_written(output_name)

    log.info(
        "Read %d sales and wrote %s to %s", rows_read, ", ".join(OUTPUTS), output_root
    )
    return rows_read


def build_statistics_outputs(pair_totals: DataFrame) -> dict[str, DataFrame]:
    """Build the three statistics outputs, keyed by name, from the category/region totals."""
    return {
        CATEGORY_STATS: statistics.compute_category_stats(
            statistics.roll_up(pair_totals, "category")
        ),
        REGION_STATS: statistics.compute_region_stats(
            statistics.roll_up(pair_totals, "region")
        ),
        PAIR_STATS: statistics.compute_pair_stats(pair_totals),
    }


def output_folder(output_root: str, output_name: str) -> str:
    return f"{output_root}/{output_name}"


def read_output(spark: SparkSession, output_root: str, output_name: str) -> DataFrame:
    """Read one of the ``OUTPUTS`` from its directory."""
    return read_folder(
        spark, output_folder(output_root, output_name), OUTPUTS[output_name]
    )


def _write_detail(sales: DataFrame, output_dir: str, compression: str | None) -> None:
    # Enrich after rebalancing so the derived columns are not shuffled.
    detail = enrich(
        rebalance_by_partition(
            sales.select(schemas.SALES.names), schemas.CATEGORY_REGION_COLUMNS
        )
    )
    options = {"compression": compression} if compression else {}
    overwrite_folder(detail, output_dir, OUTPUTS[DETAIL], cluster=False, **options)
