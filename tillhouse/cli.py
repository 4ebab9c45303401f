"""Command-line interface for running warehouse jobs from a shell or a scheduler.

Commands exit with status 0 on success, 1 on failure and 2 on a usage error.
"""

import argparse
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillhouse import schemas
from tillhouse.catalog.definitions import TableDefinitionStore
from tillhouse.catalog.inspection import (
    build_catalog_inventory,
    describe_tables,
    list_partitions,
)
from tillhouse.catalog.partitions import PartitionedTable
from tillhouse.catalog.quoting import quote_identifier
from tillhouse.catalog.specs import parse_spec
from tillhouse.plans import json_archive, maintenance, monthly, releases, table_requests
from tillhouse.plans.export import export_in_order
from tillhouse.plans.loads import load_partition
from tillhouse.plans.mirror import mirror_table
from tillhouse.plans.publishing import publish, register_outputs
from tillhouse.plans.sales_job import run_sales_job
from tillhouse.plans.upsert import merge_feed
from tillhouse.plans.verification import verify_tables
from tillhouse.quality.csv_lines import validate_headers, validate_and_quarantine_lines
from tillhouse.queries import available_queries
from tillhouse.session import log_dataframe
from tillhouse.sources.csv_files import read_sales_files
from tillhouse.sources.filesystem import Location
from tillhouse.sources.line_files import read_line_files
from tillhouse.streaming import running_totals, sale_versions
from tillhouse.streaming.inputs import read_feed_stream
from tillhouse.streaming.sales_files import start_detail_stream
from tillhouse.workspace import materialization_scope

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

_MAX_DISPLAY_ROWS = 20
_TABLE_ARGUMENTS = {"table", "archive", "copy"}
_OUTPUT_PATH_ARGUMENTS = {"output", "folder", "undated_folder", "checkpoint"}

# Maps each feed job to the functions that start its stream and read its output table.
_FEED_JOBS = {
    "category-stats": (
        running_totals.start_category_stats_stream,
        running_totals.read_category_stats,
    ),
    "hourly-revenue": (
        running_totals.start_hourly_revenue_stream,
        running_totals.read_hourly_revenue,
    ),
    "latest-sales": (
        sale_versions.start_latest_sales_stream,
        sale_versions.read_latest_sales,
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        spark_conf = {"spark.ui.enabled": "false"} | dict(arguments.conf)
        builder = SparkSession.builder.appName(f"tillhouse {arguments.command}")
        spark = builder.config(map=spark_conf).getOrCreate()
        _validate_output_paths(spark, arguments)
        with materialization_scope(), _persist_table_definitions(spark, arguments):
            arguments.run(spark, arguments)
    except Exception as error:
        if not isinstance(error, (ValueError, OSError)):
            log.exception("Details of the failure")
        cause = getattr(error, "java_exception", error)
        log.error(
            "%s failed: %s", arguments.command, str(cause).strip().partition("\n")[0]
        )
        return 1
    return 0


def partition_spec(text: str) -> dict[str, str | None]:
    """Read ``year=2024,month=1``. A value in quotes may hold commas and spaces."""
    try:
        return parse_spec(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form name=value")
    return name, value


def _validate_output_paths(spark: SparkSession, arguments: Arguments) -> None:
    options = vars(arguments)
    for name in options.keys() & _OUTPUT_PATH_ARGUMENTS if "input" in options else ():
        if Location(spark, options[name]).is_within(Location(spark, arguments.input)):
            raise ValueError(
                "The output must lie outside the input, or the next run would read it"
            )


@contextmanager
def _persist_table_definitions(
    spark: SparkSession, arguments: Arguments
) -> Iterator[None]:
    """Without a metastore, restore the command's databases on entry and save them on exit."""
    definitions = TableDefinitionStore(spark, spark.conf.get("spark.sql.warehouse.dir"))
    options = vars(arguments)
    tables = [
        options[name] for name in options.keys() & _TABLE_ARGUMENTS
    ] + options.get("tables", [])
    databases = {
        options.get("database"),
        *(name.rpartition(".")[0] or "default" for name in tables),
    }
    if options.get("tables") == []:
        databases = set(definitions.databases())
    if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
        databases = set()

    for database in databases - {None}:
        definitions.reopen(database, skip_missing=True)
    try:
        yield
    finally:
        for database in databases - {None}:
            if spark.catalog.databaseExists(quote_identifier(database)):
                definitions.remember(database)


def _validate_files(spark: SparkSession, arguments: Arguments) -> None:
    """Report unexpected headers in sales CSV files, write valid lines and quarantine the rest."""
    lines = read_line_files(spark, arguments.input).withColumnRenamed(
        "file_path", "file_id"
    )
    log_dataframe(
        "Files with an unexpected header",
        validate_headers(lines).filter("status != 'ok'"),
    )
    quarantined = validate_and_quarantine_lines(lines, arguments.output).quarantined
    log_dataframe(
        "Quarantined lines by reason",
        quarantined.groupBy("reason").count().orderBy("reason"),
    )


def _run_job(spark: SparkSession, arguments: Arguments) -> None:
    """Build the partitioned detail output and three aggregates from sales CSV files."""
    sales = read_sales_files(
        spark, arguments.input, check_headers=arguments.check_headers
    )
    if arguments.database:
        publish(sales, arguments.output, arguments.database, arguments.run_id)
    else:
        run_sales_job(sales, arguments.output, run_id=arguments.run_id)


def _register_outputs(spark: SparkSession, arguments: Arguments) -> None:
    """Register the four outputs of an earlier run as external tables."""
    register_outputs(spark, arguments.output, arguments.database)


def _verify_outputs(spark: SparkSession, arguments: Arguments) -> None:
    """Report metrics for the four registered tables, failing if any is unreadable or inconsistent."""
    log_dataframe("Key figures", verify_tables(spark, arguments.database))


def _publish_release(spark: SparkSession, arguments: Arguments) -> None:
    """Run the sales job as a new release, then switch all readers to it at once."""
    sales = read_sales_files(spark, arguments.input)
    releases.publish_release(sales, arguments.output, arguments.database)


def _switch_release(spark: SparkSession, arguments: Arguments) -> None:
    """Switch all readers to an earlier release."""
    releases.switch_release(spark, arguments.database, arguments.release)


def _stream_sales(spark: SparkSession, arguments: Arguments) -> None:
    """Append the enriched rows of each new sales CSV file to a partitioned directory."""
    start_detail_stream(
        spark, arguments.input, arguments.output, arguments.checkpoint, arguments.every
    ).awaitTermination()


def _stream_feed(spark: SparkSession, arguments: Arguments) -> None:
    """Stream a Parquet feed to maintain running totals or the latest version of each sale."""
    start_stream, read_table = _FEED_JOBS[arguments.keep]
    start_stream(
        read_feed_stream(spark, arguments.feed), arguments.folder, arguments.every
    ).awaitTermination()
    log_dataframe(
        arguments.keep, read_table(spark, arguments.folder), _MAX_DISPLAY_ROWS
    )


def _create_table(spark: SparkSession, arguments: Arguments) -> None:
    """Create an empty partitioned table, replacing any existing table with the same name."""
    database, _, name = arguments.table.rpartition(".")
    definition = table_requests.parse_table_request(
        database_name=database,
        table_name=name,
        column_list=arguments.columns,
        partition_list=arguments.partitions,
        storage_format=arguments.format,
        folder=arguments.folder,
    )
    warehouse_dir = arguments.warehouse or spark.conf.get("spark.sql.warehouse.dir")
    table_requests.create_defined_table(
        spark, definition, warehouse_dir, arguments.location
    )
    log_dataframe("Created", describe_tables(spark, [definition.table]))


def _load_partition(spark: SparkSession, arguments: Arguments) -> None:
    """Load a headerless CSV file into one partition and count the partition's rows."""
    load_partition(
        spark,
        arguments.table,
        arguments.file,
        arguments.partition,
        overwrite=arguments.overwrite,
        ticket=arguments.ticket,
    )


def _seed_months(spark: SparkSession, arguments: Arguments) -> None:
    """Overwrite the given partitions of a monthly table with the sales for those months."""
    sales = read_sales_files(spark, arguments.input)
    seeds = {
        tuple(month): monthly.select_month_sales(sales, *month)
        for month in arguments.month
    }
    log_dataframe(
        "First rows by id",
        monthly.seed_months(spark, arguments.table, seeds),
        _MAX_DISPLAY_ROWS,
    )


def _backfill(spark: SparkSession, arguments: Arguments) -> None:
    """Rebuild a monthly table from sales CSV files, writing undated sales separately."""
    sales = read_sales_files(spark, arguments.input)
    monthly.backfill_months(
        sales, arguments.table, arguments.folder, arguments.undated_folder
    )


def _export(spark: SparkSession, arguments: Arguments) -> None:
    """Export a table to Parquet, globally sorted by one column when read in file name order."""
    export_in_order(
        spark.table(quote_identifier(arguments.table)), arguments.key, arguments.output
    )


def _merge(spark: SparkSession, arguments: Arguments) -> None:
    """Upsert a Parquet feed of new and corrected sales into a sales table by id."""
    merge_feed(
        spark.read.schema(schemas.SALES_FEED).parquet(arguments.feed), arguments.table
    )


def _recover_partitions(spark: SparkSession, arguments: Arguments) -> None:
    """Sync a table's partitions in the catalog with its directory."""
    PartitionedTable(spark, arguments.table).sync_with_folder()
    log_dataframe("Partitions", list_partitions(spark, arguments.table))


def _deduplicate_table(spark: SparkSession, arguments: Arguments) -> None:
    """Remove exact duplicate rows from a partitioned table."""
    deduplicated = maintenance.drop_copies(spark, arguments.table)
    log_dataframe(
        "Rows by number of copies",
        deduplicated.groupBy("copies").count().orderBy("copies"),
    )


def _fix_misplaced_rows(spark: SparkSession, arguments: Arguments) -> None:
    """Move the rows of a monthly table to the partition matching their sale date."""
    log_dataframe(
        "Moves",
        maintenance.reassign_partitions_by_date(spark, arguments.table).orderBy(
            *schemas.MONTH
        ),
    )


def _compact_table(spark: SparkSession, arguments: Arguments) -> None:
    """Compact table partitions that have accumulated many small files from appends."""
    log_dataframe("Partitions", maintenance.compact_small_files(spark, arguments.table))


def _archive_partitions(spark: SparkSession, arguments: Arguments) -> None:
    """Move the partitions before a cutoff to an archive table."""
    cutoff = PartitionedTable(spark, arguments.table).partition(arguments.before)
    archived = maintenance.archive_partitions_before(
        spark, arguments.table, arguments.archive, cutoff
    )
    log.info("Archived %d partitions", len(archived))


def _compact_archive(spark: SparkSession, arguments: Arguments) -> None:
    """Copy a JSON archive to another directory, compacting the files in each partition."""
    log_dataframe(
        "Partitions",
        json_archive.compact_archive(spark, arguments.source, arguments.target),
    )


def _mirror_table(spark: SparkSession, arguments: Arguments) -> None:
    """Create or update a verified copy of a partitioned table."""
    log_dataframe(
        "Partitions",
        mirror_table(spark, arguments.table, arguments.copy, arguments.format),
    )


def _show_inventory(spark: SparkSession, arguments: Arguments) -> None:
    """List tables with their format, partitioning, size and properties."""
    log_dataframe("Tables", build_catalog_inventory(spark, arguments.tables or None))


def _run_query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a predefined query on a data directory, and show or write the result."""
    result = available_queries()[arguments.name](spark, arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        log_dataframe(arguments.name, result, arguments.rows)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, name=value",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *positional: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    add_command("check-files", _validate_files, "input", "output")
    job_parser = add_command("run-job", _run_job, "input", "output")
    job_parser.add_argument(
        "--database", help="also register the outputs as tables in this database"
    )
    job_parser.add_argument(
        "--run-id", help="lets a restart of this run keep its finished detail"
    )
    job_parser.add_argument(
        "--check-headers", action="store_true", help="fail on an unexpected header"
    )

    for command_parser in (
        add_command("register", _register_outputs, "output"),
        add_command("verify", _verify_outputs),
        add_command("release", _publish_release, "input", "output"),
        add_command("switch", _switch_release, "release"),
    ):
        command_parser.add_argument("--database", default="default")

    feed_parser = add_command("follow-feed", _stream_feed, "feed", "folder")
    feed_parser.add_argument("--keep", choices=_FEED_JOBS, required=True)
    for stream_parser in (
        feed_parser,
        add_command("stream", _stream_sales, "input", "output", "checkpoint"),
    ):
        stream_parser.add_argument(
            "--every", help="keep running and look this often, such as '1 minute'"
        )

    create_parser = add_command("create-table", _create_table, "table")
    create_parser.add_argument(
        "--columns", required=True, help="such as 'id bigint, amount double'"
    )
    create_parser.add_argument(
        "--partitions", required=True, help="such as 'year int, month int'"
    )
    create_parser.add_argument(
        "--format", choices=table_requests.STORAGE_FORMATS, type=str.lower
    )
    create_parser.add_argument(
        "--warehouse", help="the root folder; by default Spark's warehouse"
    )
    location_group = create_parser.add_mutually_exclusive_group()
    location_group.add_argument(
        "--folder", help="below the root; by default DATABASE.db/TABLE"
    )
    location_group.add_argument("--location", help="the table's folder, anywhere")

    load_parser = add_command("load", _load_partition, "table", "file")
    load_parser.add_argument(
        "partition", type=partition_spec, help="such as year=2024,month=1"
    )
    load_parser.add_argument(
        "--overwrite", action="store_true", help="replace the partition's rows"
    )
    load_parser.add_argument(
        "--ticket", help="names this load, so that a retry cannot double it"
    )

    add_command("seed", _seed_months, "table", "input").add_argument(
        "--month",
        nargs=2,
        type=int,
        action="append",
        required=True,
        metavar=("YEAR", "MONTH"),
    )
    add_command("backfill", _backfill, "table", "input", "folder", "undated_folder")
    add_command("export", _export, "table", "output").add_argument(
        "--key", default="id"
    )
    add_command("merge", _merge, "table", "feed")
    add_command("recover", _recover_partitions, "table")
    add_command("drop-copies", _deduplicate_table, "table")
    add_command("refile", _fix_misplaced_rows, "table")
    add_command("merge-files", _compact_table, "table")
    add_command("expire", _archive_partitions, "table", "archive").add_argument(
        "--before",
        type=partition_spec,
        required=True,
        help="the first partition that stays",
    )
    add_command("compact", _compact_archive, "source", "target")
    add_command("mirror", _mirror_table, "table", "copy").add_argument(
        "--format",
        choices=table_requests.STORAGE_FORMATS,
        type=str.lower,
        default="parquet",
    )
    add_command("inventory", _show_inventory).add_argument(
        "tables", nargs="*", help="by default all"
    )

    query_subparsers = add_command("query", _run_query).add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query_fn in available_queries().items():
        description = query_fn.__doc__
        query_parser = query_subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        query_parser.add_argument("data_dir")
        query_parser.add_argument(
            "--output", help="a new folder to write all rows to, as Parquet"
        )
        query_parser.add_argument(
            "--rows", type=int, default=_MAX_DISPLAY_ROWS, help="how many rows to show"
        )
    return parser
