"""Create partitioned tables from user-supplied names, column lists, formats and locations."""

import logging
import posixpath
import re
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tillhouse.catalog.inspection import list_partitions, get_table_info
from tillhouse.catalog.partitions import PartitionedTable
from tillhouse.catalog.quoting import validate_identifier, quote_identifier
from tillhouse.catalog.tables import create_database, create_table, drop_table
from tillhouse.sources.filesystem import Location
from tillhouse.sources.folders import list_files
from tillhouse.sources.layouts import Layout

log = logging.getLogger(__name__)

STORAGE_FORMATS = ("parquet", "orc", "textfile")

# Primitive types, supported by all three formats and allowed as partition columns.
_PRIMITIVE_TYPE_PATTERN = re.compile(
    r"(tinyint|smallint|int|integer|bigint|float|double|string|boolean|date|timestamp)\b"
    r"|decimal\b *(\( *[0-9]+ *(, *[0-9]+ *)?\))?|(var)?char *\( *[0-9]+ *\)",
    re.I | re.ASCII,
)
# Also matches the tokens of the types only Parquet and ORC support. Spark validates the nesting.
_COLUMN_TYPE_PATTERN = re.compile(
    rf"((array|map|struct) *<([a-z]\w* *:|[ ,<>]|array|map|struct|binary|{_PRIMITIVE_TYPE_PATTERN.pattern})+>"
    rf"|binary|{_PRIMITIVE_TYPE_PATTERN.pattern})",
    re.I | re.ASCII,
)
_RESERVED_DATABASE = "global_temp"
# Non-partition entries that Spark and this library write to a table directory.
_METADATA_NAMES = ("_SUCCESS", "_temporary", ".spark-staging", ".loads", ".rewrites")


@dataclass(frozen=True)
class TableDefinition:
    """A validated table request. ``folder`` is relative to the warehouse root."""

    database: str
    name: str
    layout: Layout
    folder: str

    @property
    def table(self) -> str:
        return f"{self.database}.{self.name}"


@dataclass(frozen=True)
class RequestOutcome:
    """The tables created by a batch of requests, and the rejection reasons by request id."""

    tables: list[str]
    rejected: dict[int, str]


def parse_table_request(
    *,
    table_name: str | None,
    column_list: str | None,
    partition_list: str | None,
    database_name: str | None = None,
    storage_format: str | None = None,
    folder: str | None = None,
) -> TableDefinition:
    """Parse a request into a table definition, raising ``ValueError`` if it is invalid.

    Both lists contain comma-separated, case-insensitive ``name type`` entries.
    """
    if not (table_name and column_list and partition_list):
        raise ValueError("A table name, columns and partition columns are required")
    database = validate_identifier(database_name or "default").lower()
    if database == _RESERVED_DATABASE:
        raise ValueError(f"Spark reserves the database {database}")
    name = validate_identifier(table_name).lower()
    storage_format = (storage_format or "parquet").lower()
    if storage_format not in STORAGE_FORMATS:
        raise ValueError(
            f"{storage_format!r} is not one of {', '.join(STORAGE_FORMATS)}"
        )

    partition_columns = _parse_columns(partition_list)
    schema = StructType(_parse_columns(column_list) + partition_columns)
    if len(set(schema.names)) < len(schema):
        raise ValueError(f"A column name is repeated in {schema.names}")
    primitive_only_columns = (
        schema if storage_format == "textfile" else partition_columns
    )
    for column in primitive_only_columns:
        if not _PRIMITIVE_TYPE_PATTERN.fullmatch(column.dataType.simpleString()):
            raise ValueError(
                f"{column.name} has a type that only Parquet and ORC files can hold"
            )
    layout = Layout(
        schema, tuple(column.name for column in partition_columns), storage_format
    )

    # Normalize against "/" to prevent path traversal outside the warehouse.
    relative_path = posixpath.normpath(f"/{folder or ''}").lstrip("/")
    return TableDefinition(
        database, name, layout, relative_path or f"{database}.db/{name}"
    )


def create_defined_table(
    spark: SparkSession,
    definition: TableDefinition,
    warehouse_root: str,
    location: str | None = None,
) -> None:
    """Create an empty table, replacing any of the same name and creating the database if needed.

    An absolute ``location`` overrides ``definition.folder``. If the replaced table is stored there,
    it is truncated first. Any other files there raise ``FileExistsError`` before anything changes.
    """
    folder = Location(spark, location or f"{warehouse_root}/{definition.folder}")
    if folder.exists() and folder.size() > 0:
        _require_exclusive_location(spark, definition.table, folder).clear()
    database = definition.database
    create_database(spark, database, location=f"{warehouse_root}/{database}.db")
    drop_table(spark, definition.table)
    comment = "Created on request"
    create_table(
        spark,
        definition.table,
        definition.layout,
        comment=comment,
        location=str(folder),
    )


def apply_table_requests(requests: DataFrame, warehouse_root: str) -> RequestOutcome:
    """Apply ``requests`` in id order. Rejected requests are logged and change nothing."""
    tables, rejected = set(), {}
    for request in requests.orderBy("request_id").toLocalIterator():
        arguments = request.asDict()
        request_id = arguments.pop("request_id")
        try:
            definition = parse_table_request(**arguments)
            create_defined_table(requests.sparkSession, definition, warehouse_root)
        except (ValueError, FileExistsError) as error:
            log.warning("Rejected table request %d: %s", request_id, error)
            rejected[request_id] = str(error)
        else:
            tables.add(definition.table)
    return RequestOutcome(sorted(tables), rejected)


def _require_exclusive_location(
    spark: SparkSession, table: str, folder: Location
) -> PartitionedTable:
    """Return ``table``, raising unless it is stored at ``folder`` and owns all the files there."""
    info = (
        get_table_info(spark, table)
        if spark.catalog.tableExists(quote_identifier(table))
        else None
    )
    if (
        info
        and info.partition_columns
        and str(Location(spark, info.location)) == str(folder)
    ):
        registered_partitions = list_partitions(spark, table).select("partition_name")
        parent_dir = F.regexp_replace("file_path", r"/?[^/]*\z", "")
        hidden_names = set(folder.names()) - set(folder.visible_names())
        if all(name.startswith(_METADATA_NAMES) for name in hidden_names):
            if (
                list_files(spark, str(folder))
                .select(parent_dir)
                .subtract(registered_partitions)
                .isEmpty()
            ):
                return PartitionedTable(spark, table)
    raise FileExistsError(f"{folder} holds files that are not those of {table}")


def _parse_columns(column_list: str) -> list[StructField]:
    """Parse a comma-separated column list, without splitting inside a type's brackets."""
    columns, column_def = [], ""
    for token in column_list.split(","):
        column_def += token
        if column_def.count("(") + column_def.count("<") > column_def.count(
            ")"
        ) + column_def.count(">"):
            column_def += ","
        else:
            columns.append(_parse_column(column_def))
            column_def = ""
    return [*columns, _parse_column(column_def)] if column_def else columns


def _parse_column(column_def: str) -> StructField:
    error = ValueError(f"{column_def.strip()!r} is not a name followed by a known type")
    name, _, type_ddl = column_def.strip(" ").partition(" ")
    if not _COLUMN_TYPE_PATTERN.fullmatch(type_ddl.strip(" ")):
        raise error
    try:
        data_type = DataType.fromDDL(type_ddl.lower())
    except PySparkException as cause:
        raise error from cause
    return StructField(validate_identifier(name).lower(), data_type)
