"""Parser for the CSV files that shops deliver, shared by batch jobs, streams, loads and checks.

Fields are mapped by position and are not trimmed. Double-quoted fields may contain commas, and a
backslash escapes a quote. Blank lines are skipped, but no other line is rejected: empty, missing
or mistyped fields become null, and extra fields are dropped.

Files are read with the text source, because Spark's CSV source also skips tab-only lines and
parses ``5d`` or ``0x1p3`` as numbers.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
)

from tillhouse import schemas
from tillhouse.functions.text import is_blank
from tillhouse.sources.filesystem import Location
from tillhouse.sources.folders import read_exact_path
from tillhouse.workspace import materialize

CSV_DIALECT = {"sep": ",", "quote": '"', "escape": "\\", "mode": "PERMISSIVE"}
SALES_HEADER = ",".join(schemas.SALES.names)

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\z"


def split_fields(line: Column, schema: StructType) -> Column:
    """Split a CSV line into strings. ``_miscounted`` is non-null if the field count is wrong."""
    string_schema = schemas.build_schema(
        **dict.fromkeys([*schema.names, "_miscounted"], StringType())
    )
    options = CSV_DIALECT | {"columnNameOfCorruptRecord": "_miscounted"}
    return F.from_csv(line, string_schema.toDDL(), options)


def cast_field(raw_value: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, or null if invalid. Complex types are parsed as JSON."""
    if not isinstance(data_type, AtomicType):
        return F.from_json(raw_value, data_type)
    if isinstance(data_type, (IntegralType, FractionalType)):
        # A plain cast would also accept surrounding whitespace and values such as ``1f``.
        pattern = (
            _INTEGER_PATTERN
            if isinstance(data_type, IntegralType)
            else _DECIMAL_PATTERN
        )
        return F.when(raw_value.rlike(pattern), raw_value.try_cast(data_type))
    return raw_value.try_cast(data_type)


def read_headerless_files(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a headerless CSV file or folder, parsing every non-blank line as a row."""
    return _parse_lines(filled_lines(_read_text(spark, path)), schema)


def read_sales_files(
    spark: SparkSession,
    path: str,
    *,
    check_headers: bool = False,
    with_path: bool = False,
) -> DataFrame:
    """Read a sales CSV file or folder, skipping each file's header (its first non-blank line).

    The files are parsed once, eagerly, and materialized in the shared folder. ``check_headers``
    raises if a header does not match the declared columns. ``with_path`` adds each row's
    ``file_path``.
    """
    text_df = _read_text(spark, path)
    sales = parse_sales_lines(filled_lines(text_df), check_headers)
    # This empty branch opens no files, but keeps them in inputFiles() so no job overwrites them.
    empty_df = filled_lines(text_df.filter(F.col("_metadata.file_size") < 0))
    sales = sales.union(_parse_lines(empty_df, schemas.SALES, "file_path"))
    return sales if with_path else sales.drop("file_path")


def filled_lines(text_df: DataFrame) -> DataFrame:
    """Return ``(file_path, block, line_text)`` for non-blank lines of batch or streaming text."""
    return text_df.filter(~is_blank(F.col("value"))).select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line_text"),
    )


def parse_sales_lines(lines: DataFrame, check_headers: bool = False) -> DataFrame:
    """Parse ``filled_lines`` output into sales with ``file_path``, dropping each file's header."""
    matches_header = F.lower(F.replace("line_text", F.lit('"'))) == SALES_HEADER
    check_columns = [matches_header.alias("fits")] if check_headers else []
    # Row ids increase within a block, but are not deterministic across scans.
    row_id = F.monotonically_increasing_id().alias("serial")
    parsed = materialize(
        _parse_lines(lines, schemas.SALES, "file_path", "block", row_id, *check_columns)
    )
    header_id = F.min_by("serial", F.struct("block", "serial")).alias("serial")
    block_starts = parsed.groupBy("file_path", "block").agg(
        F.min("serial").alias("serial")
    )
    headers = materialize(
        block_starts.groupBy("file_path").agg(header_id).select("serial")
    )
    if check_headers and (
        mismatch := parsed.join(headers, "serial").filter(~F.col("fits")).first()
    ):
        raise ValueError(
            f"CSV header does not conform to {SALES_HEADER} in {mismatch.file_path}"
        )
    return parsed.join(headers, "serial", "left_anti").select(
        "file_path", *schemas.SALES.names
    )


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` as text, treating it as a glob only if the literal path does not exist."""
    location = Location(spark, path)
    return (
        read_exact_path(spark.read.text, location)
        if location.exists()
        else spark.read.text(path)
    )


def _parse_lines(
    lines: DataFrame, schema: StructType, *extra_columns: Column | str
) -> DataFrame:
    fields = F.col("fields")
    typed_columns = [
        cast_field(fields[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
    split_df = lines.withColumn("fields", split_fields(F.col("line_text"), schema))
    return split_df.select(*extra_columns, *typed_columns)
