"""Validate sales CSV files, given as ``(file_id, line_no, line_text)`` rows.

The sales job reads fields by position and converts unparseable values to null. That keeps the job
from failing but hides malformed data, which these checks detect.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.dates import parse_date_strict
from tillhouse.functions.money import is_finite
from tillhouse.functions.text import ascii_lower, is_blank
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.csv_files import split_fields, cast_field
from tillhouse.workspace import materialize

log = logging.getLogger(__name__)

_NUMERIC_COLUMNS = ("id", "price", "quantity")


@dataclass(frozen=True)
class QuarantineResult:
    """The accepted and quarantined rows written for a batch, with their counts."""

    accepted: DataFrame
    quarantined: DataFrame
    accepted_count: int
    quarantined_count: int


def validate_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header, its status against the schema, and the data line count.

    ``status`` is ``ok``, ``reordered`` (the file would silently load into the wrong columns),
    ``mismatch`` or ``empty``. Case and spaces around column names are ignored.
    """
    non_blank_line_no = F.when(~is_blank(F.col("line_text")), F.col("line_no"))
    files = lines.groupBy("file_id").agg(
        F.min_by("line_text", non_blank_line_no).alias("header"),
        F.greatest(F.count(non_blank_line_no) - 1, F.lit(0)).alias("data_lines"),
    )
    header = F.col("header")
    status = (
        F.when(header.isNull(), "empty")
        .when(_parse_header(header) == F.lit(schemas.SALES.names), "ok")
        .when(_is_header(header), "reordered")
        .otherwise("mismatch")
    )
    return files.select("file_id", "header", status.alias("status"), "data_lines")


def read_by_header(lines: DataFrame) -> DataFrame:
    """Parse typed sales, with file id and line number, mapping fields by each file's header.

    Unlike positional parsing, this handles reordered columns, keeps the first row of a headerless
    file, and skips repeated header lines.
    """
    header = F.col("header")
    column_names = F.when(_is_header(header), _parse_header(header)).otherwise(
        F.lit(schemas.SALES.names)
    )
    positions = [
        F.array_position(column_names, name).cast("int").alias(name)
        for name in schemas.SALES.names
    ]
    positions_by_file = materialize(
        validate_headers(lines).select("file_id", F.struct(positions).alias("place"))
    )

    line = F.col("line_text")
    data_lines = join_lookup(
        lines.filter(~is_blank(line) & ~_is_header(line)),
        positions_by_file,
        ["file_id"],
    )
    fields = F.array([F.col("fields")[name] for name in schemas.SALES.names])
    raw_columns = [
        F.element_at(fields, F.col("place")[name]).alias(name)
        for name in schemas.SALES.names
    ]
    return (
        data_lines.withColumn("fields", split_fields(line, schemas.SALES))
        .select("file_id", "line_no", *raw_columns)
        .withColumns(
            {name: _parse_numeric_field(F.col(name), name) for name in _NUMERIC_COLUMNS}
        )
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return the lines after each header, with their raw ``fields`` and a ``reason`` if invalid.

    The reason is ``field_count`` or the name of the first column with a non-empty, invalid value.
    """
    non_blank_lines = lines.filter(~is_blank(F.col("line_text")))
    headers = materialize(
        non_blank_lines.groupBy("file_id").agg(F.min("line_no").alias("line_no"))
    )
    return (
        non_blank_lines.join(headers, ["file_id", "line_no"], "left_anti")
        .withColumn("fields", split_fields(F.col("line_text"), schemas.SALES))
        .withColumn("reason", _first_validation_error(F.col("fields")))
    )


def validate_and_quarantine_lines(
    lines: DataFrame, output_dir: str
) -> QuarantineResult:
    """Write valid lines as typed sales and quarantine invalid ones with their position and reason.

    Both are written in one pass, to the ``verdict=accepted`` and ``verdict=quarantined`` partitions
    under ``output_dir``, which must not exist yet.
    """
    is_valid = F.col("reason").isNull()
    sale_columns = {
        column.name: F.when(
            is_valid, F.col("fields")[column.name].try_cast(column.dataType)
        )
        for column in schemas.SALES
    }
    quarantine_columns = {
        name: F.when(~is_valid, F.col(name)) for name in [*lines.columns, "reason"]
    }
    verdict_column = {"verdict": F.when(is_valid, "accepted").otherwise("quarantined")}
    validated = validate_lines(lines).select(
        *(
            value.alias(name)
            for name, value in (
                sale_columns | quarantine_columns | verdict_column
            ).items()
        )
    )
    validated.write.parquet(output_dir, partitionBy="verdict")

    stored = lines.sparkSession.read.schema(validated.schema).parquet(output_dir)
    counts = dict(stored.groupBy("verdict").count().collect())
    result = QuarantineResult(
        accepted=stored.filter(F.col("verdict") == "accepted").select(*sale_columns),
        quarantined=stored.filter(F.col("verdict") == "quarantined").select(
            *quarantine_columns
        ),
        accepted_count=counts.get("accepted", 0),
        quarantined_count=counts.get("quarantined", 0),
    )
    log.info(
        "Accepted %d lines, quarantined %d",
        result.accepted_count,
        result.quarantined_count,
    )
    return result


def _parse_header(header: Column) -> Column:
    return F.split(F.trim(ascii_lower(header)), " *, *")


def _is_header(line: Column) -> Column:
    """Return whether a line lists exactly the schema's columns, in any order."""
    # Data rows rarely contain an underscore, so the first check short-circuits for most lines.
    return line.contains("_") & (
        F.sort_array(_parse_header(line)) == F.lit(sorted(schemas.SALES.names))
    )


def _parse_numeric_field(raw_value: Column, column: str) -> Column:
    return cast_field(raw_value, schemas.SALES[column].dataType)


def _first_validation_error(fields: Column) -> Column:
    checks = {
        "id": _parse_numeric_field(fields["id"], "id").isNotNull(),
        "price": is_finite(_parse_numeric_field(fields["price"], "price")).eqNullSafe(
            True
        ),
        "quantity": _parse_numeric_field(fields["quantity"], "quantity").isNotNull(),
        "sale_date": parse_date_strict(fields["sale_date"]).isNotNull(),
    }
    reason = F.when(fields["_miscounted"].isNotNull(), "field_count")
    for column, is_valid in checks.items():
        reason = reason.when(fields[column].isNotNull() & ~is_valid, column)
    return reason
