"""Write ``(file_id, line_no, line_text)`` rows to an input folder as CSV files.

Each file is written either as a single ``<id>.csv`` or as part files under ``file_id=<id>``. Both
read back as the same rows, but part files avoid writing a large file in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import is_blank
from tillhouse.sources.csv_files import SALES_HEADER
from tillhouse.sources.line_files import write_line_files
from tillhouse.workspace import materialize, materialization_scope

PART_BYTES = 32 * 1024 * 1024

_ESTIMATED_LINE_BYTES = 80
# Only the CSV writer can add a header to every file. Setting its special characters to line breaks,
# which never occur within a line, makes it write a single column verbatim.
_VERBATIM_CSV_OPTIONS = {
    "sep": "\n",
    "quote": "\r",
    "escape": "\r",
    "comment": "\r",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_whole_files(lines: DataFrame, folder: str) -> None:
    """Write each file byte for byte, overwriting any existing file with the same id."""
    write_line_files(
        lines.withColumn("file_path", F.concat("file_id", F.lit(".csv"))), folder
    )


@materialization_scope()
def write_part_files(
    lines: DataFrame, folder: str, part_bytes: int = PART_BYTES
) -> None:
    """Write part files of up to roughly ``part_bytes`` to a new folder, in no particular order.

    Each file's original header (its first non-blank line, regardless of content) is dropped, and
    every part file starts with ``SALES_HEADER``.
    """
    non_blank_lines = lines.filter(~is_blank(F.col("line_text")))
    headers = materialize(
        non_blank_lines.groupBy("file_id").agg(F.min("line_no").alias("line_no"))
    )
    data_lines = lines.join(headers, ["file_id", "line_no"], "left_anti")
    _write_parts(data_lines, folder, SALES_HEADER, part_bytes)


def write_headerless_part_files(lines: DataFrame, folder: str) -> None:
    """Write headerless files to a new folder as part files.

    Each part starts with a blank line, because readers strip a leading byte order mark (BOM).
    """
    _write_parts(lines, folder, " ", PART_BYTES)


def parts_folder(folder: str, file_id: int) -> str:
    """Return the folder that holds the part files for ``file_id``."""
    return f"{folder}/file_id={file_id}"


def extract_file_id(file_name: Column | str) -> Column:
    """Extract the file id from a column of ``<id>.csv`` file names."""
    return F.substring_index(file_name, ".", 1).try_cast("long").alias("file_id")


def with_file_id(df: DataFrame) -> DataFrame:
    """Replace ``file_path`` with the ``file_id`` parsed from its partition folder or file name."""
    path = F.col("file_path")
    partition_prefix = "/file_id="
    id_from_folder = F.substring_index(
        F.substring_index(path, partition_prefix, -1), "/", 1
    ).try_cast("long")
    id_from_name = extract_file_id(F.substring_index(path, "/", -1))
    file_id = F.when(path.contains(partition_prefix), id_from_folder).otherwise(
        id_from_name
    )
    return df.select(file_id.alias("file_id"), "*").drop("file_path")


def _write_parts(
    lines: DataFrame, folder: str, header_line: str, part_bytes: int
) -> None:
    (
        lines.select("file_id", F.col("line_text").alias(header_line))
        .write.partitionBy("file_id")
        .options(
            **_VERBATIM_CSV_OPTIONS,
            maxRecordsPerFile=part_bytes // _ESTIMATED_LINE_BYTES + 1,
        )
        .csv(folder, header=True)
    )
