"""Partition values as they are spelled in folder names such as ``category=Garden%2FOutdoor``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Placeholder that Spark and Hive use for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1f\x7f"#%'*/:=?\\\[\]^{]"""


def extract_raw_partition_value(path: Column, depth: int) -> Column:
    """Extract the escaped value of the ``column=value`` path segment at ``depth`` (1-based)."""
    return F.regexp_extract(
        F.split_part(path, F.lit("/"), F.lit(depth)), r"(?s)=(.*)", 1
    )


def unescape_value_sql(column: str) -> str:
    """Build SQL that decodes the partition value in ``column``. Escapes represent UTF-8 bytes."""
    # Unlike in a URL, plus signs are literal, as are percent signs that do not start an escape.
    url_encoded = f"replace(regexp_replace({column}, '%(?![0-9A-Fa-f][0-9A-Fa-f])', '%25'), '+', '%2B')"
    return f"if({column} = '{NULL_PARTITION}', NULL, url_decode({url_encoded}))"


def with_partition_values(
    df: DataFrame, path: Column, columns: Sequence[str]
) -> DataFrame:
    """Add partition ``columns`` decoded from the leading segments of a relative ``path``."""
    raw_values = {
        name: extract_raw_partition_value(path, depth)
        for depth, name in enumerate(columns, start=1)
    }
    decoded_values = {name: F.expr(unescape_value_sql(f"`{name}`")) for name in columns}
    return df.withColumns(raw_values).withColumns(decoded_values)


def partition_name_bytes(column: str) -> Column:
    """Return the length in bytes of ``column=value`` after Spark escapes the value."""
    escaped = F.regexp_replace(
        F.col(column).cast("string"), _ESCAPED_CHARS_PATTERN, "%XX"
    )
    return F.octet_length(escaped) + len(column) + 1


def is_data_file(relative_path: Column, partition_columns: Sequence[str]) -> Column:
    """Check whether a file is table data: directly inside a partition directory and not hidden."""
    partition_pattern = "".join(f"{column}=[^/]+/" for column in partition_columns)
    return relative_path.rlike(rf"\A{partition_pattern}[^/._][^/]*\z")
