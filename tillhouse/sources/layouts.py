"""Storage layouts: schema, partition columns and file format."""

import secrets
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import StructType

from tillhouse import schemas


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and the options used for both reads and writes."""

    source: str
    options: Mapping[str, str] = field(default_factory=dict)


FORMATS = {
    "parquet": FileFormat("parquet"),
    "orc": FileFormat("orc"),
    "json": FileFormat("json", {"allowSingleQuotes": "false"}),
    # By default, Spark would trim surrounding whitespace, split rows on quoted newlines and read
    # empty strings as null.
    "textfile": FileFormat(
        "csv",
        {
            "multiLine": "true",
            "lineSep": "\n",
            "quoteAll": "true",
            "escape": '"',
            "charToEscapeQuoteEscaping": '"',
            "nullValue": r"\N",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        },
    ),
    "lines": FileFormat("text"),
}


@dataclass(frozen=True)
class Layout:
    """The schema, partitioning and storage format of a folder or table.

    ``storage_format`` is a key of ``FORMATS``, and ``options`` override that format's defaults.
    """

    schema: StructType
    partition_columns: tuple[str, ...] = ()
    storage_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def file_format(self) -> FileFormat:
        base_format = FORMATS[self.storage_format]
        return FileFormat(base_format.source, {**base_format.options, **self.options})

    def for_new_table(self) -> "Layout":
        """Return this layout, with a random null marker if the format is delimited text.

        A string equal to the marker would be read as null, so randomizing it prevents data loss.
        The marker is stored in the catalog.
        """
        if self.storage_format != "textfile":
            return self
        return replace(
            self, options={"nullValue": rf"\N{secrets.token_hex(8)}", **self.options}
        )


SALES_AS_JSON = Layout(schemas.SALES, schemas.CATEGORY_REGION_COLUMNS, "json")
SALES_AS_PARQUET = Layout(schemas.SALES, schemas.CATEGORY_REGION_COLUMNS, "parquet")
SALES_BY_MONTH = Layout(schemas.MONTHLY_SALES, schemas.MONTH, "parquet")
