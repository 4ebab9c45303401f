"""Partition-level reads, writes and maintenance for catalog tables."""

import json
import logging
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.catalog.inspection import list_partitions, get_table_info
from tillhouse.catalog.quoting import quote_literal, quote_identifier
from tillhouse.session import create_literal_df, override_session_conf
from tillhouse.sources.filesystem import Location
from tillhouse.sources.folders import normalize_partition_values, rebalance_by_partition

log = logging.getLogger(__name__)

# A partition's typed values, in the order of the table's partition columns.
Partition = tuple

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


class PartitionedTable:
    """A handle to an existing partitioned table.

    Python collections returned by these methods have one entry per partition, like the catalog.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.info = get_table_info(spark, name)
        self.name = f"{self.info.database}.{self.info.name}"
        self.partition_columns = self.info.partition_columns
        if not self.partition_columns:
            raise ValueError(f"{name} is not partitioned")

    @property
    def data_schema(self) -> StructType:
        """The schema of the data files, which excludes partition columns."""
        return self.info.schema[: -len(self.partition_columns)]

    def partition(self, spec: Mapping[str, object]) -> Partition:
        """Validate a full partition spec and cast its typed or string values to the column types."""
        normalized_spec = {column.lower(): value for column, value in spec.items()}
        expected_columns = [column.lower() for column in self.partition_columns]
        if normalized_spec.keys() != set(expected_columns):
            raise ValueError(
                f"{self.name} is partitioned by {expected_columns}, not by {list(spec)}"
            )
        raw_values = [
            None if normalized_spec[column] == "" else normalized_spec[column]
            for column in expected_columns
        ]
        typed_values = tuple(
            self.spark.sql(f"VALUES ({', '.join(self._typed(raw_values))})").collect()[
                0
            ]
        )
        if typed_values.count(None) != raw_values.count(None):
            raise ValueError(
                f"{dict(spec)} does not fit the partition types of {self.name}"
            )
        return typed_values

    def partitions(self) -> list[Partition]:
        """Return the partitions registered in the catalog."""
        return [
            tuple(row[1:]) for row in list_partitions(self.spark, self.name).collect()
        ]

    def partition_names(self) -> set[str]:
        """Return the registered partitions as Hive-style paths, such as ``year=2024/month=1``."""
        return {
            row[0]
            for row in self.spark.sql(
                f"SHOW PARTITIONS {quote_identifier(self.name)}"
            ).collect()
        }

    def rows_per_partition(self, df: DataFrame) -> dict[Partition, int]:
        """Count the rows of ``df``, grouped by this table's partition columns."""
        counts_df = (
            normalize_partition_values(df, self.partition_columns)
            .groupBy(*self.partition_columns)
            .count()
        )
        return {tuple(partition): count for *partition, count in counts_df.collect()}

    def check_fit(
        self, df: DataFrame, partitions: Collection[Partition]
    ) -> dict[Partition, int]:
        """Return row counts per partition, raising if any row falls outside ``partitions``."""
        row_counts = self.rows_per_partition(df)
        if unexpected_partitions := row_counts.keys() - set(partitions):
            raise ValueError(
                f"Rows for partitions of {self.name} that were not named: {unexpected_partitions}"
            )
        return row_counts

    def check_counterpart(self, other: "PartitionedTable") -> None:
        """Raise unless ``other`` is a separate table with the same schema and partition columns."""
        if self.info.location == other.info.location:
            raise ValueError(f"{self.name} and {other.name} are the same table")
        schemas = [
            (table.read().dtypes, table.partition_columns) for table in (self, other)
        ]
        if schemas[0] != schemas[1]:
            raise ValueError(
                f"{other.name} has other columns or partitions than {self.name}"
            )

    def folder(self, partition: Partition | None = None) -> Location:
        """Return the registered storage location of the table, or of ``partition`` if given."""
        if partition is None:
            return Location(self.spark, self.info.location)
        statement = f"DESCRIBE EXTENDED {quote_identifier(self.name)} {self._clause(partition)} AS JSON"
        details = json.loads(self.spark.sql(statement).collect()[0][0])
        return Location(self.spark, details["location"])

    def lies_in(self, partitions: Collection[Partition]) -> Column:
        """Build a null-safe predicate that matches rows in any of ``partitions``."""
        if not partitions:
            return F.lit(False)
        columns = [quote_identifier(column) for column in self.partition_columns]
        value_exprs = [self._typed(partition) for partition in partitions]
        if len(value_exprs) == 1:
            # Simple comparisons can be pushed down to the metastore.
            return F.expr(
                " AND ".join(map("{} <=> {}".format, columns, value_exprs[0]))
            )
        in_list = ", ".join(
            f"struct({', '.join(partition)})" for partition in value_exprs
        )
        return F.expr(f"struct({', '.join(columns)}) IN ({in_list})")

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` using partition pruning."""
        df = self.spark.table(quote_identifier(self.name))
        return df if partitions is None else df.filter(self.lies_in(partitions))

    def assign(self, df: DataFrame, partition: Partition) -> DataFrame:
        """Return ``df`` with its partition columns set to the values of ``partition``."""
        value_exprs = map(F.expr, self._typed(partition))
        return df.withColumns(dict(zip(self.partition_columns, value_exprs)))

    def append(self, df: DataFrame) -> None:
        self._insert(df, overwrite=False)

    def overwrite_touched(self, df: DataFrame) -> None:
        """Replace only the partitions present in ``df``, using dynamic partition overwrite."""
        with override_session_conf(df.sparkSession, {_OVERWRITE_MODE: "dynamic"}):
            self._insert(df, overwrite=True)

    def overwrite(
        self, df: DataFrame, partitions: Collection[Partition]
    ) -> dict[Partition, int]:
        """Overwrite ``partitions`` with ``df`` and return the row count written to each.

        Target partitions with no rows in ``df`` are truncated; other partitions are unchanged.
        Existing files are replaced only after all new files are written.
        """
        row_counts = self.check_fit(df, partitions)
        if row_counts:
            self.overwrite_touched(df)
        self._empty(set(partitions) - row_counts.keys())
        return {partition: row_counts.get(partition, 0) for partition in partitions}

    def add(self, partitions: Collection[Partition]) -> None:
        """Register ``partitions`` in the catalog, skipping any that already exist."""
        if partitions:
            clauses = " ".join(map(self._clause, partitions))
            self.spark.sql(
                f"ALTER TABLE {quote_identifier(self.name)} ADD IF NOT EXISTS {clauses}"
            )

    def link(self, locations: Mapping[Partition, str]) -> None:
        """Sync an external table to exactly these partitions, adding new ones at ``locations``."""
        registered = set(self.partitions())
        self._unlist(registered - locations.keys())
        if new_partitions := locations.keys() - registered:
            clauses = (
                f"{self._clause(p)} LOCATION {quote_literal(locations[p])}"
                for p in new_partitions
            )
            self.spark.sql(
                f"ALTER TABLE {quote_identifier(self.name)} ADD {' '.join(clauses)}"
            )

    def drop(self, partitions: Collection[Partition]) -> None:
        """Drop ``partitions`` and delete their data."""
        if self.info.is_external:
            # Dropping an external partition keeps its files, so MSCK REPAIR would restore the rows.
            self._empty(partitions)
        self._unlist(partitions)

    def clear(self) -> None:
        """Remove all data files and partitions by overwriting the table with an empty DataFrame."""
        with override_session_conf(self.spark, {_OVERWRITE_MODE: "static"}):
            self._insert(
                create_literal_df(self.spark, [], self.info.schema), overwrite=True
            )

    def sync_with_folder(self) -> None:
        """Register new partition directories and drop partitions whose directories are missing."""
        self.spark.sql(
            f"MSCK REPAIR TABLE {quote_identifier(self.name)} SYNC PARTITIONS"
        )

    def refresh(self) -> None:
        """Invalidate the cached file listing after files are added or removed outside Spark SQL."""
        self.spark.catalog.refreshTable(quote_identifier(self.name))

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        aligned_df = df.select(self.info.schema.names)
        writer = rebalance_by_partition(aligned_df, self.partition_columns).write
        writer.insertInto(quote_identifier(self.name), overwrite)

    def _unlist(self, partitions: Collection[Partition]) -> None:
        if partitions:
            clauses = ", ".join(map(self._clause, partitions))
            self.spark.sql(
                f"ALTER TABLE {quote_identifier(self.name)} DROP IF EXISTS {clauses}"
            )

    def _empty(self, partitions: Iterable[Partition]) -> None:
        empty_query = (
            f"SELECT {', '.join('NULL' for _ in self.data_schema)} WHERE false"
        )
        for clause in map(self._clause, partitions):
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {quote_identifier(self.name)} {clause} {empty_query}"
            )

    def _clause(self, partition: Partition) -> str:
        pairs = zip(
            map(quote_identifier, self.partition_columns),
            map(quote_literal, partition),
            strict=True,
        )
        return (
            f"PARTITION ({', '.join(f'{column} = {value}' for column, value in pairs)})"
        )

    def _typed(self, partition: Iterable[object]) -> list[str]:
        return [
            f"try_cast({quote_literal(value)} AS {self.info.schema[column].dataType.simpleString()})"
            for column, value in zip(self.partition_columns, partition, strict=True)
        ]


def read_partition(
    spark: SparkSession, table: str, spec: Mapping[str, object]
) -> DataFrame:
    """Read one partition and log its row count. A missing partition yields an empty DataFrame."""
    partitioned_table = PartitionedTable(spark, table)
    df = partitioned_table.read([partitioned_table.partition(spec)])
    log.info("Partition %s of %s holds %d rows", dict(spec), table, df.count())
    return df
