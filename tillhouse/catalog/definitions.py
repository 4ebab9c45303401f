"""Persist table definitions in the warehouse directory for sessions with an in-memory catalog.

Each database has a journal of versioned snapshots; the latest contains all its definitions.
Partition metadata is not persisted; partitions are discovered from the table directories.
"""

import logging
from graphlib import TopologicalSorter

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse.catalog.inspection import (
    list_tables,
    get_table_info,
    get_view_definitions,
)
from tillhouse.catalog.quoting import validate_identifier, quote_identifier
from tillhouse.catalog.tables import create_database, register_external_table
from tillhouse.sources.filesystem import Journal, Location
from tillhouse.sources.layouts import Layout

log = logging.getLogger(__name__)


class TableDefinitionStore:
    """Persisted definitions for one warehouse. Assumes a single writer per database at a time."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self._spark = spark
        self._folder = Location(spark, warehouse) / "_definitions"

    def databases(self) -> list[str]:
        return self._folder.visible_names()

    def remember(self, database: str) -> None:
        """Persist the session's table and view definitions for ``database`` if any changed."""
        journal, version, previous = self._latest(database)
        table_names = list_tables(self._spark, database)
        snapshot = {
            "location": self._spark.catalog.getDatabase(
                quote_identifier(database)
            ).locationUri,
            "tables": previous["tables"]
            | {n: self._definition(f"{database}.{n}") for n in table_names},
            "views": previous["views"] | get_view_definitions(self._spark, database),
        }
        if snapshot != previous:
            journal.put(version + 1, snapshot)

    def reopen(self, database: str, skip_missing: bool = False) -> list[str]:
        """Restore definitions absent from the session and return the qualified table names.

        Tables are registered as external and no files are modified. A missing table directory
        raises ``FileNotFoundError``. With ``skip_missing``, a warning is logged instead, and the
        table and its dependent views are skipped.
        """
        _, version, snapshot = self._latest(database)
        if version:
            create_database(self._spark, database, snapshot["location"])
        tables, missing = [], []
        for name, definition in snapshot["tables"].items():
            if Location(self._spark, definition["location"]).exists():
                tables.append(f"{database}.{name}")
                self._declare(tables[-1], definition)
                continue
            message = (
                f"The folder of {database}.{name} is missing: {definition['location']}"
            )
            if not skip_missing:
                raise FileNotFoundError(message)
            log.warning(message)
            missing.append(name)

        views = snapshot["views"]
        dependencies = {
            view: [n for n in [*views, *missing] if quote_identifier(n) in views[view]]
            for view in views
        }
        for name in TopologicalSorter(dependencies).static_order():
            if name in views and not set(dependencies[name]) & set(missing):
                view = quote_identifier(f"{database}.{name}")
                self._spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS {views[name]}")
            else:
                missing.append(name)
        return tables

    def _latest(self, database: str) -> tuple[Journal, int, dict]:
        journal = Journal(self._folder / validate_identifier(database).lower())
        version = max(map(int, journal.keys()), default=0)
        return journal, version, journal.get(version) or {"tables": {}, "views": {}}

    def _definition(self, table: str) -> dict:
        info = get_table_info(self._spark, table)
        return {
            "schema": info.schema.jsonValue(),
            "partition_columns": list(info.partition_columns),
            "storage_format": info.storage_format,
            "options": dict(info.format_options),
            "location": info.location,
            "comment": info.comment,
        }

    def _declare(self, table: str, definition: dict) -> None:
        if self._spark.catalog.tableExists(quote_identifier(table)):
            return
        layout = Layout(
            StructType.fromJson(definition["schema"]),
            tuple(definition["partition_columns"]),
            definition["storage_format"],
            definition["options"],
        )
        comment = definition["comment"] or ""
        register_external_table(
            self._spark, table, definition["location"], layout, comment=comment
        )
