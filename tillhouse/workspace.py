"""Job workspaces and intermediate results on shared storage, which survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog.quoting import quote_identifier
from tillhouse.catalog.tables import create_database
from tillhouse.sources.filesystem import Location, ScratchFolder

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_scratch_folders_to_remove: ContextVar[list[ScratchFolder]] = ContextVar(
    "steps_to_remove"
)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's configured folder for intermediate results.

    In local mode, this defaults to a temporary folder that is removed at process exit. On a
    cluster the setting is required because executors cannot access a driver-local folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="tillhouse-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    sc.setCheckpointDir(f"file:{folder}")
    return sc.getCheckpointDir()


class Workspace:
    """A unique folder and a lazily created database for a single job run."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._name = f"{prefix}_{uuid.uuid4().hex[:12]}"
        self.root = f"{shared_folder(spark)}/{self._name}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @cached_property
    def database(self) -> str:
        create_database(self._spark, self._name, location=self.path("tables"))
        return self._name

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def drop_database(self) -> None:
        """Drop the workspace database, leaving external table files in place."""
        self._spark.sql(
            f"DROP DATABASE IF EXISTS {quote_identifier(self._name)} CASCADE"
        )


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics, so downstream
    joins broadcast the result only if it is small. ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    folder = ScratchFolder(Location(spark, shared_folder(spark)), "step")
    _scratch_folders_to_remove.get([]).append(folder)
    df.write.options(**options or {}).parquet(str(folder), mode="append")
    return spark.read.schema(df.schema).parquet(str(folder))


@contextmanager
def materialization_scope() -> Iterator[None]:
    """On exit, delete the data this thread materialized within the block or decorated function.

    DataFrames that depend on that data cannot be read afterwards.
    """
    scratch_folders: list[ScratchFolder] = []
    token = _scratch_folders_to_remove.set(scratch_folders)
    try:
        yield
    finally:
        _scratch_folders_to_remove.reset(token)
        for folder in scratch_folders:
            folder.remove()
