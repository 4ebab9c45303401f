"""Test data builders, plus helpers for inspecting job output and injecting failures."""

import itertools
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple
from unittest import mock

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.catalog.partitions import PartitionedTable
from tillhouse.catalog.tables import save_partitioned_table
from tillhouse.session import create_literal_df
from tillhouse.sources.layouts import SALES_AS_PARQUET, SALES_BY_MONTH
from tillhouse.workspace import Workspace

FEED_START = datetime(2025, 1, 1)


class Sale(NamedTuple):
    id: int | None = 1
    product_name: str | None = "Kettle"
    category: str | None = "Kitchen"
    price: float | None = 10.0
    quantity: int | None = 1
    sale_date: str | None = "2024-01-15"
    region: str | None = "North"


def make_feed_row(sale: Sale, feed_id: int, minute: float = 0) -> tuple:
    """Build a feed row timestamped ``minute`` minutes after ``FEED_START``."""
    return (*sale, feed_id, FEED_START + timedelta(minutes=minute))


def create_sales_df(spark: SparkSession, sales: Iterable[Sequence]) -> DataFrame:
    return create_literal_df(spark, sales, schemas.SALES)


def create_feed_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_literal_df(spark, rows, schemas.SALES_FEED)


def create_sales_table(
    spark: SparkSession, sales: Iterable[Sequence]
) -> PartitionedTable:
    table = Workspace(spark, "test").table("sales")
    return save_partitioned_table(
        create_sales_df(spark, sales), table, SALES_AS_PARQUET, comment="Test"
    )


def create_monthly_table(
    spark: SparkSession, rows: Iterable[Sequence], external: bool = False
) -> PartitionedTable:
    workspace = Workspace(spark, "test")
    return save_partitioned_table(
        create_literal_df(spark, rows, schemas.MONTHLY_SALES),
        workspace.table("months"),
        SALES_BY_MONTH,
        comment="Test",
        location=workspace.path("months") if external else None,
    )


def local_path(location: object) -> Path:
    return Path(str(location).removeprefix("file:"))


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_data_files(directory: object) -> dict[str, bytes]:
    """Return the contents of all non-hidden files under ``directory``, keyed by relative path."""
    root = local_path(directory)
    relative_paths = (
        path.relative_to(root) for path in root.rglob("*") if path.is_file()
    )
    return {
        str(path): (root / path).read_bytes()
        for path in relative_paths
        if not any(part.startswith((".", "_")) for part in path.parts)
    }


class InjectedFailure(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def inject_failure(
    owner: object, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Raise ``InjectedFailure`` before the given call to a method, or after it if ``after`` is set."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def wrapper(*args: object, **kwargs: object) -> object:
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InjectedFailure

    with mock.patch.object(owner, method, wrapper):
        yield
