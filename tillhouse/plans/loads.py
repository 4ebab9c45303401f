"""Load CSV files into specified table partitions with exactly-once semantics.

Files are parsed with the table's schema and stored in the table's format. Loads into different
partitions are independent, so they share Spark jobs: each batch takes the next load for every
partition, and the number of batches equals the maximum number of loads into any one partition.

A journal stored with the table records completed loads, which a resumed run skips. An interrupted
overwrite is simply rerun. An append is first written to a staging folder and recorded as staged,
and its files are then moved into the table, so resuming it only moves the remaining files.
"""

import itertools
import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.catalog.partitions import Partition
from tillhouse.catalog.staging import StagedPartition, move_in, stage_rows
from tillhouse.operators.joins import union_all
from tillhouse.plans.rewrites import open_for_writing
from tillhouse.sources.csv_files import read_headerless_files
from tillhouse.sources.deliveries import parts_folder
from tillhouse.sources.filesystem import Journal, Location, ScratchFolder, parallel_map

log = logging.getLogger(__name__)

# Loads are processed in chunks of this size to limit the size of each job's query plan.
_LOADS_AT_ONCE = 200


@dataclass(frozen=True)
class Load:
    """A file or folder to load into one partition, regardless of the dates in its rows."""

    load_id: int
    path: str
    partition: Mapping[str, object]
    overwrite: bool = False


@dataclass(frozen=True)
class LoadReceipt:
    """The result of a completed load, with partition metrics taken immediately afterwards."""

    load: Load
    rows_loaded: int
    partition_rows: int
    partition_sum: float | None


LoadBatch = dict[Partition, Load]


def load_partition(
    spark: SparkSession,
    table: str,
    path: str,
    partition: Mapping[str, object],
    *,
    overwrite: bool = False,
    ticket: str | None = None,
) -> LoadReceipt:
    """Load one file into a partition. ``ticket`` is an idempotency key for retrying the load."""
    loader = PartitionLoader(spark, table, backlog=ticket or uuid.uuid4().hex)
    return loader.apply([Load(1, path, partition, overwrite)])[0]


def iter_valid_loads(
    validated_requests: DataFrame, delivery_folder: str
) -> Iterator[Load]:
    """Yield a load for each valid request in id order. Invalid requests are logged and skipped."""
    for request in validated_requests.orderBy("load_id").toLocalIterator():
        if request.status != "ok":
            log.warning("Skipped load request %d: %s", request.load_id, request.status)
            continue
        path = parts_folder(delivery_folder, request.file_id)
        partition = {"year": request.year, "month": request.month}
        yield Load(request.load_id, path, partition, bool(request.is_overwrite))


class _LoadJournal:
    """A journal keyed by load id that detects when an id is reused for a different load."""

    def __init__(self, folder: Location):
        self._records = Journal(folder)

    def put(self, load: Load, facts: dict) -> None:
        self._records.put(load.load_id, {"load": self._described(load), "facts": facts})

    def get(self, load: Load) -> dict | None:
        record = self._records.get(load.load_id)
        if record and record["load"] != self._described(load):
            raise ValueError(
                f"Id {load.load_id} was used for another load: {record['load']}"
            )
        return record and record["facts"]

    @staticmethod
    def _described(load: Load) -> dict:
        partition = {
            column.lower(): str(value) for column, value in load.partition.items()
        }
        return {"path": load.path, "partition": partition, "overwrite": load.overwrite}


class PartitionLoader:
    """Processes a named ``backlog`` of loads, within which load ids must be unique.

    If ``sum_column`` is given, receipts include its sum over the partition. ``read`` overrides the
    reader for non-CSV files, and ``prepare`` transforms each batch's rows before they are written.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        backlog: str,
        sum_column: str | None = None,
        read: Callable[
            [SparkSession, str, StructType], DataFrame
        ] = read_headerless_files,
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._spark = spark
        self._read_file = read
        self._prepare = prepare
        self._table = open_for_writing(spark, table)
        self._summed = F.col(sum_column) if sum_column else F.lit(None)
        self._folder = (
            self._table.folder() / ".loads" / f"backlog-{quote(backlog, safe='')}"
        )
        self._staged = _LoadJournal(self._folder / "staged")
        self._done = _LoadJournal(self._folder / "done")

    def apply(self, loads: Iterable[Load]) -> list[LoadReceipt]:
        """Apply pending loads in order and return all receipts, including those of earlier runs.

        A failed load raises an exception and gets no receipt.
        """
        receipts, remaining = [], iter(loads)
        while chunk := list(itertools.islice(remaining, _LOADS_AT_ONCE)):
            pending = [load for load in chunk if not self._done.get(load)]
            for batch in self._checked_waves(pending):
                self._apply_wave(batch)
            receipts += [LoadReceipt(load, **self._done.get(load)) for load in chunk]
        return receipts

    def _checked_waves(self, loads: list[Load]) -> list[LoadBatch]:
        queues = defaultdict(list)
        for load in loads:
            if not Location(self._spark, load.path).exists():
                raise FileNotFoundError(
                    f"Load {load.load_id}: {load.path} does not exist"
                )
            queues[self._table.partition(load.partition)].append(load)
        return [
            {partition: load for partition, load in zip(queues, batch_loads) if load}
            for batch_loads in itertools.zip_longest(*queues.values())
        ]

    def _apply_wave(self, batch: LoadBatch) -> None:
        overwrites = {
            partition: load for partition, load in batch.items() if load.overwrite
        }
        appends = {
            partition: load for partition, load in batch.items() if not load.overwrite
        }
        rows_loaded = self._append(appends) if appends else {}
        if overwrites:
            rows_loaded |= self._table.overwrite(self._read(overwrites), overwrites)

        partition_totals = self._measure(batch)
        for partition, load in batch.items():
            row_count, total = partition_totals.get(partition, (0, None))
            loaded_count = rows_loaded[partition]
            metrics = {
                "rows_loaded": loaded_count,
                "partition_rows": row_count,
                "partition_sum": total,
            }
            self._done.put(load, metrics)
            log.info(
                "Load %d into %s %s: %s",
                load.load_id,
                self._table.name,
                partition,
                metrics,
            )

    def _read(self, batch: LoadBatch) -> DataFrame:
        schema = self._table.data_schema

        def read_partition_input(partition: Partition) -> DataFrame:
            df = self._read_file(self._spark, batch[partition].path, schema)
            return self._table.assign(df, partition)

        return self._prepare(union_all(parallel_map(read_partition_input, batch)))

    def _append(self, batch: LoadBatch) -> dict[Partition, int]:
        unstaged = {
            partition: load
            for partition, load in batch.items()
            if not self._staged.get(load)
        }
        staging_dir = ScratchFolder(self._folder, "staging")
        with staging_dir.removed_on_failure():
            newly_staged = (
                stage_rows(self._table, self._read(unstaged), staging_dir)
                if unstaged
                else {}
            )
        for partition, load in unstaged.items():
            self._staged.put(
                load, newly_staged.get(partition, StagedPartition())._asdict()
            )

        staged = {
            partition: StagedPartition(**self._staged.get(load))
            for partition, load in batch.items()
        }
        move_in(self._table, staged)
        staging_dir.remove()
        return {
            partition: staged_partition.rows
            for partition, staged_partition in staged.items()
        }

    def _measure(self, batch: LoadBatch) -> dict[Partition, tuple[int, float | None]]:
        totals = (
            self._table.read(batch)
            .groupBy(*self._table.partition_columns)
            .agg(F.count("*"), F.sum(self._summed.cast("double")))
        )
        return {
            tuple(partition): (row_count, total)
            for *partition, row_count, total in totals.collect()
        }
