"""A Parquet table with one row per key and exactly-once upserts, tracked by batch id."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.joins import join_lookup
from tillhouse.session import create_literal_df
from tillhouse.sources.filesystem import Journal, Location

# Compact once the delta files reach this fraction of the base size, or exceed this batch count.
_COMPACTION_RATIO = 0.25
_MAX_PENDING_BATCHES = 100

# Superseded files are retained for this many further compactions, for in-flight readers.
RETAINED_COMPACTIONS = 10


class KeyedTable:
    """A merge-on-read table whose upserts combine rows with the same ``keys`` using ``merge``.

    ``merge`` must give the same result however the rows are pre-aggregated, as sums and
    last-write-wins do. It is unused if the table is only written with ``replace``. Batches are
    stored as delta files next to the base until compaction is worthwhile, so the cost of a batch
    is proportional to its own size. Reads merge only the keys present in the deltas.

    Compactions rotate through a fixed ring of folders, each overwriting the oldest version and its
    deltas. This bounds storage regardless of how often the writer restarts.

    Each batch commits with a single journal record listing the table's files. Readers use the
    latest record, so they never see a partial batch, and a committed batch is never reapplied.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str] = (),
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        rewrites_kept: int = RETAINED_COMPACTIONS,
    ):
        if rewrites_kept < 1:
            raise ValueError(
                "A rewrite reads the version before it, so at least one must be kept"
            )
        self._spark = spark
        self._schema = schema
        self._keys = keys
        self._merge = merge
        self._ring_size = rewrites_kept + 1
        self._data = Location(spark, folder) / "data"
        self._batches = Journal(Location(spark, folder) / "batches")
        self._last_seen: int | None = None

    def last_batch(self) -> int:
        """Return the id of the last committed batch, or -1 if there is none."""
        # List the journal only once, since it keeps growing for as long as a stream runs.
        if self._last_seen is None:
            self._last_seen = max(map(int, self._batches.keys()), default=-1)
        while self._batches.get(self._last_seen + 1):
            self._last_seen += 1
        return self._last_seen

    def read(self) -> DataFrame:
        parts = self._parts()
        return (
            self._combined(parts[:1], self._scan(parts[1:]))
            if parts[1:]
            else self._scan(parts)
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Merge ``df`` into the table, unless the batch is already committed."""
        if batch_id <= self.last_batch():
            return
        parts = self._parts()
        parts.append(
            self._write(self._merge(df), waiting_as=batch_id if parts else None)
        )
        base_size, *delta_sizes = [part["bytes"] for part in parts]
        if delta_sizes and (
            sum(delta_sizes) >= base_size * _COMPACTION_RATIO
            or len(delta_sizes) > _MAX_PENDING_BATCHES
        ):
            compacted = self._combined(parts[:1], self._scan(parts[1:]))
            parts = [self._write(compacted.hint("rebalance"))]
        self._commit(batch_id, parts)

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the table with ``df``, unless the batch is already committed."""
        if batch_id > self.last_batch():
            self._commit(batch_id, [self._write(df)])
        else:
            # A streaming query only advances its state if the batch is fully evaluated.
            df.write.save(format="noop", mode="append")

    def _parts(self) -> list[dict]:
        """Return the parts in the latest commit: the base, followed by any deltas."""
        last_batch_id = self.last_batch()
        return self._batches.get(last_batch_id)["parts"] if last_batch_id >= 0 else []

    def _scan(self, parts: list[dict]) -> DataFrame:
        if not parts:
            return create_literal_df(self._spark, [], self._schema)
        folders = (f"{self._data}/{part['name']}" for part in parts)
        return self._spark.read.schema(self._schema).parquet(*folders)

    def _combined(self, base_parts: list[dict], deltas: DataFrame) -> DataFrame:
        matched, unmatched = (
            join_lookup(
                self._scan(base_parts), deltas.select(*self._keys), self._keys, how
            )
            for how in ("left_semi", "left_anti")
        )
        return unmatched.unionByName(self._merge(matched.unionByName(deltas)))

    def _write(self, df: DataFrame, waiting_as: int | None = None) -> dict:
        """Write a new base version to the next ring slot and return its part metadata.

        If ``waiting_as`` is a batch id, write a delta under the current version instead.
        """
        parts = self._parts()
        slot = parts[0]["slot"] if parts else -1
        if waiting_as is None:
            slot = (slot + 1) % self._ring_size
        name = f"version-{slot}" + (
            "" if waiting_as is None else f"/_waiting/{waiting_as}"
        )
        df.select(self._schema.names).write.parquet(
            str(self._data / name), mode="overwrite"
        )
        return {"slot": slot, "name": name, "bytes": (self._data / name).size()}

    def _commit(self, batch_id: int, parts: list[dict]) -> None:
        self._batches.put(batch_id, {"parts": parts})
        self._last_seen = batch_id
