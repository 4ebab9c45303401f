"""Keep the category statistics current as corrections arrive, without aggregating all sales again.

A ledger remembers what each sale id contributes. When a batch brings a newer version of a sale,
the old contribution is subtracted from the stored totals and the new one is added. The ledger is
never rewritten. It is partitioned by batch and by range of ids, and a batch reads only the ranges
in which it has a sale.

Subtraction cannot undo a NaN or an infinity, and taking back a huge value would wipe out the small
ones that were added to it. Totals are therefore kept apart by the *scale* of price and amount, and
those of a scale vanish with its last sale.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tillhouse.catalog.quoting import quote_literal, quote_identifier
from tillhouse.functions.money import finite_sum, is_finite, sale_amount
from tillhouse.operators import statistics
from tillhouse.operators.joins import union_all
from tillhouse.operators.versions import get_latest_versions, version_sort_key
from tillhouse.schemas import extend_schema, build_schema
from tillhouse.session import override_session_conf, get_shuffle_partitions
from tillhouse.sources.filesystem import Journal, Location
from tillhouse.sources.folders import rebalance_by_partition
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.workspace import materialize, materialization_scope

_KEY_TYPES = {
    "category": StringType(),
    "has_quantity": BooleanType(),
    "price_scale": DoubleType(),
    "amount_scale": DoubleType(),
}
_SUM_TYPES = {
    "sale_count": LongType(),
    "quantity_sum": LongType(),
    "price_sum": DoubleType(),
    "amount_sum": DoubleType(),
}
_TOTALS_SCHEMA = build_schema(**_KEY_TYPES, **_SUM_TYPES)
_LEDGER_SCHEMA = extend_schema(
    _TOTALS_SCHEMA, id=LongType(), sent_at=TimestampNTZType(), feed_id=LongType()
)

# Values with the same scale differ in magnitude by at most this many bits.
_BITS_PER_SCALE = 16


class IncrementalCategoryStats:
    """Category statistics stored under ``folder``, with the ledger in ``ledger_table``."""

    def __init__(self, spark: SparkSession, ledger_table: str, folder: str):
        self._spark = spark
        self._ledger = quote_identifier(ledger_table)
        self._ledger_folder = Location(spark, folder) / "ledger"
        self._settings = Journal(Location(spark, folder) / "settings")
        self._totals = KeyedTable(spark, f"{folder}/totals", _TOTALS_SCHEMA)

    def start(self, sales: DataFrame, id_ranges: int | None = None) -> None:
        """Initialize the statistics from ``sales`` as batch 0, unless already initialized.

        The ledger is split into ``id_ranges`` ranges (by default one per shuffle partition), sized
        assuming consecutive ids. Ids beyond the last range wrap around to the first.
        """
        if self._totals.last_batch() >= 0:
            return
        if not self._settings.get("ranges"):
            num_ranges = id_ranges or get_shuffle_partitions(self._spark)
            self._settings.put(
                "ranges",
                {"count": num_ranges, "width": sales.count() // num_ranges + 1},
            )
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._ledger} ({_LEDGER_SCHEMA.toDDL()}) USING parquet "
            f"PARTITIONED BY (batch int, id_range long) LOCATION {quote_literal(self._ledger_folder)}"
        )
        # A null version sorts before any version from the feed.
        unversioned = sales.withColumns(
            {"sent_at": F.lit(None), "feed_id": F.lit(None)}
        )
        self._record(_build_ledger_entries(unversioned), batch=0)
        entries = self._spark.table(self._ledger).filter(F.col("batch") == 0)
        self._totals.replace(_compute_net_totals(entries), 0)

    @materialization_scope()
    def apply(self, feed_batch: DataFrame) -> None:
        """Apply a batch of feed rows and store the updated statistics.

        Only versions newer than those in the ledger are applied, so this is idempotent. Writing
        the totals commits the batch; until then its ledger partition is ignored.
        """
        batch = self._totals.last_batch() + 1
        if batch == 0:
            raise RuntimeError(
                "The statistics must be started before a batch is applied"
            )
        incoming = materialize(_build_ledger_entries(get_latest_versions(feed_batch)))
        affected_ranges = [
            row[0] for row in incoming.select(self._id_range()).distinct().collect()
        ]
        ledger = self._spark.table(self._ledger)
        existing = ledger.filter(
            (F.col("batch") < batch) & F.col("id_range").isin(affected_ranges)
        )
        deltas = materialize(
            _compute_ledger_deltas(existing.join(incoming, "id", "left_semi"), incoming)
        )

        self._record(deltas.filter(F.col("sign") > 0), batch)
        signed_sums = [(F.col(name) * F.col("sign")).alias(name) for name in _SUM_TYPES]
        totals_with_deltas = self._totals.read().unionByName(
            deltas.select(*_KEY_TYPES, *signed_sums)
        )
        self._totals.replace(_compute_net_totals(totals_with_deltas), batch)

    def read(self) -> DataFrame:
        """Return the statistics as of the last batch, in the published schema."""
        sale_count = F.col("sale_count")
        total_exprs = {
            "quantity_sum": F.when(F.col("has_quantity"), F.col("quantity_sum"))
        }
        for measure in ("price", "amount"):
            scale = F.col(f"{measure}_scale")
            finite_total = F.col(f"{measure}_sum")
            total_exprs[f"{measure}_count"] = F.when(scale.isNotNull(), sale_count)
            total_exprs[f"{measure}_sum"] = F.when(
                is_finite(scale), finite_total
            ).otherwise(scale)
        totals_by_scale = self._totals.read().withColumns(total_exprs)
        return statistics.compute_category_stats(
            statistics.roll_up(totals_by_scale, "category")
        )

    def _id_range(self) -> Column:
        ranges = self._settings.get("ranges")
        return F.expr(f"pmod(id DIV {ranges['width']}, {ranges['count']})").alias(
            "id_range"
        )

    def _record(self, entries: DataFrame, batch: int) -> None:
        # Overwrite all of the batch's ranges, since an interrupted attempt may have written others.
        with override_session_conf(
            self._spark, {"spark.sql.sources.partitionOverwriteMode": "static"}
        ):
            self._spark.sql(
                f"INSERT OVERWRITE {self._ledger} PARTITION (batch = {batch}, id_range) "
                "TABLE {entries}",
                entries=rebalance_by_partition(
                    entries.select(*_LEDGER_SCHEMA.names, self._id_range()),
                    ["id_range"],
                ),
            )


def _scale(value: Column) -> Column:
    """Return a finite value's order of magnitude. Null, NaN and infinities are left unchanged."""
    magnitude = F.floor(F.log2(F.greatest(F.abs(value), F.lit(1))) / _BITS_PER_SCALE)
    return F.when(is_finite(value), magnitude.cast("double")).otherwise(value)


def _build_ledger_entries(sales: DataFrame) -> DataFrame:
    """Aggregate sales into ledger entries, so an id with many rows produces few entries."""
    return sales.groupBy(
        "id",
        "sent_at",
        "feed_id",
        "category",
        F.col("quantity").isNotNull().alias("has_quantity"),
        _scale(F.col("price")).alias("price_scale"),
        _scale(sale_amount()).alias("amount_scale"),
    ).agg(
        F.count("*").alias("sale_count"),
        F.sum("quantity").alias("quantity_sum"),
        finite_sum(F.col("price")).alias("price_sum"),
        finite_sum(sale_amount()).alias("amount_sum"),
    )


def _compute_ledger_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return new or newer incoming entries with ``sign`` 1, and those they supersede with -1."""
    is_incoming = F.col("batch").isNull()
    id_window = Window.partitionBy("id")
    entries = union_all([existing, incoming]).withColumns(
        {
            "offered": F.max(F.when(is_incoming, version_sort_key())).over(id_window),
            "standing": F.max(F.when(~is_incoming, version_sort_key())).over(id_window),
        }
    )
    incoming_is_newer = F.col("standing").isNull() | (
        F.col("offered") > F.col("standing")
    )
    return entries.filter(
        incoming_is_newer & (is_incoming | (version_sort_key() == F.col("standing")))
    ).select(*_LEDGER_SCHEMA.names, F.when(is_incoming, 1).otherwise(-1).alias("sign"))


def _compute_net_totals(totals: DataFrame) -> DataFrame:
    net_totals = totals.groupBy(*_KEY_TYPES).agg(
        *(F.sum(name).alias(name) for name in _SUM_TYPES)
    )
    return net_totals.filter(F.col("sale_count") != 0)
