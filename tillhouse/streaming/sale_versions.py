"""Streaming deduplication and upserts for sales that shops resend as retries or updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from tillhouse import schemas
from tillhouse.catalog.quoting import quote_identifier
from tillhouse.operators.versions import get_latest_versions
from tillhouse.session import override_session_conf
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.streaming.inputs import create_stream_writer

_LATEST_SALES_SCHEMA = schemas.extend_schema(schemas.SALES_FEED, times_sent=LongType())

# Keep state on executor disks instead of the JVM heap, and checkpoint only the changelog.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add an extra lookup per insert.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_deduplication_stream(
    feed: DataFrame, table_name: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate the feed and append each distinct sale version to ``table_name``.

    Duplicates can arrive arbitrarily late, so the state never expires. To limit its size, it
    stores a SHA-256 digest of each version instead of the full row.
    """
    sales_df = feed.select(schemas.SALES.names)
    # Adding zero normalizes -0.0 to 0.0. JSON encodes all NaNs alike and distinguishes null from "".
    payload = F.struct(*sales_df.columns).withField("price", F.col("price") + 0.0)
    deduplicated_df = (
        sales_df.withColumn("digest", F.unhex(F.sha2(F.to_json(payload), 256)))
        .dropDuplicates(["digest"])
        .drop("digest")
    )
    with override_session_conf(feed.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        return create_stream_writer(deduplicated_df, checkpoint, every).toTable(
            quote_identifier(table_name), "parquet"
        )


def start_latest_sales_stream(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch by ID into the table in ``folder``, which also holds the checkpoint.

    A late-arriving older version only increments the sale's ``times_sent``.
    """
    table = _latest_sales_table(feed.sparkSession, folder)
    updates_df = feed.withColumn("times_sent", F.lit(1).cast("long"))
    return (
        create_stream_writer(updates_df, f"{folder}/checkpoint", every)
        .foreachBatch(table.upsert)
        .start()
    )


def read_latest_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each sale as of the last completed micro-batch."""
    return _latest_sales_table(spark, folder).read()


def _latest_sales_table(spark: SparkSession, folder: str) -> KeyedTable:
    def keep_latest(df: DataFrame) -> DataFrame:
        return get_latest_versions(df, F.sum("times_sent").alias("times_sent"))

    return KeyedTable(spark, folder, _LATEST_SALES_SCHEMA, ["id"], keep_latest)
