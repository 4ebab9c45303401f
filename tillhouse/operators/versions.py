"""Resolve the current version of each sale when shops send corrections.

Feed rows are deduplicated by id, keeping the latest ``sent_at`` and breaking ties by latest
arrival. That entire row replaces every stored row with the same id. Feed rows with a null id
cannot be matched and are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.operators.ordering import RunningAggregate, with_preceding_aggregates


def version_sort_key() -> Column:
    """Return the sort key for versions of a sale; the latest version has the greatest key."""
    return F.struct("sent_at", "feed_id")


def get_latest_versions(feed: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest feed row for each id, along with any ``aggregates`` over all its rows.

    Partial aggregation deduplicates before the shuffle, so an id with many versions causes no skew.
    """
    value_columns = [
        name
        for name in schemas.SALES_FEED.names
        if name in feed.columns and name != "id"
    ]
    latest = (
        feed.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.max_by(F.struct(*value_columns), version_sort_key()).alias("winner"),
            *aggregates
        )
    )
    return latest.select("id", "winner.*", *latest.columns[2:])


def upsert_versions(sales: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``sales``, replacing all existing rows with a matching id."""
    unchanged = sales.join(updates.select("id"), "id", "left_anti")
    return unchanged.unionByName(updates.select(sales.columns))


def build_version_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with ``valid_from`` and ``valid_to`` for each version of a sale.

    ``valid_to`` is null for the current version. A version superseded by one with the same
    ``sent_at`` never took effect and is dropped, so each id has exactly one valid row at any time
    since it was first sent.
    """
    version_key = F.struct("id", "sent_at", "feed_id")
    # A window partitioned by id would send all versions of a hot id to one task. Over the whole
    # feed in descending order, the minimum preceding key is the next version if its id matches.
    with_next_version = with_preceding_aggregates(
        feed.filter(F.col("id").isNotNull()).withColumn("moment", version_key),
        [F.desc("id"), F.desc("sent_at"), F.desc("feed_id")],
        following=RunningAggregate(F.min, "moment"),
    )
    valid_to = F.when(F.col("following.id") == F.col("id"), F.col("following.sent_at"))
    return with_next_version.filter(~valid_to.eqNullSafe(F.col("sent_at"))).select(
        *schemas.SALES.names,
        F.col("sent_at").alias("valid_from"),
        valid_to.alias("valid_to")
    )
