"""Upsert new and corrected sales into a partitioned sales table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.catalog.partitions import Partition, PartitionedTable
from tillhouse.functions.hashing import row_hash
from tillhouse.operators.joins import union_all
from tillhouse.operators.versions import upsert_versions, get_latest_versions
from tillhouse.plans.rewrites import open_for_writing, rewrite_partitions
from tillhouse.session import override_join_conf
from tillhouse.sources.folders import normalize_partition_values
from tillhouse.workspace import materialize, materialization_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeResult:
    rewritten_partitions: list[Partition]
    rows_without_id: int


@materialization_scope()
def merge_feed(feed: DataFrame, table: str) -> MergeResult:
    """Upsert the latest version of each sale in ``feed``, replacing all rows with the same id.

    Only partitions that gain or lose a row are rewritten, including the one that a corrected sale
    moves out of. Versions already in the table are no-ops, so the merge is idempotent: replaying a
    feed modifies no files, and retrying after a failure produces the same table.
    """
    target = open_for_writing(feed.sparkSession, table)
    with override_join_conf(target.read(), feed):
        affected_partitions = _merge(feed, target)

    result = MergeResult(affected_partitions, feed.filter(F.col("id").isNull()).count())
    log.info(
        "Rewrote %d partitions of %s; ignored %d feed rows without an id",
        len(affected_partitions),
        table,
        result.rows_without_id,
    )
    return result


def _merge(feed: DataFrame, target: PartitionedTable) -> list[Partition]:
    """Rewrite the partitions that the feed changes, and return them."""
    latest = get_latest_versions(feed).to(target.info.schema)
    updates = materialize(normalize_partition_values(latest, target.partition_columns))
    content_hash = row_hash(updates.columns)
    # Aggregate before joining: rows of a hot key compress so well that Spark would miss the skew.
    existing_by_partition = materialize(
        target.read()
        .groupBy("id", *target.partition_columns)
        .agg(F.count("*").alias("rows"), F.max(content_hash).alias("content"))
        .join(updates, "id", "left_semi")
    )
    existing_by_id = existing_by_partition.groupBy("id").agg(
        F.sum("rows").alias("rows"), F.max("content").alias("content")
    )
    changes = updates.withColumn("content", content_hash).join(
        existing_by_id.filter(F.col("rows") == 1), ["id", "content"], "left_anti"
    )
    replaced = existing_by_partition.join(changes, "id", "left_semi")
    affected_partitions = list(
        target.rows_per_partition(union_all([replaced, changes]))
    )
    # A no-op update in an affected partition just replaces an identical row.
    updates_to_apply = updates.filter(target.lies_in(affected_partitions))
    rewrite_partitions(
        target,
        affected_partitions,
        upsert_versions(target.read(affected_partitions), updates_to_apply),
    )
    return affected_partitions
