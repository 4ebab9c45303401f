"""Global sorts and running aggregates that avoid moving all rows to a single partition."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_all
from tillhouse.session import get_shuffle_partitions
from tillhouse.workspace import materialize


class RunningAggregate(NamedTuple):
    """A single-column aggregate that can also merge its own partial results: sum, min or max."""

    aggregate: Callable[[str], Column]
    column: str


def sort_skewed_rows(rows: DataFrame, key: str, ranges: int | None = None) -> DataFrame:
    """Range-partition and sort ``rows`` by ``key``, ascending with nulls first.

    A plain sort sends all rows with the same key to one task. Salting the key with the input
    partition ID spreads a hot key across adjacent partitions.
    """
    salted_keys = [key, "_read_by"]
    salted = rows.withColumn("_read_by", F.spark_partition_id())
    partitioned = salted.repartitionByRange(*([ranges] if ranges else []), *salted_keys)
    return partitioned.drop("_read_by").sortWithinPartitions(key)


def with_preceding_aggregates(
    rows: DataFrame, order: Sequence[Column | str], **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over all preceding rows; they are null for the first row.

    ``order`` must have no ties. The rows are range-partitioned and each partition is processed
    independently, starting from a carry-over row that aggregates all earlier partitions.
    """
    # Range bounds are sampled, so materialize to ensure both reads see the same partitions.
    partitioned = materialize(
        rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ).withColumns({name: F.col(spec.column) for name, spec in aggregates.items()})

    def aggregate_preceding(window: Window) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: spec.aggregate(name).over(preceding)
            for name, spec in aggregates.items()
        }

    # This global window sees only one row per shuffle partition, regardless of table size.
    carry_rows = (
        partitioned.groupBy("_range")
        .agg(*(spec.aggregate(name).alias(name) for name, spec in aggregates.items()))
        .withColumns(
            aggregate_preceding(Window.orderBy("_range")) | {"_carried": F.lit(True)}
        )
    )
    return (
        union_all([partitioned, carry_rows])
        # Hash partitioning would assign several ranges to some tasks and none to others.
        .repartitionById(get_shuffle_partitions(rows.sparkSession), "_range")
        .withColumns(
            aggregate_preceding(
                Window.partitionBy("_range").orderBy(F.desc("_carried"), *order)
            )
        )
        .filter(F.col("_carried").isNull())
        .drop("_range", "_carried")
    )
