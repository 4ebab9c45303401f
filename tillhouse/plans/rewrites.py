"""Crash-safe partition rewrites and partition moves between tables.

Spark does not overwrite multiple partitions atomically. A job that fails midway leaves the table
in an unrecoverable state: a moved row may be duplicated or lost. To prevent this, the new rows are
staged and the plan is recorded in a write-ahead journal first. Executing a plan is idempotent, and
the next job to open the table for writing completes any pending plans.

Assumes a single writer per table.
"""

import logging
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog.partitions import Partition, PartitionedTable
from tillhouse.catalog.staging import StagedPartition, move_in, stage_rows
from tillhouse.sources.filesystem import Journal, ScratchFolder

log = logging.getLogger(__name__)

_JOURNAL_FOLDER = ".rewrites"


def open_for_writing(spark: SparkSession, table_name: str) -> PartitionedTable:
    """Complete any interrupted rewrites from earlier jobs and return the table."""
    table = PartitionedTable(spark, table_name)
    for plan_id in set(_open_journal(table, "planned").keys()) - set(
        _open_journal(table, "done").keys()
    ):
        log.warning("Finishing an interrupted rewrite of %s", table_name)
        _execute_rewrite_plan(table, plan_id)
    return table


def rewrite_partitions(
    table: PartitionedTable, partitions: Collection[Partition], rows: DataFrame
) -> None:
    """Overwrite ``partitions`` with ``rows``, which may be derived from the table itself.

    Rows are written once, to staging, and the partition directories are then swapped in.
    Partitions that end up empty are dropped.
    """
    if not partitions:
        return
    staging = ScratchFolder(table.folder() / _JOURNAL_FOLDER, "rows")
    with staging.removed_on_failure():
        staged = stage_rows(table, rows, staging)
        if unexpected_partitions := staged.keys() - set(partitions):
            raise ValueError(
                f"Rows for partitions of {table.name} that were not named: {unexpected_partitions}"
            )

    _execute_rewrite_plan(
        table,
        _record_rewrite_plan(
            table, first_drop=list(partitions), move_in=list(staged.items())
        ),
    )
    staging.remove()


def move_partitions(
    source: PartitionedTable,
    target: PartitionedTable,
    partitions: Collection[Partition],
) -> None:
    """Append the rows of ``partitions`` to ``target``, and only then drop them from ``source``."""
    source.check_counterpart(target)
    if not partitions:
        return
    staging = ScratchFolder(target.folder() / _JOURNAL_FOLDER, "rows")
    with staging.removed_on_failure():
        staged = stage_rows(target, source.read(partitions), staging, cluster=False)

    # Writers to the source must finish the move first, or the drop would delete their new rows.
    wait_plan_id = _record_rewrite_plan(source, wait_for=target.name)
    move_plan_id = _record_rewrite_plan(
        target, move_in=list(staged.items()), then_drop=list(partitions), of=source.name
    )
    _execute_rewrite_plan(target, move_plan_id)
    _execute_rewrite_plan(source, wait_plan_id)
    staging.remove()


def _record_rewrite_plan(table: PartitionedTable, **steps: object) -> str:
    plan_id = uuid.uuid4().hex
    _open_journal(table, "planned").put(plan_id, steps)
    return plan_id


def _execute_rewrite_plan(table: PartitionedTable, plan_id: str) -> None:
    steps = _open_journal(table, "planned").get(plan_id)
    staged = {
        tuple(partition): StagedPartition(*files)
        for partition, files in steps.get("move_in", ())
    }
    match steps:
        case {"first_drop": replaced_partitions}:
            # Skip the drop on retry, as it would delete any new files already moved in.
            if (drop_journal := _open_journal(table, "dropped")).get(plan_id) is None:
                table.drop(replaced_partitions)
                drop_journal.put(plan_id, {})
            move_in(table, staged)
        case {"then_drop": moved_partitions, "of": source_table}:
            move_in(table, staged)
            PartitionedTable(table.spark, source_table).drop(moved_partitions)
        case {"wait_for": target_table}:
            open_for_writing(table.spark, target_table)
        case _:
            raise ValueError(f"Unknown steps are on record for {table.name}: {steps}")
    _open_journal(table, "done").put(plan_id, {})


def _open_journal(table: PartitionedTable, state: str) -> Journal:
    return Journal(table.folder() / _JOURNAL_FOLDER / state)
