"""Append to a table in two phases: a staging write hidden from readers, then an idempotent commit.

An interrupted insert can leave a partial write. To avoid this, rows are first staged in the table's
file format and then moved into the table. Each file is either in staging or at its destination,
so retrying the move cannot lose or duplicate rows.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillhouse.catalog.partitions import Partition, PartitionedTable
from tillhouse.sources.filesystem import Location, parallel_map, merge_folders
from tillhouse.sources.folders import StagedPartition, stage_partitions


def stage_rows(
    table: PartitionedTable, df: DataFrame, staging_dir: Location, cluster: bool = True
) -> dict[Partition, StagedPartition]:
    """Write ``df`` to ``staging_dir`` in the table's layout."""
    staged = stage_partitions(
        df.to(table.info.schema), staging_dir, table.info.layout, cluster
    )

    # A dropped external table leaves orphaned files; registering their partition would expose them.
    def check_no_orphaned_files(partition: Partition) -> None:
        if (target_dir := table.folder() / staged[partition].folder).visible_names():
            raise FileExistsError(
                f"{target_dir} has unlisted files; recover or overwrite them first"
            )

    parallel_map(check_no_orphaned_files, staged.keys() - set(table.partitions()))
    return staged


def move_in(
    table: PartitionedTable, staged: Mapping[Partition, StagedPartition]
) -> None:
    """Move any remaining staged files into the table and register the staged partitions."""
    registered_names = table.partition_names()

    def resolve_move_paths(partition: Partition) -> tuple[Location, Location]:
        staged_partition = staged[partition]
        is_registered = staged_partition.folder in registered_names
        target_dir = (
            table.folder(partition)
            if is_registered
            else table.folder() / staged_partition.folder
        )
        return (
            Location(table.spark, staged_partition.root) / staged_partition.folder,
            target_dir,
        )

    merge_folders(
        parallel_map(
            resolve_move_paths,
            [partition for partition, info in staged.items() if info.rows],
        )
    )
    table.add(staged)
    table.refresh()
