"""Streaming version of the sales job's detail output: enrich CSV files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tillhouse import schemas
from tillhouse.operators.enrich import enrich
from tillhouse.sources.csv_files import parse_sales_lines
from tillhouse.sources.deliveries import with_file_id
from tillhouse.sources.filesystem import Journal, Location, ScratchFolder, merge_folders
from tillhouse.sources.folders import stage_partitions
from tillhouse.sources.layouts import Layout
from tillhouse.streaming.inputs import read_line_stream, create_stream_writer
from tillhouse.workspace import materialization_scope

STREAMED_DETAIL = Layout(
    StructType([StructField("file_id", LongType()), *schemas.ENRICHED_SALES]),
    schemas.CATEGORY_REGION_COLUMNS,
    "json",
)


def start_detail_stream(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Enrich each new file and append its rows, with the file ID, to a partitioned JSON folder.

    The checkpoint tracks processed files, so a restart skips them. Each micro-batch is staged,
    recorded in a journal under the checkpoint and then moved to the output. Retries are
    idempotent: replaying a recorded batch only moves the remaining staged files.
    """
    output = Location(spark, output_folder)
    output.make_folder()
    staged_batches = Journal(Location(spark, checkpoint) / "staged")

    @materialization_scope()
    def append_batch(lines_df: DataFrame, batch_id: int) -> None:
        staging = ScratchFolder(output / ".batches", "staging")
        if staged_batches.get(batch_id) is None:
            with staging.removed_on_failure():
                detail_df = enrich(with_file_id(parse_sales_lines(lines_df)))
                staged_partitions = stage_partitions(
                    detail_df, staging, STREAMED_DETAIL
                )
            folders = [partition.folder for partition in staged_partitions.values()]
            staged_batches.put(batch_id, {"root": str(staging), "folders": folders})
        manifest = staged_batches.get(batch_id)
        staging_root = Location(spark, manifest["root"])
        merge_folders(
            [(staging_root / folder, output / folder) for folder in manifest["folders"]]
        )
        staging.remove()

    lines_df = read_line_stream(spark, input_folder)
    return (
        create_stream_writer(lines_df, checkpoint, every)
        .foreachBatch(append_batch)
        .start()
    )
