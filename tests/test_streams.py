"""Test streaming jobs across multiple batches, including late data, failures and restarts."""

import math
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    FEED_START,
    Sale,
    create_feed_df,
    make_feed_row,
    inject_failure,
    write_lines,
)
from tests.comparison import assert_rows
from tests.odd_data import HEADER
from tillhouse.sources.filesystem import Journal, Location
from tillhouse.sources.folders import read_folder
from tillhouse.streaming import running_totals, sale_versions
from tillhouse.streaming.inputs import read_feed_stream
from tillhouse.streaming.sales_files import STREAMED_DETAIL, start_detail_stream

THREE_WEEKS_IN_MINUTES = 21 * 24 * 60

LATEST_ROW = make_feed_row(
    Sale(1, price=30.0), feed_id=2, minute=THREE_WEEKS_IN_MINUTES
)
NAN_PRICE_ROW = make_feed_row(
    Sale(2, category=None, price=math.nan, region=""), feed_id=4, minute=60
)
FEED_BATCHES = [
    [make_feed_row(Sale(1), feed_id=1), LATEST_ROW],
    [make_feed_row(Sale(1), feed_id=3, minute=59.99)],
    [NAN_PRICE_ROW],
]

EXPECTED = {
    "category statistics": (
        running_totals.start_category_stats_stream,
        running_totals.read_category_stats,
        [("Kitchen", 3, 3, 16.67, 50.0), (None, 1, 1, math.nan, math.nan)],
    ),
    "hourly revenue": (
        running_totals.start_hourly_revenue_stream,
        running_totals.read_hourly_revenue,
        [
            (FEED_START, "North", 2, 20.0),
            (FEED_START + timedelta(hours=1), "", 1, 0.0),
            (FEED_START + timedelta(weeks=3), "North", 1, 30.0),
        ],
    ),
    "latest sales": (
        sale_versions.start_latest_sales_stream,
        sale_versions.read_latest_sales,
        [(*LATEST_ROW, 3), (*NAN_PRICE_ROW, 1)],
    ),
}


@pytest.fixture
def deliver(spark, workspace):
    """Provide a function that appends rows to the input directory and returns a stream over it."""

    def append_batch(rows):
        create_feed_df(spark, rows).write.parquet(
            workspace.path("inbox"), mode="append"
        )
        return read_feed_stream(spark, workspace.path("inbox"))

    return append_batch


@pytest.mark.parametrize(
    "stored", [False, True], ids=["before storing", "before the checkpoint"]
)
@pytest.mark.parametrize(("start", "read", "expected"), EXPECTED.values(), ids=EXPECTED)
def test_stream_resumes_after_failure(
    spark, tmp_path, deliver, start, read, expected, stored
):
    output_dir = str(tmp_path)
    start(deliver(FEED_BATCHES[0]), output_dir).awaitTermination()
    assert not read(spark, output_dir).isEmpty()
    with pytest.raises(StreamingQueryException), inject_failure(
        Journal, "put", after=stored
    ):
        start(deliver(FEED_BATCHES[1]), output_dir).awaitTermination()
    start(deliver(FEED_BATCHES[2]), output_dir).awaitTermination()
    assert_rows(read(spark, output_dir), expected)


def test_running_stream_publishes_after_each_batch(spark, tmp_path, deliver):
    query = running_totals.start_category_stats_stream(
        deliver([]), str(tmp_path), "100 milliseconds"
    )
    try:
        for count in (1, 2):
            deliver([make_feed_row(Sale(), feed_id=count)])
            query.processAllAvailable()
            stats_df = running_totals.read_category_stats(spark, str(tmp_path))
            assert stats_df.first().product_count == count
    finally:
        query.stop()


def test_deduplicates_across_failure_and_restarts(spark, workspace, deliver):
    table = workspace.table("versions")
    checkpoint_dir = workspace.path("checkpoint")

    def run_deduplication(stream_df):
        sale_versions.start_deduplication_stream(
            stream_df, table, checkpoint_dir
        ).awaitTermination()

    first_batch = [
        Sale(None),
        Sale(1, price=math.nan),
        Sale(2, price=0.0),
        Sale(3, product_name=None),
    ]
    second_batch = [
        Sale(None),
        Sale(1, price=-math.nan),
        Sale(2, price=-0.0),
        Sale(3, product_name=""),
    ]
    run_deduplication(
        deliver([make_feed_row(sale, n) for n, sale in enumerate(first_batch)])
    )
    stream_df = deliver(
        [
            make_feed_row(sale, 10 + n, THREE_WEEKS_IN_MINUTES)
            for n, sale in enumerate(second_batch)
        ]
    )
    with pytest.raises(StreamingQueryException):
        run_deduplication(
            stream_df.filter(F.assert_true(F.col("feed_id") != 12).isNull())
        )
    run_deduplication(stream_df)
    assert_rows(spark.table(table), [*first_batch, second_batch[-1]])


def test_restart_reads_only_new_files(spark, tmp_path):
    input_dir, detail_dir, checkpoint_dir = (
        tmp_path / name for name in ("inbox", "detail", "checkpoint")
    )
    for file_id, region in ((1, "07"), (2, "")):
        write_lines(
            input_dir / f"{file_id}.csv",
            HEADER,
            f"5,Radio,Electronics,500,2,soon,{region}",
        )
        query = start_detail_stream(
            spark, str(input_dir), str(detail_dir), str(checkpoint_dir)
        )
        query.awaitTermination()
        # numInputRows counts raw lines: the new file contains a header and one sale.
        assert sum(progress.numInputRows for progress in query.recentProgress) == 2
    sale = (5, "Radio", "Electronics", 500.0, 2, None)
    assert_rows(
        read_folder(spark, str(detail_dir), STREAMED_DETAIL),
        [(1, *sale, "07", 1000.0, "Expensive"), (2, *sale, None, 1000.0, "Expensive")],
    )


@pytest.mark.parametrize("step", [(Journal, "put", 1), (Location, "move_to", 2)])
@pytest.mark.parametrize("after", [False, True])
def test_detail_stream_writes_exactly_once_after_failure(spark, tmp_path, step, after):
    write_lines(tmp_path / "inbox" / "1.csv", HEADER, "1,Mug,Kitchen,5d", "\t")
    input_dir, detail_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("inbox", "detail", "checkpoint")
    )
    with pytest.raises(StreamingQueryException), inject_failure(*step, after):
        start_detail_stream(
            spark, input_dir, detail_dir, checkpoint_dir
        ).awaitTermination()
    start_detail_stream(spark, input_dir, detail_dir, checkpoint_dir).awaitTermination()
    actual_df = read_folder(spark, detail_dir, STREAMED_DETAIL).select(
        "file_id", "id", "price"
    )
    assert_rows(actual_df, [(1, 1, None), (1, None, None)])
