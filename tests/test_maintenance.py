"""Test idempotency and failure recovery of jobs that populate or rewrite partitioned tables."""

import math
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.builders import (
    Sale,
    InjectedFailure,
    read_data_files,
    create_feed_df,
    local_path,
    create_monthly_table,
    create_sales_df,
    create_sales_table,
    make_feed_row,
    inject_failure,
    write_lines,
)
from tests.comparison import assert_matches_sql, assert_rows
from tillhouse import schemas
from tillhouse.catalog.inspection import get_table_info
from tillhouse.catalog.partitions import PartitionedTable
from tillhouse.plans import upsert
from tillhouse.plans.export import export_in_order
from tillhouse.plans.maintenance import (
    archive_partitions_before,
    drop_copies,
    compact_small_files,
    reassign_partitions_by_date,
)
from tillhouse.plans.mirror import mirror_table
from tillhouse.plans.monthly import backfill_months, seed_months
from tillhouse.plans.upsert import merge_feed
from tillhouse.queries.loads import REPLAY_PARTITION_LOADS_SQL, merge_loaded_files
from tillhouse.queries.monthly import export_ordered_by_id
from tillhouse.session import create_literal_df
from tillhouse.sources.csv_files import read_sales_files
from tillhouse.sources.datasets import read_dataset
from tillhouse.sources.filesystem import Journal

parametrize_failure_points = pytest.mark.parametrize(
    ("owner", "method", "after"),
    [
        pytest.param(Journal, "put", False, id="rows saved"),
        pytest.param(Journal, "put", True, id="steps saved"),
        pytest.param(PartitionedTable, "drop", True, id="old partitions dropped"),
        pytest.param(PartitionedTable, "add", False, id="folders moved in"),
        pytest.param(PartitionedTable, "refresh", True, id="partitions replaced"),
    ],
)


def make_monthly_row(sale_id, month, sale_month=None):
    return (sale_id, "Kettle", 1.0, f"2024-{sale_month or month:02}-01", 2024, month)


@parametrize_failure_points
def test_merge_recovers_after_failure(spark, owner, method, after):
    unchanged = Sale(3, region="East")
    moved = Sale(1, region="South")
    table = create_sales_table(
        spark, [Sale(1), Sale(1), Sale(2, region="South"), unchanged]
    )
    east_files = read_data_files(table.folder(("Kitchen", "East")))
    feed_df = create_feed_df(
        spark,
        [
            make_feed_row(moved, 1),
            make_feed_row(Sale(4, region=""), 2),
            make_feed_row(Sale(None), 3),
        ],
    )

    with pytest.raises(InjectedFailure), inject_failure(owner, method, after=after):
        merge_feed(feed_df, table.name)
    assert merge_feed(feed_df, table.name).rows_without_id == 1

    expected = [moved, Sale(2, region="South"), unchanged, Sale(4, region=None)]
    assert_rows(table.read().select(schemas.SALES.names), expected)
    assert ("Kitchen", "North") not in table.partitions()
    assert read_data_files(table.folder(("Kitchen", "East"))) == east_files


def test_merging_unchanged_records_rewrites_no_files(spark):
    unchanged = Sale(1, price=math.nan, region="")
    duplicate = Sale(2, region="South")
    table = create_sales_table(spark, [unchanged, duplicate, duplicate, Sale(3)])
    feed_df = create_feed_df(
        spark,
        [
            make_feed_row(unchanged, 1),
            make_feed_row(duplicate, 2),
            make_feed_row(Sale(3, quantity=None), 3),
        ],
    )
    rewritten = merge_feed(feed_df, table.name).rewritten_partitions
    assert sorted(rewritten) == [("Kitchen", "North"), ("Kitchen", "South")]
    files_before = read_data_files(table.folder())
    assert merge_feed(feed_df, table.name).rewritten_partitions == []
    assert read_data_files(table.folder()) == files_before
    assert_rows(table.read().select("id", "quantity"), [(1, 1), (2, 1), (3, None)])


def test_merge_does_not_broadcast_large_compressible_feed(spark, capsys):
    table = create_sales_table(spark, [Sale(-1), Sale(None), Sale(5, region="South")])
    template_df = create_feed_df(spark, [make_feed_row(Sale(0), 0)]).drop("id")
    feed_df = (
        spark.range(150_000).crossJoin(template_df).withColumn("feed_id", F.col("id"))
    )
    original_rewrite = upsert.rewrite_partitions

    def explain_and_rewrite(target, partitions, df):
        df.explain()
        original_rewrite(target, partitions, df)

    with mock.patch.object(upsert, "rewrite_partitions", explain_and_rewrite):
        merge_feed(feed_df, table.name)
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan
    assert table.rows_per_partition(table.read()) == {("Kitchen", "North"): 150_002}


def test_resumed_rewrite_commits_previously_staged_files(spark):
    table = create_monthly_table(
        spark, [make_monthly_row(1, 1), make_monthly_row(1, 1)]
    )
    with pytest.raises(InjectedFailure), inject_failure(PartitionedTable, "drop"):
        drop_copies(spark, table.name)
    [staging_dir] = local_path(table.folder()).rglob("rows-*")
    staged = read_data_files(staging_dir)
    drop_copies(spark, table.name)
    assert read_data_files(table.folder()) == staged and not list(
        staging_dir.rglob("month=*")
    )


def test_merge_moves_row_out_of_null_partition(spark):
    table = create_sales_table(spark, [Sale(1, category=None, region="")])
    merge_feed(create_feed_df(spark, [make_feed_row(Sale(1), 1)]), table.name)
    assert table.partitions() == [("Kitchen", "North")]
    assert table.read().count() == 1


@parametrize_failure_points
def test_partition_reassignment_resumes_without_loss_or_duplicates(
    spark, owner, method, after
):
    undated = (4, None, None, "2024-1-1", 2024, 2)
    table = create_monthly_table(
        spark,
        [
            make_monthly_row(1, 1, 2),
            make_monthly_row(2, 2, 1),
            make_monthly_row(3, 13, 1),
            undated,
        ],
        True,
    )
    with pytest.raises(InjectedFailure), inject_failure(owner, method, after=after):
        reassign_partitions_by_date(spark, table.name)
    reassign_partitions_by_date(spark, table.name)
    assert_rows(
        table.read(),
        [
            make_monthly_row(1, 2),
            make_monthly_row(2, 1),
            make_monthly_row(3, 1),
            undated,
        ],
    )
    assert sorted(table.partitions()) == [(2024, 1), (2024, 2)]


@pytest.mark.parametrize(
    ("owner", "method", "call", "after", "still_live"),
    [
        pytest.param(Journal, "put", 1, False, 3, id="rows saved"),
        pytest.param(Journal, "put", 1, True, 3, id="live table warned"),
        pytest.param(Journal, "put", 2, True, 3, id="steps saved"),
        pytest.param(PartitionedTable, "drop", 1, False, 3, id="files moved in"),
        pytest.param(
            PartitionedTable, "drop", 1, True, 1, id="live partitions dropped"
        ),
    ],
)
def test_archiving_recovers_after_failure(
    spark, owner, method, call, after, still_live
):
    live = create_monthly_table(
        spark, [make_monthly_row(1, 1), make_monthly_row(1, 1), make_monthly_row(2, 2)]
    )
    archive = create_monthly_table(spark, [make_monthly_row(0, 1)])
    with pytest.raises(InjectedFailure), inject_failure(owner, method, call, after):
        archive_partitions_before(spark, live.name, archive.name, (2024, 2))
    assert live.read().count() == still_live
    archive_partitions_before(spark, live.name, archive.name, (2024, 2))
    assert_rows(
        archive.read(),
        [make_monthly_row(0, 1), make_monthly_row(1, 1), make_monthly_row(1, 1)],
    )
    assert_rows(live.read(), [make_monthly_row(2, 2)])


def test_archiving_retry_preserves_rows_written_after_failure(spark):
    live = create_monthly_table(spark, [make_monthly_row(1, 1)])
    archive = f"{live.name}_archive"
    with pytest.raises(InjectedFailure), inject_failure(PartitionedTable, "drop"):
        archive_partitions_before(spark, live.name, archive, (2024, 2))
    seed_months(spark, live.name, {(2024, 1): [make_monthly_row(5, 1)[:4]]})
    archive_partitions_before(spark, live.name, archive, (2024, 2))
    assert_rows(spark.table(archive), [make_monthly_row(1, 1), make_monthly_row(5, 1)])


def test_archiving_requires_separate_table_with_matching_schema(spark):
    live = create_monthly_table(spark, [make_monthly_row(1, 1)])
    with pytest.raises(ValueError, match="same table"):
        archive_partitions_before(spark, live.name, live.name.upper(), (2024, 2))
    with pytest.raises(ValueError, match="other columns"):
        archive_partitions_before(
            spark, live.name, create_sales_table(spark, []).name, (2024, 2)
        )
    assert live.read().count() == 1


@pytest.mark.parametrize("job", [drop_copies, reassign_partitions_by_date])
def test_rerun_rewrites_no_files(spark, job):
    table = create_monthly_table(
        spark,
        [
            make_monthly_row(1, 1),
            make_monthly_row(1, 1),
            make_monthly_row(2, 1, 2),
            make_monthly_row(3, 3),
        ],
    )
    march_files = read_data_files(table.folder((2024, 3)))
    job(spark, table.name)
    assert read_data_files(table.folder((2024, 3))) == march_files
    files_before = read_data_files(table.folder())
    job(spark, table.name)
    assert read_data_files(table.folder()) == files_before
    assert not list(local_path(table.folder()).rglob("rows-*"))


def test_deduplicates_table_in_place(spark):
    null_row = (None, None, None, None, 2024, 1)
    table = create_monthly_table(
        spark,
        [
            make_monthly_row(1, 1),
            make_monthly_row(1, 1),
            make_monthly_row(1, 2, 1),
            null_row,
            null_row,
        ],
    )
    drop_copies(spark, table.name)
    assert_rows(
        table.read(), [make_monthly_row(1, 1), make_monthly_row(1, 2, 1), null_row]
    )


def test_small_file_compaction_preserves_rows(spark):
    rows = [make_monthly_row(1, 1), (None, "", None, None, 2024, 1)]
    table = create_monthly_table(spark, [*rows, make_monthly_row(2, 2)])
    for _ in range(2):
        table.append(create_literal_df(spark, rows, schemas.MONTHLY_SALES))
    files_before = read_data_files(table.folder())
    compact_small_files(spark, table.name, small_bytes=10)
    assert read_data_files(table.folder()) == files_before

    report = compact_small_files(spark, table.name)
    assert_rows(report, [(2024, 1, 3, 6, 1, 6), (2024, 2, 1, 1, 1, 1)])
    assert_rows(table.read(), [*rows * 3, make_monthly_row(2, 2)])
    assert len(read_data_files(table.folder()).keys() & files_before.keys()) == 1


def test_loaded_partitions_are_compacted_to_one_file_each(spark, data_dir):
    query = f"""
        SELECT year, month, count(*) AS rows_before, 1 AS files_after, count(*) AS rows_after
        FROM ({REPLAY_PARTITION_LOADS_SQL}) GROUP BY year, month
    """
    report = merge_loaded_files(spark, data_dir)
    assert_matches_sql(report.drop("files_before"), query, data_dir)


def test_seed_months_accepts_inline_rows_and_dataframes(spark, workspace):
    table = workspace.table("seeded")
    seed_df = create_literal_df(spark, [make_monthly_row(2, 7)], schemas.MONTHLY_SALES)
    seed_months(
        spark,
        table,
        {
            (2024, 3): [make_monthly_row(9, 3)[:4]],
            (2024, 4): [make_monthly_row(8, 4)[:4]],
        },
    )
    seeds = {
        (2024, 1): [make_monthly_row(3, 1)[:4], make_monthly_row(None, 1)[:4]],
        (2024, 2): seed_df,
        (2024, 3): [],
    }
    for _ in range(2):
        rows = [tuple(row) for row in seed_months(spark, table, seeds).collect()]
        assert rows == [
            make_monthly_row(None, 1),
            make_monthly_row(2, 2, 7),
            make_monthly_row(3, 1),
            make_monthly_row(8, 4),
        ]
    assert get_table_info(spark, table).properties["created_by"]


def test_backfill_quarantines_undated_sales_unchanged(spark, workspace):
    undated = [Sale(2, sale_date="15.01.2024"), Sale(3, sale_date=None)]
    table = workspace.table("months")
    quarantine_path = workspace.path("undated")
    for _ in range(2):
        backfill_months(
            create_sales_df(spark, [Sale(1), *undated]),
            table,
            workspace.path("m"),
            quarantine_path,
        )
    assert_rows(spark.table(table), [(1, "Kettle", 10.0, "2024-01-15", 2024, 1)])
    assert_rows(spark.read.parquet(quarantine_path), undated)


@pytest.mark.parametrize(
    ("folder", "undated"),
    [("in box", "u"), ("m", "in box/day"), ("m", "m/u"), ("u/m", "u")],
)
def test_backfill_rejects_overlapping_paths(
    spark, workspace, tmp_path, folder, undated
):
    sales_df = read_sales_files(
        spark, write_lines(tmp_path / "in box/day/1.csv", "header", "1")
    )
    undated = f"{tmp_path}/{undated}"
    with pytest.raises(ValueError, match="would delete the input|must lie apart"):
        backfill_months(sales_df, workspace.table("m"), f"{tmp_path}/{folder}", undated)
    assert list(read_data_files(tmp_path)) == ["in box/day/1.csv"]


def test_exported_files_are_sorted_when_read_in_name_order(spark, odd_dir, tmp_path):
    sales_df = read_dataset(spark, odd_dir, "monthly_sales")
    export_dir = tmp_path / "export"
    exported_df = export_in_order(sales_df, "id", str(export_dir))
    with pytest.raises(AnalysisException, match="already exists"):
        export_in_order(sales_df, "id", str(export_dir))
    files = sorted(export_dir.glob("*.parquet"))
    file_rows = [
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    ]
    sort_keys = [(row[0] is not None, row[0]) for row in file_rows]
    assert len(files) > 1 and sort_keys == sorted(sort_keys)
    assert_rows(
        exported_df,
        [(position, *row) for position, row in enumerate(file_rows, start=1)],
    )


def test_export_assigns_consecutive_row_numbers(spark, data_dir):
    exported_df = export_ordered_by_id(spark, data_dir)
    rows = read_dataset(spark, data_dir, "monthly_sales").collect()
    assert_rows(exported_df.drop("position"), rows)
    ids = sorted((row.id for row in rows), key=lambda value: (value is not None, value))
    assert_rows(exported_df.select("position", "id"), enumerate(ids, start=1))


def test_mirror_rewrites_only_changed_partitions(spark):
    source = create_monthly_table(
        spark,
        [
            make_monthly_row(1, 1),
            make_monthly_row(2, 2),
            make_monthly_row(2, 2),
            make_monthly_row(3, 3),
        ],
    )
    target = f"{source.name}_orc"
    mirror_table(spark, source.name, target, "orc")
    january_files = read_data_files(PartitionedTable(spark, target).folder((2024, 1)))

    changed_rows = [
        make_monthly_row(7, 2),
        make_monthly_row(7, 2),
        make_monthly_row(4, 4),
    ]
    source.overwrite_touched(
        create_literal_df(spark, changed_rows, schemas.MONTHLY_SALES)
    )
    source.drop([(2024, 3)])
    assert_rows(
        mirror_table(spark, source.name, target).drop("year"),
        [(1, 1, "kept"), (2, 2, "copied"), (3, 0, "dropped"), (4, 1, "copied")],
    )
    assert_rows(spark.table(target), [make_monthly_row(1, 1), *changed_rows])
    assert (
        read_data_files(PartitionedTable(spark, target).folder((2024, 1)))
        == january_files
    )


def test_mirror_raises_on_schema_mismatch_or_failed_verification(spark, monkeypatch):
    source = create_monthly_table(spark, [make_monthly_row(1, 1)])
    with pytest.raises(ValueError, match="other columns"):
        mirror_table(spark, source.name, create_sales_table(spark, []).name)
    monkeypatch.setattr(PartitionedTable, "overwrite_touched", lambda table, df: None)
    with pytest.raises(RuntimeError, match="still differs"):
        mirror_table(spark, source.name, f"{source.name}_copy")
