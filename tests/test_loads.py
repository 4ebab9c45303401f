"""Test exactly-once loading of CSV files into table partitions."""

import logging

import pytest

from tests.builders import (
    InjectedFailure,
    read_data_files,
    local_path,
    create_monthly_table,
    inject_failure,
    write_lines,
)
from tests.comparison import assert_rows
from tillhouse.catalog.inspection import list_tables
from tillhouse.catalog.partitions import PartitionedTable
from tillhouse.catalog.tables import create_table, drop_table
from tillhouse.plans import loads
from tillhouse.plans.loads import (
    Load,
    PartitionLoader,
    load_partition,
    iter_valid_loads,
)
from tillhouse.plans.table_requests import (
    STORAGE_FORMATS,
    parse_table_request,
    create_defined_table,
)
from tillhouse.session import create_literal_df
from tillhouse.sources.filesystem import Journal, Location

JANUARY, FEBRUARY, MARCH = ({"year": 2024, "month": month} for month in (1, 2, 3))
EXISTING_ROWS = [(1, "Kettle", 1.0, None, 2024, 1), (2, "Mug", 2.0, None, 2024, 2)]


@pytest.fixture
def backlog(tmp_path):
    def write_csv(*ids):
        return write_lines(tmp_path / f"{ids[0]}.csv", *(f"{n},Pan,{n}," for n in ids))

    return [
        Load(1, write_csv(10, 11), JANUARY),
        Load(2, write_csv(20), FEBRUARY, overwrite=True),
        Load(3, write_csv(30), MARCH),
        Load(4, write_csv(21), FEBRUARY),
    ]


@pytest.mark.parametrize(
    ("owner", "method", "call"),
    [
        pytest.param(loads, "stage_rows", 1, id="converted"),
        pytest.param(Journal, "put", 1, id="one of two staged"),
        pytest.param(Location, "move_to", 3, id="one of two moved in"),
        pytest.param(PartitionedTable, "overwrite", 1, id="overwritten"),
        pytest.param(Journal, "put", 4, id="some recorded as done"),
        pytest.param(PartitionedTable, "refresh", 2, id="last one moved in"),
    ],
)
def test_failed_backlog_resumes_without_loss_or_duplicates(
    spark, backlog, owner, method, call
):
    table = create_monthly_table(spark, EXISTING_ROWS)
    with pytest.raises(InjectedFailure), inject_failure(
        owner, method, call, after=True
    ):
        PartitionLoader(spark, table.name, "nightly", "amount").apply(backlog)
    results = PartitionLoader(spark, table.name, "nightly", "amount").apply(backlog)

    metrics = [(r.rows_loaded, r.partition_rows, r.partition_sum) for r in results]
    assert metrics == [(2, 3, 22.0), (1, 1, 20.0), (1, 1, 30.0), (1, 2, 41.0)]
    assert_rows(
        table.read().select("month", "id"),
        [(1, 1), (1, 10), (1, 11), (2, 20), (2, 21), (3, 30)],
    )


def test_loads_clean_up_staging_files_and_tables(spark, backlog):
    table = create_monthly_table(spark, EXISTING_ROWS)
    PartitionLoader(spark, table.name, "nightly").apply(backlog)
    assert not list(local_path(table.folder()).rglob("*staging*"))
    assert list_tables(spark, table.info.database) == [table.info.name]


def test_load_is_idempotent_only_with_ticket(spark, backlog):
    table = create_monthly_table(spark, [])
    row_counts = [
        load_partition(
            spark, table.name, backlog[0].path, JANUARY, ticket=ticket
        ).partition_rows
        for ticket in (
            "delivery_1",
            "delivery_1",
            None,
            None,
            "../31 Jan 9:00",
            "../31 Jan 9:00",
        )
    ]
    assert row_counts == [2, 2, 4, 6, 8, 8]


def test_rejects_idempotency_key_reused_for_different_load(spark, backlog):
    table = create_monthly_table(spark, [])
    load_partition(spark, table.name, backlog[0].path, JANUARY, ticket="delivery_1")
    with pytest.raises(ValueError, match="another load"):
        load_partition(spark, table.name, backlog[1].path, JANUARY, ticket="delivery_1")


def test_validates_arguments_before_overwriting(spark, backlog, tmp_path):
    table = create_monthly_table(spark, EXISTING_ROWS)
    files_before = read_data_files(table.folder())
    with pytest.raises(FileNotFoundError):
        load_partition(
            spark, table.name, str(tmp_path / "absent.csv"), JANUARY, overwrite=True
        )
    with pytest.raises(ValueError, match="partitioned by"):
        load_partition(
            spark, table.name, backlog[0].path, {"year": 2024}, overwrite=True
        )
    assert read_data_files(table.folder()) == files_before


@pytest.mark.parametrize("overwrite", [False, True])
def test_corrupt_file_leaves_table_unchanged_and_load_uncommitted(
    spark, tmp_path, overwrite
):
    table = create_monthly_table(spark, EXISTING_ROWS)
    # Simulate a corrupt file by writing plain text with a gzip extension.
    corrupt = write_lines(tmp_path / "broken.csv.gz", "5,Pan,5,")
    for _ in range(2):
        with pytest.raises(Exception, match="broken.csv.gz"):
            load_partition(
                spark, table.name, corrupt, JANUARY, overwrite=overwrite, ticket="once"
            )
    assert_rows(table.read(), EXISTING_ROWS)
    assert not list(local_path(table.folder()).rglob("*staging*"))


def test_overwrite_with_blank_file_truncates_partition(spark, tmp_path):
    table = create_monthly_table(spark, EXISTING_ROWS, external=True)
    blank = write_lines(tmp_path / "blank.csv", "", "  ")
    assert (
        load_partition(spark, table.name, blank, JANUARY, overwrite=True).partition_rows
        == 0
    )
    assert_rows(table.read(), EXISTING_ROWS[1:])


def create_target_table(spark, workspace, storage_format=None):
    definition = parse_table_request(
        database_name=workspace.database,
        table_name="notes",
        column_list="id bigint, note string",
        partition_list="shop string",
        storage_format=storage_format,
    )
    create_defined_table(spark, definition, workspace.path("ware house"))
    return definition.table


@pytest.mark.parametrize("storage_format", STORAGE_FORMATS)
def test_converts_files_to_table_storage_format(
    spark, workspace, tmp_path, storage_format
):
    table = create_target_table(spark, workspace, storage_format)
    file = write_lines(tmp_path / "notes.csv", '1," a, b"', "2,")
    shop = "Quay 7/8, 100% o'k"
    for overwrite in (False, True, False):
        load_partition(spark, table, file, {"shop": shop}, overwrite=overwrite)
    assert_rows(spark.table(table), [(1, " a, b", shop), (2, None, shop)] * 2)


def test_null_partition_can_be_loaded_and_truncated(spark, workspace, tmp_path):
    table = create_target_table(spark, workspace)
    file = write_lines(tmp_path / "notes.csv", "1,x")
    blank = write_lines(tmp_path / "blank", "")
    for shop in (None, "", "null", "None"):
        load_partition(spark, table, file, {"shop": shop})
    assert_rows(
        spark.table(table).select("shop"), [(None,), (None,), ("null",), ("None",)]
    )
    load_partition(spark, table, blank, {"shop": None}, overwrite=True)
    assert_rows(spark.table(table).select("shop"), [("null",), ("None",)])


def test_append_does_not_expose_orphaned_rows_of_dropped_table(
    spark, workspace, tmp_path
):
    file = write_lines(tmp_path / "notes.csv", "1,x")
    partition_spec = {"shop": "Quay 7/8"}
    table = create_target_table(spark, workspace)
    load_partition(spark, table, file, partition_spec)
    table_info = PartitionedTable(spark, table).info
    drop_table(spark, table)
    create_table(
        spark, table, table_info.layout, comment="Test", location=table_info.location
    )
    with pytest.raises(FileExistsError):
        load_partition(spark, table, file, partition_spec)
    assert spark.table(table).isEmpty()
    assert (
        load_partition(
            spark, table, file, partition_spec, overwrite=True
        ).partition_rows
        == 1
    )


def test_recreated_table_can_be_reloaded(spark, workspace, tmp_path):
    file = write_lines(tmp_path / "notes.csv", "1,x")
    partition_spec = {"shop": "Quay 7/8"}
    for storage_format in ("parquet", "orc"):
        table = PartitionedTable(
            spark, create_target_table(spark, workspace, storage_format)
        )
        assert (table.partitions(), read_data_files(table.folder())) == ([], {})
        load_partition(spark, table.name, file, partition_spec, ticket="same")
        assert_rows(table.read(), [(1, "x", "Quay 7/8")])


@pytest.mark.parametrize(
    "stranger", ["notes.txt", "_private/notes.txt", "shop=other/part"]
)
def test_table_creation_rejects_location_with_unrelated_files(
    spark, workspace, tmp_path, stranger
):
    table = PartitionedTable(spark, create_target_table(spark, workspace))
    load_partition(
        spark, table.name, write_lines(tmp_path / "notes.csv", "1,x"), {"shop": "a"}
    )
    write_lines(local_path(table.folder()) / stranger, "keep me")
    with pytest.raises(FileExistsError):
        create_target_table(spark, workspace)
    assert table.read().count() == 1 and (table.folder() / stranger).exists()


@pytest.mark.parametrize(
    "name", ["jan[1].csv", "jan{1}.csv", "jan*.csv", "jan?.csv", "jan\\1.csv"]
)
def test_file_name_is_not_treated_as_glob_pattern(spark, tmp_path, name):
    table = create_monthly_table(spark, [])
    write_lines(tmp_path / "jan1.csv", "7,Other")
    load_partition(spark, table.name, write_lines(tmp_path / name, "8,Named"), JANUARY)
    assert_rows(table.read().select("id"), [(8,)])


@pytest.mark.parametrize("name", ["_january.csv", ".january.csv"])
def test_rejects_hidden_file_without_truncating_partition(spark, tmp_path, name):
    table = create_monthly_table(spark, EXISTING_ROWS)
    file = write_lines(tmp_path / name, "8,Named")
    with pytest.raises(ValueError, match="hides names"):
        load_partition(spark, table.name, file, JANUARY, overwrite=True)
    assert_rows(table.read(), EXISTING_ROWS)


def test_invalid_requests_are_logged_and_skipped(spark, caplog):
    requests_df = create_literal_df(
        spark,
        [(3, 7, None, "ok", 2024, 1), (2, 7, True, "bad_spec", None, None)],
        "load_id long, file_id long, is_overwrite boolean, status string, year int, month int",
    )
    with caplog.at_level(logging.WARNING, "tillhouse"):
        assert list(iter_valid_loads(requests_df, "inbox")) == [
            Load(3, "inbox/file_id=7", JANUARY)
        ]
    assert "request 2: bad_spec" in caplog.text
