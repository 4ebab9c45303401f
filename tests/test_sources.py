"""Test file-based sources: CSV parsing, byte-exact line files, journals and keyed tables."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.builders import (
    Sale,
    InjectedFailure,
    read_data_files,
    create_sales_df,
    inject_failure,
    write_lines,
)
from tests.comparison import assert_rows
from tests.odd_data import CSV_FILES, HEADER, build_line_rows
from tillhouse import schemas
from tillhouse.session import create_literal_df, override_session_conf
from tillhouse.sources import segments
from tillhouse.sources.csv_files import read_sales_files
from tillhouse.sources.deliveries import (
    write_part_files,
    write_whole_files,
    parts_folder,
    with_file_id,
)
from tillhouse.sources.filesystem import Journal, Location
from tillhouse.sources.folders import (
    read_folder,
    overwrite_folder,
    overwrite_partitions,
)
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.layouts import SALES_AS_JSON
from tillhouse.sources.line_files import (
    compute_line_file_stats,
    read_line_files,
    write_line_files,
)


def write_landing_files(spark, folder, files):
    lines_df = create_literal_df(
        spark, build_line_rows(files), schemas.NAMED_FILE_LINES
    )
    write_line_files(lines_df, str(folder))


def test_malformed_field_becomes_null_without_affecting_other_fields(spark, tmp_path):
    # The malformed values are synthetic.
    lines = [
        "",
        HEADER,
        '1,"a, \\"b\\"", c ,$3,2.5,soon,North,extra',
        " ",
        "5000000000,short",
    ]
    assert_rows(
        read_sales_files(spark, write_lines(tmp_path / "sales.csv", *lines)),
        [
            (1, 'a, "b"', " c ", None, None, "soon", "North"),
            (5000000000, "short", *[None] * 5),
        ],
    )


def test_parses_only_decimal_numbers_and_keeps_tab_only_rows(spark, tmp_path):
    # The malformed values are synthetic.
    lines = ["\t", "0,,,5d", "1,,,12f", "2,,,0x1p3", "3,,,1e2", "\t"]
    result_df = read_sales_files(spark, write_lines(tmp_path / "sales.csv", *lines))
    expected = [(0, None), (1, None), (2, None), (3, 100.0), (None, None)]
    assert_rows(result_df.select("id", "price"), expected)


def test_only_first_non_blank_line_is_header_across_splits(spark, tmp_path):
    file = write_lines(tmp_path / "sales.csv", *["   "] * 400, *map(str, range(500)))
    with override_session_conf(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert_rows(read_sales_files(spark, file).select("id"), zip(range(1, 500)))


@pytest.mark.parametrize("part_bytes", [500, 1 << 25])
def test_first_line_is_header_regardless_of_content_or_part_size(
    spark, tmp_path, part_bytes
):
    names = ['#"\\', " padded ", "\0", "\ufeff", *["Mug"] * 96]
    data_lines = [f"{n},{name}" for n, name in enumerate(names)] + ["#,x"]
    files = {
        file_id: [header, *data_lines]
        for file_id, header in enumerate(["\t", "\ufeff", HEADER])
    }
    lines_df = create_literal_df(
        spark, build_line_rows(files), schemas.NUMBERED_FILE_LINES
    )
    write_part_files(lines_df, str(tmp_path / "parts"), part_bytes)
    result_df = read_sales_files(spark, str(tmp_path / "parts")).select(
        "id", "product_name"
    )
    assert_rows(result_df, [*enumerate(names), (None, "x")] * 3)


def test_ignores_files_archived_in_subfolder(spark, tmp_path):
    write_lines(tmp_path / "new.csv", HEADER, "1")
    write_lines(tmp_path / "done" / "old.csv", HEADER, "2")
    assert_rows(read_sales_files(spark, str(tmp_path)).select("id"), [(1,)])


def test_swapped_columns_fail_only_when_headers_are_checked(spark, tmp_path):
    header = HEADER.replace("price,quantity", "quantity,price")
    file = write_lines(
        tmp_path / "sales.csv", header, "1,Kettle,Kitchen,2,10,2024-01-15,North"
    )
    assert_rows(read_sales_files(spark, file), [Sale(price=2.0, quantity=10)])
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_sales_files(spark, file, check_headers=True).collect()


@pytest.mark.parametrize(
    ("files", "part_bytes"),
    [(CSV_FILES, 200), ({1: ["", "x", " ", "1,a", "2,b"], 2: [" "]}, 1)],
)
def test_whole_and_part_files_return_same_sales(spark, tmp_path, files, part_bytes):
    lines_df = create_literal_df(
        spark, build_line_rows(files), schemas.NUMBERED_FILE_LINES
    )
    write_whole_files(lines_df, str(tmp_path / "whole"))
    write_part_files(lines_df, str(tmp_path / "parts"), part_bytes)

    def read_sales(folder):
        return with_file_id(
            read_sales_files(spark, str(tmp_path / folder), with_path=True)
        )

    assert len(read_data_files(parts_folder(str(tmp_path / "parts"), 1))) >= 3
    assert_rows(read_sales("parts"), read_sales("whole").collect())


def test_file_written_by_multiple_tasks_preserves_line_order(spark, tmp_path):
    files = {
        "large.csv": [f"line {n} é" for n in range(3000)],
        "sub folder/small": ["", "x"],
    }
    with override_session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_landing_files(spark, tmp_path, files)
    expected = {name: "\n".join([*lines, ""]).encode() for name, lines in files.items()}
    assert read_data_files(tmp_path) == expected
    assert sorted(entry.name for entry in tmp_path.iterdir()) == [
        "large.csv",
        "sub folder",
    ]


def test_write_overwrites_only_files_with_same_name(spark, tmp_path):
    write_landing_files(spark, tmp_path, {"a": ["old", "old"], "b": ["stays"]})
    write_landing_files(spark, tmp_path, {"a": ["new"]})
    assert read_data_files(tmp_path) == {"a": b"new\n", "b": b"stays\n"}


@pytest.mark.parametrize("path", ["../outside", "a/../../outside"])
def test_write_rejects_path_traversal(spark, tmp_path, path):
    with pytest.raises(Exception, match="leaves its folder"):
        write_landing_files(spark, tmp_path / "inbox", {path: ["x"], "fine": ["x"]})
    assert read_data_files(tmp_path) == {}


@pytest.mark.parametrize("tasks", [1, 3])
def test_assemble_files_is_idempotent_on_task_retry(tmp_path, tasks):
    (staging_dir := tmp_path / ".staging").mkdir()
    segment_batches = []
    for task in range(tasks):
        content = f"{task}\n".encode()
        line_batch = pa.record_batch(
            {"file_path": ["a"], "line_no": [task], "content": [content]}
        )
        segment_batches += segments.write_segments(staging_dir.as_uri(), [line_batch])
    for _ in range(2):
        list(segments.assemble_files(tmp_path.as_uri(), segment_batches))
        assert read_data_files(tmp_path) == {"a": b"0\n1\n2\n"[: 2 * tasks]}


def test_lines_are_numbered_per_file_across_blocks(spark, tmp_path):
    files = {"large": [f"line {n}" for n in range(500)], "small": ["", "x"]}
    for name, lines in files.items():
        write_lines(tmp_path / name, *lines)
    with override_session_conf(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        result_df = read_line_files(spark, str(tmp_path))
    assert_rows(
        result_df,
        [
            (f"file:{tmp_path / name}", line_no, line)
            for name, lines in files.items()
            for line_no, line in enumerate(lines, start=1)
        ],
    )


def test_file_stats_include_blank_lines_and_byte_order_mark(spark, tmp_path):
    write_lines(tmp_path / "marked", "\ufeffid", "")
    write_lines(tmp_path / "split", *(f"{n:04}" for n in range(1000)))
    with override_session_conf(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert_rows(
            compute_line_file_stats(spark, str(tmp_path)),
            [("marked", 2, 7, "\ufeffid", ""), ("split", 1000, 5000, "0000", "0999")],
        )


def test_overwrite_partitions_preserves_unaffected_partitions(spark, tmp_path):
    unchanged_sale = Sale(1, region="07")
    new_sale = Sale(3, category="", region="7")
    existing = [unchanged_sale, Sale(2, category=None, region="7")]
    overwrite_folder(create_sales_df(spark, existing), str(tmp_path), SALES_AS_JSON)
    files_before = read_data_files(tmp_path / "category=Kitchen")
    for _ in range(2):
        overwrite_partitions(
            create_sales_df(spark, [new_sale]), str(tmp_path), SALES_AS_JSON
        )
    assert read_data_files(tmp_path / "category=Kitchen") == files_before
    result_df = read_folder(spark, str(tmp_path), SALES_AS_JSON)
    assert_rows(result_df, [unchanged_sale, new_sale._replace(category=None)])


def test_overwrite_folder_ignores_session_partition_overwrite_mode(spark, tmp_path):
    with override_session_conf(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for sale in (Sale(region="North"), Sale(region="South")):
            overwrite_folder(
                create_sales_df(spark, [sale]), str(tmp_path), SALES_AS_JSON
            )
    assert_rows(
        read_folder(spark, str(tmp_path), SALES_AS_JSON), [Sale(region="South")]
    )


def test_journal_put_is_atomic(spark, tmp_path):
    journal = Journal(Location(spark, str(tmp_path)))
    journal.put(1, {"rows": 3})
    with pytest.raises(InjectedFailure), inject_failure(Location, "move_to"):
        journal.put(2, {"rows": 4})
    assert (journal.keys(), journal.get(1), journal.get(2)) == (
        ["1"],
        {"rows": 3},
        None,
    )


def create_counts_table(spark, folder, **options):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    schema = StructType.fromDDL("key long, n long")
    return KeyedTable(spark, str(folder), schema, ["key"], sum_by_key, **options)


def create_unit_counts_df(spark, keys):
    return create_literal_df(spark, [(key, 1) for key in keys], "key long, n long")


def test_batch_upsert_is_idempotent_and_atomic(spark, tmp_path):
    table = create_counts_table(spark, tmp_path)
    reader = create_counts_table(spark, tmp_path)
    assert_rows(reader.read(), [])
    table.upsert(create_unit_counts_df(spark, [1, None]), 0)
    with pytest.raises(InjectedFailure), inject_failure(Journal, "put"):
        table.upsert(create_unit_counts_df(spark, [1, 2]), 1)
    assert_rows(reader.read(), [(1, 1), (None, 1)])
    for _ in range(2):
        create_counts_table(spark, tmp_path).upsert(
            create_unit_counts_df(spark, [1, 2]), 1
        )
    assert_rows(reader.read(), [(1, 2), (2, 1), (None, 1)])


def test_small_batches_do_not_rewrite_a_large_table(spark, tmp_path):
    table = create_counts_table(spark, tmp_path)
    table.upsert(create_unit_counts_df(spark, range(20_000)), 0)
    initial_size = Location(spark, str(tmp_path)).size()
    for batch_id in (1, 2):
        table.upsert(create_unit_counts_df(spark, [7]), batch_id)
    assert Location(spark, str(tmp_path)).size() < 1.2 * initial_size
    assert_rows(table.read().filter("key IN (6, 7)"), [(6, 1), (7, 3)])


def test_read_merges_only_keys_in_uncompacted_batches(spark, tmp_path):
    for batch_id, keys in enumerate([[*range(20_000), None], [7, None]]):
        create_counts_table(spark, tmp_path).upsert(
            create_unit_counts_df(spark, keys), batch_id
        )
    schema = StructType.fromDDL("key long, n long")
    instrumented_table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], lambda df: df.replace(1, 0, "n")
    )
    assert_rows(instrumented_table.read().filter("n = 0"), [(7, 0), (None, 0)] * 2)


def test_storage_stays_bounded_over_twenty_restarts(spark, tmp_path):
    for batch_id in range(20):
        table = create_counts_table(spark, tmp_path, rewrites_kept=2)
        previous_snapshot_df = table.read()
        table.upsert(create_unit_counts_df(spark, [1]), batch_id)
    assert len(list((tmp_path / "data").iterdir())) == 3
    assert len(list(tmp_path.rglob("*.parquet"))) <= 6
    assert_rows(previous_snapshot_df, [(1, 19)])
    assert_rows(table.read(), [(1, 20)])
