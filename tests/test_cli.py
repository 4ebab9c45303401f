"""End-to-end CLI tests, from argument parsing to exit codes."""

import logging
import subprocess
import sys
from pathlib import Path

import pytest

import tillhouse
from tests.builders import (
    Sale,
    read_data_files,
    create_feed_df,
    create_sales_table,
    make_feed_row,
    write_lines,
)
from tests.comparison import assert_rows
from tests.odd_data import HEADER
from tillhouse.cli import main, partition_spec
from tillhouse.plans.releases import get_current_release


def run(*arguments):
    return main([str(argument) for argument in arguments])


@pytest.fixture
def sales_file(tmp_path):
    lines = [
        "1,Radio,Electronics,500,2,2024-01-15,North",
        "2,Mug,Kitchen,4,1,2024-02-01,South",
    ]
    return write_lines(tmp_path / "inbox" / "1.csv", HEADER, *lines)


def test_partition_spec_accepts_quoted_and_unquoted_values():
    assert partition_spec("year=2024, month=01") == {"year": "2024", "month": "01"}
    assert partition_spec("a='Toys, Games',b=#=1") == {"a": "Toys, Games", "b": "#=1"}


@pytest.mark.parametrize(
    "spec", ["", "year", "year=1,YEAR=2", "month=10 OR 1=1", "a='open"]
)
def test_malformed_partition_spec_is_usage_error(spec):
    with pytest.raises(SystemExit) as exc_info:
        run("load", "table", "file", spec)
    assert exc_info.value.code == 2


def test_failed_job_exits_with_nonzero_code(tmp_path):
    command = [
        sys.executable,
        "-m",
        "tillhouse",
        "run-job",
        tmp_path / "absent",
        tmp_path / "out",
    ]
    root = Path(tillhouse.__file__).parents[1]
    result = subprocess.run(
        command, cwd=root, capture_output=True, text=True, timeout=120
    )
    assert result.returncode == 1 and "run-job failed" in result.stderr
    assert not (tmp_path / "out").exists()


def test_tables_persist_across_cli_invocations(sales_file, tmp_path):
    command = [
        sys.executable,
        "-m",
        "tillhouse",
        "--conf",
        f"spark.sql.warehouse.dir={tmp_path}/w",
    ]
    for arguments in (["run-job", sales_file, tmp_path / "out"], ["verify"]):
        result = subprocess.run(
            [*command, *arguments, "--database", "sales"],
            cwd=Path(tillhouse.__file__).parents[1],
            capture_output=True,
            text=True,
            timeout=300,
        )
        assert result.returncode == 0, result.stderr
    assert "top_sales | 1 | Radio | 1000.0" in result.stderr


def test_create_table_uses_specified_location(spark, workspace, tmp_path):
    table = workspace.table("tagged")
    schema_args = ["--columns", "tags array<string>", "--partitions", "n int"]
    assert (
        run("create-table", table, *schema_args, "--location", tmp_path / "here") == 0
    )
    assert (
        run("load", table, write_lines(tmp_path / "t.csv", r'"[\"a\",\"b\"]"'), "n=1")
        == 0
    )
    assert_rows(spark.read.parquet(str(tmp_path / "here")), [(["a", "b"], 1)])


def test_check_files_reports_location_of_each_error(
    spark, sales_file, tmp_path, caplog
):
    # Synthetic file with a mismatched header and a malformed price.
    invalid_file = write_lines(
        tmp_path / "inbox" / "2.csv", "id,name", "", "3,Pan,Kitchen,$9,1,,South"
    )
    assert run("check-files", tmp_path / "inbox", tmp_path / "checked") == 0
    assert (
        "2.csv | id,name | mismatch | 1" in caplog.text
        and "Accepted 2 lines" in caplog.text
    )
    checked_df = spark.read.parquet(str(tmp_path / "checked"))
    assert_rows(
        checked_df.select("verdict", "id", "price", "file_id", "line_no", "reason"),
        [
            ("accepted", 1, 500.0, None, None, None),
            ("accepted", 2, 4.0, None, None, None),
            ("quarantined", None, None, f"file:{invalid_file}", 3, "price"),
        ],
    )
    assert run("check-files", tmp_path / "inbox", tmp_path) == 1
    assert len(read_data_files(tmp_path / "inbox")) == 2


def test_rejects_output_path_inside_input_directory(
    spark, sales_file, tmp_path, caplog
):
    assert run("run-job", tmp_path / "inbox", tmp_path / "inbox" / "out") == 1
    assert "outside the input" in caplog.text and list(read_data_files(tmp_path)) == [
        "inbox/1.csv"
    ]


def test_backfill_and_export(spark, workspace, sales_file, tmp_path):
    table = workspace.table("months")
    assert (
        run("backfill", table, sales_file, tmp_path / "months", tmp_path / "undated")
        == 0
    )
    assert run("export", table, tmp_path / "export", "--key", "amount") == 0
    assert_rows(
        spark.read.parquet(str(tmp_path / "export")), spark.table(table).collect()
    )


def test_pipeline_from_csv_files_to_verified_tables(
    spark, workspace, sales_file, tmp_path, caplog
):
    database_args = ["--database", workspace.database]
    assert run("verify", *database_args) == 1
    assert run("run-job", sales_file, tmp_path / "out", "--check-headers") == 0
    assert run("register", tmp_path / "out", *database_args) == 0
    assert run("verify", *database_args) == 0
    assert (
        "Read 2 sales" in caplog.text
        and "top_sales | 1 | Radio | 1000.0" in caplog.text
    )

    detail_table = workspace.table("sales_transformed")
    assert (
        run("compact", tmp_path / "out" / "sales_transformed", tmp_path / "compact")
        == 0
    )
    assert run("mirror", detail_table, f"{detail_table}_orc", "--format", "orc") == 0
    assert (
        len(read_data_files(tmp_path / "compact"))
        == spark.table(f"{detail_table}_orc").count()
        == 2
    )


def test_monthly_table_lifecycle(spark, workspace, sales_file, tmp_path, caplog):
    table = workspace.table("months")
    archive_table = workspace.table("old_months")
    schema_args = [
        "--columns",
        "id bigint, product string, amount double, sale_date string",
    ]
    csv_path = write_lines(tmp_path / "late.csv", "3,Pan,9.5,2024-03-02")
    for command in (
        [
            "create-table",
            table,
            *schema_args,
            "--partitions",
            "year int, month int",
            "--format",
            "ORC",
        ],
        ["seed", table, sales_file, "--month", 2024, 1, "--month", 2024, 2],
        ["load", table, csv_path, "year=2024,month=2", "--overwrite"],
        ["load", table, csv_path, "month=02, YEAR=2024"],
        ["merge-files", table],
        ["drop-copies", table],
        ["refile", table],
        ["expire", table, archive_table, "--before", "year=2024,month=2"],
        ["recover", table],
        ["inventory", table],
    ):
        assert run(*command) == 0
    assert_rows(spark.table(table), [(3, "Pan", 9.5, "2024-03-02", 2024, 3)])
    assert_rows(
        spark.table(archive_table), [(1, "Radio", 1000.0, "2024-01-15", 2024, 1)]
    )
    assert "months | orc | year,month | 6" in caplog.text


def test_release_and_switch_recover_from_catalog_loss(
    spark, workspace, sales_file, tmp_path
):
    database_args = ["--database", workspace.database]
    assert run("release", sales_file, tmp_path / "releases", *database_args) == 0
    assert (
        run("switch", get_current_release(spark, workspace.database), *database_args)
        == 0
    )
    workspace.drop_database()
    assert run("switch", "unknown", *database_args) == 1
    assert spark.table(workspace.table("sales_transformed")).count() == 2


def test_stream_merge_and_follow_feed(spark, sales_file, tmp_path, caplog):
    assert (
        run(
            "stream",
            Path(sales_file).parent,
            tmp_path / "detail",
            tmp_path / "checkpoint",
        )
        == 0
    )
    assert len(read_data_files(tmp_path / "detail")) == 2

    table = create_sales_table(spark, [Sale(1)])
    create_feed_df(spark, [make_feed_row(Sale(1, price=7.0), 1)]).write.parquet(
        str(tmp_path / "feed")
    )
    assert run("merge", table.name, tmp_path / "feed") == 0
    assert_rows(table.read().select("price"), [(7.0,)])

    assert (
        run(
            "follow-feed",
            tmp_path / "feed",
            tmp_path / "kept",
            "--keep",
            "category-stats",
        )
        == 0
    )
    assert "Kitchen | 1 | 1 | 7.0 | 7.0" in caplog.text


def test_query_logs_or_writes_results_without_overwriting(
    spark, odd_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "tillhouse"):
        assert run("query", "preview_sales", odd_dir, "--rows", 2) == 0
    assert "only the first 2 rows" in caplog.text
    write_command = ["query", "preview_sales", odd_dir, "--output", tmp_path / "rows"]
    assert [run(*write_command), run(*write_command)] == [0, 1]
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 10
