"""Tests for catalog tables, partitions and table creation requests."""

import dataclasses
import math
import random
from datetime import date
from decimal import Decimal

import pytest

from tests.builders import (
    Sale,
    read_data_files,
    local_path,
    create_monthly_table,
    create_sales_df,
    create_sales_table,
)
from tests.comparison import assert_rows
from tests.odd_data import HEADER, build_line_rows, write_datasets
from tillhouse import schemas
from tillhouse.catalog.definitions import TableDefinitionStore
from tillhouse.catalog.inspection import list_tables, get_table_info
from tillhouse.catalog.partitions import PartitionedTable, read_partition
from tillhouse.catalog.quoting import quote_literal, quote_identifier
from tillhouse.catalog.specs import format_spec, parse_spec
from tillhouse.catalog.tables import (
    register_external_table,
    save_table,
    save_partitioned_table,
)
from tillhouse.plans.table_requests import (
    STORAGE_FORMATS,
    apply_table_requests,
    parse_table_request,
    create_defined_table,
)
from tillhouse.queries.sales_job import reopen_sales_warehouse
from tillhouse.session import create_literal_df
from tillhouse.sources.folders import read_folder, overwrite_folder
from tillhouse.sources.layouts import SALES_AS_JSON, SALES_AS_PARQUET, SALES_BY_MONTH

JANUARY = (1, "Kettle", 8.5, "2024-01-03", 2024, 1)
FEBRUARY = (2, "Mug", 3.0, "2024-02-03", 2024, 2)
MARCH = (3, "Pan", 20.0, "2024-03-03", 2024, 3)

REQUEST = {
    "table_name": "takings",
    "column_list": "id int",
    "partition_list": "year int",
}


@pytest.mark.parametrize(
    "name", ["", "1st", "two words", "a`b", "a; --", "a\n", "café", "a..b"]
)
def test_quote_identifier_rejects_unsafe_names(name):
    with pytest.raises(ValueError, match="not a valid name"):
        quote_identifier(name)


def test_quoted_literals_round_trip(spark):
    values = (
        "it's",
        "back\\",
        "\\n",
        "${spark.app.name}",
        "' OR '1'='1",
        "two\nlines",
        "%_",
        None,
    )
    assert (
        spark.sql(f"SELECT {', '.join(map(quote_literal, values))}").first() == values
    )


def test_read_partition_matches_exact_string_values(spark):
    sales = [
        Sale(n, region=region)
        for n, region in enumerate(["07", "7", "a, 'b'", None], 1)
    ]
    table = create_sales_table(spark, sales).name
    for region, expected_ids in {
        "07": [1],
        "a, 'b'": [3],
        None: [4],
        "": [4],
        "absent": [],
    }.items():
        partition_df = read_partition(
            spark, table, {"REGION": region, "category": "Kitchen"}
        )
        assert [row.id for row in partition_df.collect()] == expected_ids


def test_partition_spec_must_match_partition_columns_and_types(spark):
    table = create_monthly_table(spark, [])
    assert table.partition({"Month": "01", "year": 2024}) == (2024, 1)
    for invalid_spec in (
        {"year": 2024},
        {"year": 1, "month": 1, "day": 1},
        {"year": 1, "month": "may"},
    ):
        with pytest.raises(ValueError):
            table.partition(invalid_spec)


def test_overwrite_replaces_only_specified_partitions(spark):
    table = create_monthly_table(spark, [JANUARY, FEBRUARY, MARCH])
    march_files = read_data_files(table.folder((2024, 3)))
    replacement_df = create_literal_df(
        spark, [(9, *JANUARY[1:])], schemas.MONTHLY_SALES
    )

    with pytest.raises(ValueError, match="not named"):
        table.overwrite(replacement_df, [(2024, 2)])
    assert table.read().count() == 3

    assert table.overwrite(replacement_df, [(2024, 1), (2024, 2)]) == {
        (2024, 1): 1,
        (2024, 2): 0,
    }
    assert_rows(table.read(), [(9, *JANUARY[1:]), MARCH])
    assert read_data_files(table.folder((2024, 3))) == march_files


@pytest.mark.parametrize("external", [False, True])
def test_sync_does_not_restore_dropped_partition(spark, external):
    table = create_monthly_table(spark, [JANUARY, FEBRUARY], external)
    table.drop([(2024, 1)])
    assert table.partitions() == [(2024, 2)]
    table.sync_with_folder()
    assert_rows(table.read(), [FEBRUARY])


def test_reregistering_external_table_leaves_files_unchanged(spark, workspace):
    table = workspace.table("sales")
    location = workspace.path("sales")
    overwrite_folder(
        create_sales_df(spark, [Sale(region="07")]), location, SALES_AS_JSON
    )
    original_files = read_data_files(location)
    for comment in ("First", "It's the second"):
        register_external_table(spark, table, location, SALES_AS_JSON, comment=comment)
    info = get_table_info(spark, table)
    assert (info.is_external, info.comment) == (True, "It's the second")
    assert read_data_files(location) == original_files
    assert_rows(spark.table(table).select(schemas.SALES.names), [Sale(region="07")])


def test_registration_preserves_existing_table_if_data_would_be_lost(spark, workspace):
    table = create_sales_table(spark, [Sale()])
    with pytest.raises(FileNotFoundError):
        register_external_table(
            spark, table.name, workspace.path("absent"), SALES_AS_JSON, comment="Test"
        )
    with pytest.raises(ValueError, match="would delete"):
        register_external_table(
            spark, table.name, table.info.location, SALES_AS_PARQUET, comment="Test"
        )
    assert table.read().count() == 1


def test_save_partitioned_table_rejects_non_empty_location(spark):
    existing_table = create_monthly_table(spark, [JANUARY], external=True)
    df = create_literal_df(spark, [JANUARY], schemas.MONTHLY_SALES)
    with pytest.raises(FileExistsError):
        save_partitioned_table(
            df,
            existing_table.name,
            SALES_BY_MONTH,
            comment="New",
            location=existing_table.info.location,
        )
    assert_rows(existing_table.read(), [JANUARY])


@pytest.mark.parametrize("partition_columns", [schemas.CATEGORY_REGION_COLUMNS, ()])
def test_save_table_replaces_table_and_creates_temp_view(
    spark, workspace, partition_columns
):
    table = workspace.table("saved")
    sales = [Sale(n) for n in range(7)]
    save_table(create_sales_df(spark, [Sale(region="Gone")]), table, partition_columns)
    summary = save_table(create_sales_df(spark, sales), table, partition_columns)

    assert (summary.row_count, len(summary.columns), len(summary.sample)) == (7, 7, 5)
    info = get_table_info(spark, table)
    assert (info.storage_format, info.partition_columns) == ("json", partition_columns)
    assert_rows(spark.table(table).select(schemas.SALES.names), sales)
    assert_rows(spark.table("saved_temp_view"), sales)
    assert list_tables(spark, workspace.database) == ["saved"]


@pytest.mark.parametrize("storage_format", STORAGE_FORMATS)
def test_values_round_trip_in_every_storage_format(spark, workspace, storage_format):
    # Build synthetic strings from tokens that commonly break delimited formats.
    rng, tokens = random.Random(5), [
        *'",\\\n\r\t #\0\1\ufeff',
        "N",
        "null",
        "\\N",
        "\U0001f9f8",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(1500)]
    texts += [None, "\\N{null}", "x" * 100_000]
    amounts = [None, math.nan, -math.inf, 0.1 + 0.2, 5e-324, -0.0]
    rows = [
        (n or None, text, rng.choice(amounts), rng.choice(texts), 2024, n % 2)
        for n, text in enumerate(texts)
    ] + [(None, None, None, None, 2024, 5)]
    layout = dataclasses.replace(SALES_BY_MONTH, storage_format=storage_format)
    df = create_literal_df(spark, rows, schemas.MONTHLY_SALES)
    table = save_partitioned_table(df, workspace.table("copy"), layout, comment="Test")
    for result_df in (
        table.read(),
        read_folder(spark, table.info.location, table.info.layout),
    ):
        assert sorted(repr(tuple(row)) for row in result_df.collect()) == sorted(
            map(repr, rows)
        )


@pytest.mark.parametrize(
    "fault",
    [
        {"table_name": ""},
        {"table_name": "a.b"},
        {"database_name": "x; --"},
        {"column_list": None},
        {"column_list": "id"},
        {"column_list": "id int,"},
        {"column_list": "id int) LOCATION '/'"},
        {"column_list": "id decimal(99, 2)"},
        {"partition_list": "ID string"},
        {"storage_format": "json"},
        {"database_name": "Global_Temp"},
        {"column_list": "tags array<string"},
        {"column_list": "tags array<void>"},
        {"column_list": "raw binary", "storage_format": "textfile"},
        {"partition_list": "tags array<string>"},
    ],
    ids=str,
)
def test_rejects_invalid_table_requests(spark, fault):
    with pytest.raises(ValueError):
        parse_table_request(**REQUEST | fault)


@pytest.mark.parametrize(
    ("folder", "expected"),
    [
        (None, "default.db/takings"),
        ("a//b/", "a/b"),
        ("../../etc", "etc"),
        ("/etc", "etc"),
    ],
)
def test_requested_location_cannot_escape_warehouse_directory(spark, folder, expected):
    assert parse_table_request(**REQUEST, folder=folder).folder == expected


def test_rejected_request_is_reported_and_leaves_table_unchanged(
    spark, workspace, tmp_path
):
    database = workspace.database
    requests = [
        (3, database, "takings", "id dubble", "year int", None, None),
        (2, database.upper(), "Takings", "ID bigint", "Day int", "ORC", "cold"),
        (1, database, "takings", "id int", "year int", None, None),
    ]
    requests_df = create_literal_df(spark, requests, schemas.TABLE_REQUESTS)
    result = apply_table_requests(requests_df, str(tmp_path))

    assert result.tables == [f"{database}.takings"]
    assert list(result.rejected) == [3] and "id dubble" in result.rejected[3]
    info = get_table_info(spark, result.tables[0])
    assert (info.schema.names, info.storage_format) == (["id", "day"], "orc")
    assert local_path(info.location) == tmp_path / "cold"
    assert info.comment and info.properties["created_by"]


def test_supports_date_decimal_and_varchar_partition_columns(
    spark, workspace, tmp_path
):
    request = REQUEST | {
        "partition_list": "day date, rate decimal(4, 2), till varchar(5)"
    }
    definition = parse_table_request(**request, database_name=workspace.database)
    create_defined_table(spark, definition, str(tmp_path))
    table = PartitionedTable(spark, definition.table)
    partition = table.partition({"day": "2024-01-05", "rate": "1.5", "till": "07"})
    assert partition == (date(2024, 1, 5), Decimal("1.50"), "07")

    table.overwrite(
        table.assign(create_literal_df(spark, [(1,)], "id int"), partition), [partition]
    )
    assert table.partitions() == [partition]
    assert_rows(table.read([partition]), [(1, *partition)])


def test_commas_in_nested_types_do_not_split_columns(spark):
    columns = "A Map<string, struct<Id: decimal(4, 2), days:array<int>>> , raw binary"
    schema = parse_table_request(**REQUEST | {"column_list": columns}).layout.schema
    assert schema.simpleString() == (
        "struct<a:map<string,struct<id:decimal(4,2),days:array<int>>>,raw:binary,year:int>"
    )


def test_partition_specs_round_trip():
    values = {"a": "Toys, Games", "b": None, "c": "NULL", "d": " it's \\ 07\n", "e": ""}
    assert format_spec(values).startswith("a='Toys, Games',b=NULL,c='NULL'")
    assert parse_spec(format_spec(values)) == values


def test_reopened_warehouse_preserves_columns_partitions_and_rows(spark, tmp_path):
    lines = build_line_rows(
        {1: [HEADER, "1,Mug,07,,2,soon,North", "2,,07,,1,2024-01-03,"]}
    )
    data_dir = write_datasets(tmp_path, {"sales_csv_lines": lines})
    actual = reopen_sales_warehouse(spark, data_dir).collect()
    assert len(actual) == 9 + 5 + 4 + 4 + 6
    assert set(actual) >= {
        ("sales_transformed", "price", "double", False, "json", 2, 0),
        ("sales_transformed", "sale_date", "string", False, "json", 2, 1),
        ("sales_transformed", "region", "string", True, "json", 2, 1),
        ("sales_category_region_stats", "category", "string", True, "json", 2, 2),
        ("sales_category_stats", "total_quantity", "bigint", False, "json", 1, 1),
        ("sales_data_sample", "month", "int", True, "parquet", 0, 0),
    }


def test_reopen_fails_if_table_location_is_missing(spark, tmp_path):
    table = create_monthly_table(spark, [JANUARY])
    definition_store = TableDefinitionStore(spark, str(tmp_path))
    for _ in range(2):
        definition_store.remember(table.info.database)
    assert len(list(tmp_path.rglob("*.json"))) == 1
    spark.sql(f"DROP DATABASE {table.info.database} CASCADE")
    with pytest.raises(FileNotFoundError, match="months"):
        definition_store.reopen(table.info.database)
