"""Test partition recovery and compaction of a JSON archive. The malformed lines are synthetic."""

from collections import Counter

import pytest

from tests.builders import read_data_files, write_lines
from tests.comparison import assert_rows
from tests.odd_data import build_line_rows
from tillhouse import schemas
from tillhouse.catalog.inspection import list_databases
from tillhouse.operators.joins import join_lookup
from tillhouse.plans import json_archive
from tillhouse.plans.json_archive import (
    compact_archive,
    recover_partitions,
    register_archive,
)
from tillhouse.quality.json_fields import profile_json_fields
from tillhouse.session import create_literal_df

NORTH = "category=50% Off/region=North"
SOUTH = "category=07/region=__HIVE_DEFAULT_PARTITION__"


def lines_by_partition(directory):
    return Counter(
        (path.rpartition("/")[0].replace("%25", "%"), line)
        for path, content in read_data_files(directory).items()
        for line in content.decode().split("\n")
        if line.strip(" ")
    )


def test_recovery_discovers_new_partitions_without_modifying_files(
    spark, workspace, tmp_path
):
    write_lines(tmp_path / NORTH / "a.json", '{"id":1}')
    table = workspace.table("archive")
    register_archive(spark, table, str(tmp_path))
    write_lines(tmp_path / SOUTH / "a.json", '{"id":2}', '{"id":')
    files_before = read_data_files(tmp_path)

    for rows_before in (0, 2):
        expected = [("50% Off", "North", 1, 1), ("07", None, rows_before, 2)]
        assert_rows(recover_partitions(spark, table), expected)
    assert read_data_files(tmp_path) == files_before


def test_reads_one_row_per_non_blank_line_with_nulls_if_malformed(
    spark, workspace, tmp_path
):
    malformed = [
        '[{"id":1},{"id":2}]',
        "[]",
        "\t",
        '{"id":3} junk',
        '{"id":4}]',
        "{'id':5}",
        "null",
    ]
    write_lines(
        tmp_path / NORTH / "a.json", *malformed, "  ", '\t{"id":6,"price":"n/a"} '
    )
    archive_df = register_archive(spark, workspace.table("archive"), str(tmp_path))
    assert_rows(
        archive_df.select("id", "price"), [(None, None)] * len(malformed) + [(6, None)]
    )


def test_equivalent_path_encodings_map_to_same_partition(spark, workspace, tmp_path):
    source = tmp_path / "source"
    table = workspace.table("archive")
    write_lines(source / "category=Toys, Games/region=Jüngst/a.json", '{"id":1}')
    register_archive(spark, table, str(source))
    write_lines(source / "category=Toys%2C Games/region=J%C3%BCngst/a.json", '{"id":2}')
    assert_rows(recover_partitions(spark, table), [("Toys, Games", "Jüngst", 1, 2)])
    report = compact_archive(spark, str(source), str(tmp_path / "target"))
    assert_rows(report, [("Toys, Games", "Jüngst", 2, 1, 2, 16)])


def test_filter_on_decoded_values_prunes_partitions(spark, workspace, tmp_path):
    write_lines(tmp_path / NORTH / "a.json", '{"id":1}')
    write_lines(
        tmp_path / SOUTH / "a.json.gz", "Not compressed, so that opening it fails."
    )
    archive_df = register_archive(spark, workspace.table("archive"), str(tmp_path))
    assert_rows(archive_df.filter("category = '50% Off'").select("id"), [(1,)])


def test_compaction_raises_on_data_loss(spark, tmp_path, monkeypatch):
    write_lines(tmp_path / "source" / NORTH / "a.json", '{"id":1}', '{"id":2}')
    monkeypatch.setattr(
        json_archive, "join_lookup", lambda *args: join_lookup(*args).limit(1)
    )
    with pytest.raises(RuntimeError, match="does not hold the lines"):
        compact_archive(spark, str(tmp_path / "source"), str(tmp_path / "target"))


def test_compaction_preserves_lines_and_splits_only_large_partitions(spark, tmp_path):
    source = tmp_path / "source"
    target = tmp_path / "target"
    for index in range(12):
        write_lines(
            source / NORTH / f"{index}.json", *['{"id":1,"note":"same"}'] * 100, ""
        )
        write_lines(source / SOUTH / f"{index}.json", ' {"id":2,"cut', "\t", "  ")
    write_lines(source / SOUTH / ".0.json.tmp", '{"id":90}')
    write_lines(source / "_temporary" / SOUTH / "0.json", '{"id":91}')
    write_lines(target / SOUTH / "left-by-a-stopped-run", '{"id":92}')
    source_files = read_data_files(source)
    databases = list_databases(spark)

    report = compact_archive(spark, str(source), str(target), file_bytes=8000).collect()
    assert lines_by_partition(target) == lines_by_partition(source)
    assert not list(target.rglob("*.tmp")) and not (target / "_temporary").exists()
    file_counts = {row.category: (row.files_before, row.files_after) for row in report}
    assert file_counts["07"] == (12, 1) and file_counts["50% Off"] in {
        (12, 2),
        (12, 3),
        (12, 4),
    }
    assert (read_data_files(source), list_databases(spark)) == (source_files, databases)


@pytest.mark.parametrize("target", ["archive", "archive/inside", ""])
def test_compaction_rejects_overlapping_source_and_target(spark, tmp_path, target):
    with pytest.raises(ValueError, match="apart"):
        compact_archive(spark, str(tmp_path / "archive"), str(tmp_path / target))


def test_field_profile_counts_only_valid_objects_once_per_field(spark):
    lines = [
        '{"id":1,"id":"x"}',
        '{"id":2.5,"Id":null}',
        '{"id":3} x',
        '{"id":4},{"id":5}',
        "[6]",
    ]
    lines_df = create_literal_df(
        spark, build_line_rows({f"{NORTH}/a": lines}), schemas.NAMED_FILE_LINES
    )
    assert_rows(
        profile_json_fields(lines_df),
        [("id", "number", 2, 1, True), ("Id", "null", 1, 1, False)],
    )


def test_field_profile_accepts_duplicate_nested_keys_but_not_trailing_bracket(spark):
    lines = ['{"id":8}]', '{"id":"9","delivery":{"a":1,"a":2},"\\"":[]}']
    lines_df = create_literal_df(
        spark, build_line_rows({f"{NORTH}/a": lines}), schemas.NAMED_FILE_LINES
    )
    profile_df = profile_json_fields(lines_df).select(
        "field_name", "json_type", "line_count"
    )
    assert_rows(
        profile_df, [("id", "string", 1), ("delivery", "object", 1), ('"', "array", 1)]
    )
