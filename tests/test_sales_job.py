"""Test the sales job, including restarts, published tables and releases."""

import gzip
import json
import logging
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.builders import (
    Sale,
    InjectedFailure,
    read_data_files,
    local_path,
    create_sales_df,
    inject_failure,
    write_lines,
)
from tests.comparison import assert_rows
from tillhouse.catalog.inspection import list_tables, get_table_info
from tillhouse.catalog.tables import drop_table, save_table
from tillhouse.plans import late_sales
from tillhouse.plans.late_sales import write_partition_files, load_late_files
from tillhouse.plans.publishing import open_tables, publish
from tillhouse.plans.releases import (
    get_current_release,
    publish_release,
    switch_release,
)
from tillhouse.plans.sales_job import (
    CATEGORY_STATS,
    DETAIL,
    OUTPUTS,
    PAIR_STATS,
    REGION_STATS,
    read_output,
    run_sales_job,
)
from tillhouse.plans.verification import count_sales_per_output, verify_tables

SALES = [
    Sale(1, "Radio", "Electronics", 500.0, 2, "2024-01-15", "North"),
    Sale(2, "Cable", "Electronics", 2.5, None, "2024-02-30", "South"),
    Sale(3, "Spade", "Garden/Outdoor", 100.0, -1, "2024-02-29", "North"),
]
OLD_SALES = [Sale(9, category="Discontinued")]


def sales_per_output(outputs):
    return [row.sale_count for row in count_sales_per_output(outputs).collect()]


def assert_expected_sales_stats(spark, root):
    outputs = {name: read_output(spark, root, name) for name in OUTPUTS}
    assert_rows(outputs[DETAIL].select("id"), [(1,), (2,), (3,)])
    assert_rows(
        outputs[CATEGORY_STATS],
        [
            ("Electronics", 2, 2, 251.25, 1000.0),
            ("Garden/Outdoor", 1, -1, 100.0, -100.0),
        ],
    )
    assert_rows(
        outputs[REGION_STATS], [("North", 2, 900.0, 450.0), ("South", 1, None, None)]
    )
    assert_rows(
        outputs[PAIR_STATS],
        [
            ("Electronics", "North", 1, 1000.0),
            ("Electronics", "South", 1, None),
            ("Garden/Outdoor", "North", 1, -100.0),
        ],
    )


def fail_after_output(last_output):
    def on_written(output):
        if output == last_output:
            raise InjectedFailure

    return on_written


def test_job_overwrites_all_outputs_as_json_lines(spark, tmp_path):
    run_sales_job(create_sales_df(spark, OLD_SALES), str(tmp_path))
    assert run_sales_job(create_sales_df(spark, SALES), str(tmp_path)) == 3
    assert_expected_sales_stats(spark, str(tmp_path))

    assert not any("Discontinued" in path for path in read_data_files(tmp_path))
    assert read_data_files(tmp_path / PAIR_STATS / "category=Electronics")
    [line] = read_data_files(
        tmp_path / DETAIL / "category=Garden%2FOutdoor" / "region=North"
    ).values()
    assert json.loads(line) == {
        "id": 3,
        "product_name": "Spade",
        "price": 100.0,
        "quantity": -1,
        "sale_date": "2024-02-29",
        "total_sale_amount": -100.0,
        "price_category": "Medium",
    }


@pytest.mark.parametrize("last_output", [DETAIL, REGION_STATS])
def test_restart_reuses_completed_detail_output(spark, tmp_path, last_output):
    root = str(tmp_path)
    sales_df = create_sales_df(spark, SALES)
    run_sales_job(create_sales_df(spark, OLD_SALES), root, run_id="monday")
    with pytest.raises(InjectedFailure):
        run_sales_job(
            sales_df, root, run_id="tuesday", on_written=fail_after_output(last_output)
        )
    detail_files = read_data_files(tmp_path / DETAIL)
    assert run_sales_job(sales_df, root, run_id="tuesday") == 3
    assert read_data_files(tmp_path / DETAIL) == detail_files
    assert_expected_sales_stats(spark, root)


def test_reused_run_id_does_not_skip_changed_input(spark, tmp_path):
    for sales in ([sale._replace(id=9) for sale in SALES], SALES):
        run_sales_job(create_sales_df(spark, sales), str(tmp_path), run_id="monday")
    assert_expected_sales_stats(spark, str(tmp_path))


def test_overlong_partition_value_is_rejected_before_overwrite(
    spark, workspace, tmp_path
):
    run_sales_job(create_sales_df(spark, [Sale(category="c" * 246)]), str(tmp_path))
    files_before = read_data_files(tmp_path)
    sales_df = create_sales_df(spark, [Sale(category="c" * 244 + "/")])
    with pytest.raises(ValueError, match="Too long"):
        run_sales_job(sales_df, str(tmp_path))
    with pytest.raises(ValueError, match="Too long"):
        save_table(sales_df, workspace.table("saved"), ["category"])
    assert read_data_files(tmp_path) == files_before


def test_job_logs_input_sample_and_statistics(spark, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "tillhouse"):
        run_sales_job(create_sales_df(spark, SALES), str(tmp_path))
    for line in (
        "2 | Cable |",
        "Electronics | 2 | 2 | 251.25",
        "North | 2 | 900.0",
        "| South | 1",
    ):
        assert line in caplog.text


def test_verification_fails_on_missing_corrupt_or_inconsistent_tables(spark, workspace):
    root = local_path(workspace.path("output"))
    publish(create_sales_df(spark, SALES), str(root), workspace.database)
    # Inject synthetic bad records.
    for output, line, expected_error in (
        (f"{DETAIL}/category=Electronics/region=North", "garbage", "MALFORMED_RECORD"),
        (REGION_STATS, '{"total_revenue":"much"}', "MALFORMED_RECORD"),
        (CATEGORY_STATS, '{"category":"Extra","product_count":1}', "disagree"),
    ):
        write_lines(root / output / "extra.json", line)
        with pytest.raises(Exception, match=expected_error):
            verify_tables(spark, workspace.database)
        write_lines(root / output / "extra.json")
    (root / REGION_STATS).rename(root / "elsewhere")
    with pytest.raises(FileNotFoundError):
        verify_tables(spark, workspace.database)


def test_late_file_load_is_idempotent_and_updates_statistics(spark, workspace):
    root = workspace.path("output")
    database = workspace.database
    publish(create_sales_df(spark, SALES[:1]), root, database)
    files_before = read_data_files(f"{root}/{DETAIL}")
    late_files = list(
        write_partition_files(
            create_sales_df(spark, SALES[1:]), workspace.path("inbox")
        )
    )
    with pytest.raises(InjectedFailure), inject_failure(
        late_sales, "replace_registered_folder", call=2
    ):
        load_late_files(spark, database, late_files, "late")
    load_results = load_late_files(spark, database, late_files, "late")
    assert [result.partition_rows for result in load_results] == [1, 1]
    assert_expected_sales_stats(spark, root)
    assert files_before.items() < read_data_files(f"{root}/{DETAIL}").items()


def test_unreadable_input_preserves_outputs_and_registers_no_tables(spark, workspace):
    run_sales_job(create_sales_df(spark, OLD_SALES), workspace.path("output"))
    files_before = read_data_files(workspace.path("output"))
    unreadable_df = (
        create_sales_df(spark, SALES)
        .repartition(2)
        .filter(F.raise_error("lost").isNull())
    )
    with pytest.raises(Exception, match="lost"):
        publish(unreadable_df, workspace.path("output"), workspace.database)
    assert list_tables(spark, workspace.database) == []
    assert read_data_files(workspace.path("output")) == files_before


def test_published_tables_are_external_and_pass_verification(spark, workspace, caplog):
    database = workspace.database
    for sales in (OLD_SALES, SALES):
        publish(create_sales_df(spark, sales), workspace.path("output"), database)
    assert list_tables(spark, database) == sorted(OUTPUTS)
    assert all(
        get_table_info(spark, f"{database}.{name}").is_external for name in OUTPUTS
    )
    detail_df = open_tables(spark, database)[DETAIL]
    assert detail_df.columns[-2:] == ["category", "region"]
    assert ("sale_date", "string") in detail_df.dtypes

    with caplog.at_level(logging.INFO, "tillhouse"):
        metrics_df = verify_tables(spark, database)
    assert "category=Garden%2FOutdoor/region=North" in caplog.text
    assert_rows(
        metrics_df.filter("place = 1"),
        [
            ("rows", 1, PAIR_STATS, 3.0),
            ("partitions", 1, DETAIL, 3.0),
            ("top_sales", 1, "Radio", 1000.0),
            ("top_products", 1, "Radio", 1000.0),
        ],
    )

    drop_table(spark, f"{database}.{REGION_STATS}")
    with pytest.raises(AnalysisException):
        verify_tables(spark, database)


def test_release_is_atomic_for_concurrent_reader(spark, workspace):
    root = workspace.path("releases")
    database = workspace.database
    publish_release(create_sales_df(spark, OLD_SALES), root, database)
    counts_sql = f"""
        SELECT count(*) FROM {database}.{DETAIL}
        UNION ALL SELECT sum(product_count) FROM {database}.{CATEGORY_STATS}
        UNION ALL SELECT sum(sale_count) FROM {database}.{REGION_STATS}
        UNION ALL SELECT sum(sale_count) FROM {database}.{PAIR_STATS}
    """
    reader_session = spark.newSession()
    release_done = threading.Event()

    def read_counts():
        return tuple(row[0] for row in reader_session.sql(counts_sql).collect())

    def poll_counts():
        while not release_done.is_set():
            yield read_counts()
        yield read_counts()

    with ThreadPoolExecutor() as pool:
        reader_future = pool.submit(list, poll_counts())
        try:
            publish_release(create_sales_df(spark, SALES), root, database)
        finally:
            release_done.set()
    observed = reader_future.result()
    assert set(observed) == {(1, 1, 1, 1), (3, 3, 3, 3)} and observed == sorted(
        observed
    )


def test_release_compresses_json_lines_losslessly(spark, workspace):
    sales_df = create_sales_df(spark, [*SALES, *map(Sale, range(10, 2000))])
    run_sales_job(sales_df, workspace.path("plain"))
    release = publish_release(sales_df, workspace.path("releases"), workspace.database)
    uncompressed, compressed = (
        b"".join(read_data_files(workspace.path(f"{folder}/{DETAIL}")).values())
        for folder in ("plain", f"releases/{release}")
    )
    assert len(compressed) < len(uncompressed) / 5
    assert sorted(gzip.decompress(compressed).splitlines()) == sorted(
        uncompressed.splitlines()
    )
    assert sales_per_output(open_tables(spark, workspace.database)) == [1993] * 4


def test_failed_release_is_not_published_and_successful_release_can_be_rolled_back(
    spark, workspace
):
    root = workspace.path("releases")
    database = workspace.database
    first_release = publish_release(create_sales_df(spark, OLD_SALES), root, database)
    with pytest.raises(InjectedFailure):
        publish_release(
            create_sales_df(spark, SALES),
            root,
            database,
            fail_after_output(CATEGORY_STATS),
        )
    with pytest.raises(AnalysisException):
        switch_release(spark, database, "unknown")
    assert get_current_release(spark, database) == first_release

    publish_release(create_sales_df(spark, SALES), root, database)
    assert sales_per_output(open_tables(spark, database)) == [3] * 4
    switch_release(spark, database, first_release)
    assert sales_per_output(open_tables(spark, database)) == [1] * 4
