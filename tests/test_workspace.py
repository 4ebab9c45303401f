"""Test storage of intermediate results and restoration of the caller's session state."""

import logging
from unittest import mock

import pytest

from tests.builders import InjectedFailure, write_lines
from tillhouse.session import override_session_conf, log_dataframe
from tillhouse.workspace import (
    SHARED_FOLDER_CONF_KEY,
    materialize,
    shared_folder,
    materialization_scope,
)


def mock_cluster_session(conf):
    session = mock.Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_shared_folder():
    session = mock_cluster_session({SHARED_FOLDER_CONF_KEY: "hdfs:///shared/"})
    assert shared_folder(session) == "hdfs:///shared"


def test_cluster_does_not_fall_back_to_local_folder():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONF_KEY):
        shared_folder(mock_cluster_session({}))


def test_materialization_scope_cleans_up_only_its_own_results(spark, tmp_path):
    write_lines(tmp_path / "step-of-another-job" / "rows", "x")
    with mock.patch("tillhouse.workspace.shared_folder", return_value=str(tmp_path)):
        unscoped_df = materialize(spark.range(2))
        original_paths = set(tmp_path.iterdir())
        with pytest.raises(InjectedFailure), materialization_scope():
            assert materialize(spark.range(3)).count() == 3
            assert len(set(tmp_path.iterdir()) - original_paths) == 1
            raise InjectedFailure
    assert set(tmp_path.iterdir()) == original_paths
    assert unscoped_df.count() == 2


def test_session_conf_is_restored_after_failure(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "9",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    with pytest.raises(InjectedFailure), override_session_conf(spark, overrides):
        assert {key: spark.conf.get(key) for key in overrides} == overrides
        raise InjectedFailure
    assert {key: spark.conf.get(key) for key in overrides} == original_conf


def test_log_dataframe_logs_all_rows_or_skips_evaluation(spark, caplog):
    with caplog.at_level(logging.INFO, "tillhouse"):
        log_dataframe("Numbers", spark.range(2500))
    assert "\n".join(caplog.messages).split() == [
        "Numbers",
        "id",
        *map(str, range(2500)),
    ]
    with caplog.at_level(logging.WARNING, "tillhouse"):
        log_dataframe("Unwanted", spark.range(1).selectExpr("raise_error('computed')"))
