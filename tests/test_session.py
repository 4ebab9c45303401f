"""Test session configuration overrides based on data size."""

from tillhouse import session
from tillhouse.workspace import materialize


def test_large_join_is_partitioned_by_row_count_and_conf_is_restored(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "_TASK_ROWS", 100)
    monkeypatch.setattr(session, "_MAX_BROADCAST_ROWS", 100)
    df = materialize(spark.range(2000))
    lookup_df = materialize(spark.range(1000))
    original_conf = spark.conf.getAll
    with session.override_join_conf(df, lookup_df):
        partition_sizes = (
            df.join(lookup_df, "id", "left_anti").rdd.glom().map(len).collect()
        )
    assert (len(partition_sizes), sum(partition_sizes)) == (30, 1000)
    assert spark.conf.getAll == original_conf


def test_small_join_leaves_conf_unchanged(spark):
    original_conf = spark.conf.getAll
    with session.override_join_conf(spark.range(2000), spark.range(1000)):
        assert spark.conf.getAll == original_conf
