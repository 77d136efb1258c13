"""Intermediate data is written to shared storage and broadcast only when known to be small."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from isotach import workspace


def test_materialize_writes_to_checkpoint_folder(spark):
    materialized = workspace.materialize(spark.range(5), "numbers")
    checkpoint_folder = workspace.get_checkpoint_folder(spark).removeprefix("file:")
    assert materialized.count == materialized.rows.count() == 5
    assert all(checkpoint_folder in file for file in materialized.rows.inputFiles())


def test_cluster_requires_configured_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(ValueError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_checkpoint_folder(cluster_session)
    cluster_session.conf[workspace.CHECKPOINT_DIR_KEY] = "hdfs:///shared"
    assert workspace.get_checkpoint_folder(cluster_session) == "hdfs:///shared"


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(5, True), (4, False)])
def test_materialized_table_is_broadcast_only_within_row_limit(
    spark, capsys, max_rows, is_broadcast
):
    materialized = workspace.materialize(spark.range(5), "numbers")
    spark.range(100).join(materialized.for_lookup(max_rows), "id").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_session_settings_are_restored_after_a_failure(spark):
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    with pytest.raises(KeyError), workspace.session_settings(spark, {config_key: "3"}):
        raise KeyError(spark.conf.get(config_key))
    assert spark.conf.get(config_key) == original_value


def test_free_deletes_materialized_table(spark):
    materialized = workspace.materialize(spark.range(3), "numbers")
    folder = workspace.Folder(
        spark, materialized.rows.inputFiles()[0].rpartition("/")[0]
    )
    materialized.free()
    assert not folder.holds("")
