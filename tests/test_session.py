"""Shared storage comes from the session's checkpoint folder."""

from ledgerlens.session import RECOMMENDED_CONF, checkpoint_dir, scratch_path


def test_checkpoint_folder_is_the_sessions(spark):
    assert checkpoint_dir(spark) == spark.sparkContext.getCheckpointDir()


def test_scratch_paths_are_fresh_and_under_the_checkpoint_folder(spark):
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(checkpoint_dir(spark).rstrip("/") + "/x-")


def test_recommended_settings_keep_adaptive_execution_on():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"
