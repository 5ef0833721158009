"""Session helpers: the checkpoint folder comes from the session; runs get fresh folders."""

from __future__ import annotations

from posy.session import DEFAULT_CONF, checkpoint_root, ensure_checkpoint_dir, run_folder


def test_checkpoint_root_uses_the_sessions_folder(spark):
    root = checkpoint_root(spark)
    assert root and root == ensure_checkpoint_dir(spark)
    assert checkpoint_root(spark, fallback="/elsewhere") == root


def test_run_folders_are_fresh_and_under_the_root(spark):
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b
    assert a.startswith(checkpoint_root(spark) + "/job/")


def test_defaults_pin_time_zone_and_adaptive_skew_handling():
    assert DEFAULT_CONF["spark.sql.session.timeZone"] == "UTC"
    assert DEFAULT_CONF["spark.sql.adaptive.enabled"] == "true"
    assert DEFAULT_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert DEFAULT_CONF["spark.ui.enabled"] == "false"
