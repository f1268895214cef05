"""Shared-folder helpers and recommended settings."""

from __future__ import annotations

from propertylake.session import RECOMMENDED_CONF, run_dir, shared_dir, with_recommended_conf


def test_run_dirs_are_fresh_and_under_the_shared_folder(spark):
    base = shared_dir(spark)
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second and first.startswith(base) and second.startswith(base)


def test_recommended_conf_is_applied_to_a_builder():
    class Recorder:
        def __init__(self):
            self.conf = {}

        def config(self, key, value):
            self.conf[key] = value
            return self

    builder = with_recommended_conf(Recorder(), shuffle_partitions=4000)
    assert builder.conf["spark.sql.shuffle.partitions"] == "4000"
    assert all(builder.conf[k] == v for k, v in RECOMMENDED_CONF.items())
