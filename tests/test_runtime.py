"""Tests for scratch directories, session settings and failure isolation."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from carefold.runtime.concurrency import SPARK_ERRORS, run_skipping_failures
from carefold.runtime.scratch import get_checkpoint_folder, staged
from carefold.runtime.session import default_settings


def fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_checkpoint_dir():
    assert (
        get_checkpoint_folder(
            fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        ).path
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(fake_cluster_session({}))


def test_staged_cleans_up_only_its_own_files(spark):
    def get_input_paths(df):
        return [Path(file.removeprefix("file:")) for file in df.inputFiles()]

    with staged(spark.range(1)) as outer_df:
        with staged(spark.range(1)) as inner_df:
            assert all(file.exists() for file in get_input_paths(inner_df))
        assert not any(file.exists() for file in get_input_paths(inner_df))
        assert outer_df.count() == 1


def test_default_settings_preserve_user_config_and_revert_on_exit(spark):
    session = spark.newSession()
    session.conf.set("carefold.chosen", "owner's")
    with default_settings(
        session, {"carefold.chosen": "ours", "carefold.open": "ours"}
    ):
        assert [
            session.conf.get(key) for key in ("carefold.chosen", "carefold.open")
        ] == ["owner's", "ours"]
    assert [
        session.conf.get(key, None) for key in ("carefold.chosen", "carefold.open")
    ] == ["owner's", None]


def test_run_skipping_failures_tolerates_only_partial_failures(spark):
    def read(*ids):
        return (
            spark.range(4)
            .filter(f"id IN ({', '.join(map(str, ids))})")
            .selectExpr("assert_true(id < 2)")
        )

    def load(ids):
        return len(read(*ids).collect())

    assert run_skipping_failures(spark, load, read, [0, 1, 2]) == (
        2,
        {2: "USER_RAISED_EXCEPTION"},
    )
    with pytest.raises(SPARK_ERRORS):
        run_skipping_failures(spark, load, read, [2, 3])
    with pytest.raises(SPARK_ERRORS):
        run_skipping_failures(spark, lambda _: load([3]), read, [0, 1])
