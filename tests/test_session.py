from types import SimpleNamespace

import pytest

from hourlake.session import (
    CHECKPOINT_DIR_SETTING,
    SHUFFLE_PARTITIONS_SETTING,
    checkpoint,
    session_settings,
    get_shared_dir,
    get_shuffle_partitions,
)
from hourlake.sources.warehouse import Warehouse


def make_unconfigured_session(master: str) -> SimpleNamespace:
    """Return a stub SparkSession with no explicit configuration."""
    defaults = {SHUFFLE_PARTITIONS_SETTING: "200"}
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        defaultParallelism=6,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    conf = SimpleNamespace(
        get=lambda key, *fallback: fallback[0] if fallback else defaults[key]
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_checkpoints_and_scratch_tables_use_shared_dir(spark):
    shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING)
    assert checkpoint(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    assert shared_dir in Warehouse.scratch(spark, "test").root


def test_cluster_session_requires_configured_shared_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_shared_dir(make_unconfigured_session("yarn"))


def test_local_session_reuses_one_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_unconfigured_session("local[2]")
    assert (
        get_shared_dir(session)
        == get_shared_dir(session)
        == str(next(tmp_path.iterdir()))
    )


def test_shuffle_partitions_are_reduced_only_for_unconfigured_local_session(spark):
    assert get_shuffle_partitions(make_unconfigured_session("local[6]")) == 6
    assert get_shuffle_partitions(make_unconfigured_session("yarn")) == 200
    with session_settings(spark, {SHUFFLE_PARTITIONS_SETTING: "200"}):
        assert get_shuffle_partitions(spark) == 200


def test_session_settings_are_restored_after_exception(spark):
    original_value = spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
    with pytest.raises(InterruptedError), session_settings(
        spark, {SHUFFLE_PARTITIONS_SETTING: "9", "made.up": "1"}
    ):
        raise InterruptedError
    assert (
        spark.conf.get(SHUFFLE_PARTITIONS_SETTING),
        spark.conf.get("made.up", None),
    ) == (original_value, None)
