from types import SimpleNamespace

import pytest

from touchline.concurrency import run_concurrently
from touchline.scratch import CHECKPOINT_DIR_KEY, new_scratch_path, get_checkpoint_dir


def make_fake_cluster_session(conf):
    """Return a SparkSession stub with a YARN master that records ``setCheckpointDir`` calls."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
        chosen=checkpoint_dirs,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    assert new_scratch_path(session, "model").startswith("hdfs:///shared/model-")
    assert session.sparkContext.chosen == ["hdfs:///shared/"]


def test_missing_checkpoint_dir_raises_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(make_fake_cluster_session({}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
