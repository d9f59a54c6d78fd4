from types import SimpleNamespace

import pytest

from farelake.sources import files
from farelake.sources.layers import Layer
from farelake.sources.scratch import CHECKPOINT_SETTING, materialize, new_scratch_path


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    assert materialize(session.range(10)).count() == 10
    assert list(tmp_path.glob("*/rdd-*/part-*"))
    assert new_scratch_path(session, "trial").startswith(
        files.qualify_path(spark, str(tmp_path))
    )
    assert len(list(tmp_path.iterdir())) == 1


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(cluster_session, "trial")


def test_concurrent_publish_fails_for_last_writer_to_commit(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    with pytest.raises(FileExistsError), layer.publish(
        {"writer": "slow"}
    ), layer.publish({"writer": "fast"}):
        pass
    assert layer.current().notes == {"writer": "fast"}


def test_fingerprint_detects_edit_with_unchanged_file_size(spark, tmp_path):
    csv_path = tmp_path / "a.csv"
    pattern = f"{tmp_path}/*.csv"
    csv_path.write_text("one")
    original_fingerprint = files.fingerprint(spark, pattern)
    assert files.fingerprint(spark, pattern) == original_fingerprint
    csv_path.write_text("two")
    assert files.fingerprint(spark, pattern) != original_fingerprint
