from pathlib import Path
from types import SimpleNamespace

import pytest

from skytally import workspace


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_raises_when_cluster_has_no_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_root(cluster_session)


def test_scratch_scope_removes_only_dirs_created_in_scope(spark):
    unscoped_dir = Path(workspace.create_scratch_folder(spark, "outside"))
    with workspace.scratch_scope():
        scoped_dir = Path(workspace.create_scratch_folder(spark, "inside"))
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()
