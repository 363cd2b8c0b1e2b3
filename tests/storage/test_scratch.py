"""Tests that intermediate results use the shared folder and cleanup removes only what a scope created."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from marketgraph.storage.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)


def test_materialize_writes_under_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_removes_only_its_own_folders(spark):
    preexisting = create_scratch_folder(spark, "before")
    with scratch_scope():
        outer = create_scratch_folder(spark, "outer")
        with scratch_scope():
            inner = create_scratch_folder(spark, "inner")
        assert outer.exists() and not inner.exists()
    assert preexisting.exists() and not outer.exists()


def test_claim_raises_if_folder_exists(folder):
    (Path(folder.path) / "odd, name").mkdir()
    assert folder.names() == ["odd, name"]
    with pytest.raises(FileExistsError):
        folder.claim("odd, name")
