"""The shared folder is required wherever executors have disks of their own."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from depotlens.session import checkpoint_dir


def test_a_cluster_without_a_shared_folder_is_an_error():
    context = SimpleNamespace(master="spark://head:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(session)
