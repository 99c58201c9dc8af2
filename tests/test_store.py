"""Tests for the store's read and write guarantees."""

from dataclasses import replace
from types import SimpleNamespace

import pytest

from tests.build import bars, make_df
from tickloom.jobs.maintenance import find_unreferenced_folders
from tickloom.jobs.setup import initialize_store
from tickloom.session import get_shared_root


def make_numbers_df(*values):
    return make_df("number bigint", [(value,) for value in values])


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)
