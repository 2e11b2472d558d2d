"""Tests for scratch directory resolution and cleanup of intermediate results."""

from types import SimpleNamespace

import pytest

from flockmart import scratch
from flockmart.errors import FlockmartError


def make_session_stub(master: str, **conf: str) -> SimpleNamespace:
    """Build a minimal session stub for resolving the scratch directory; masters and paths are fake."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_root_uses_configured_checkpoint_dir():
    session = make_session_stub("yarn", **{"spark.checkpoint.dir": "hdfs:///shared"})
    assert scratch.shared_root(session) == "hdfs:///shared"


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(FlockmartError, match="spark.checkpoint.dir"):
        scratch.shared_root(make_session_stub("yarn"))


def test_shared_root_reuses_temp_dir_in_local_mode():
    session = make_session_stub("local[2]")
    assert scratch.shared_root(session) == scratch.shared_root(session)


def test_scratch_tables_are_cleaned_up_after_failure(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))
    (tmp_path / "not ours").touch()
    with pytest.raises(InterruptedError), scratch.Scratch(spark) as scratch_tables:
        saved_df, row_count = scratch_tables.save_and_count(spark.range(5))
        assert saved_df.count() == row_count == 5
        raise InterruptedError
    assert [path.name for path in tmp_path.iterdir()] == ["not ours"]
