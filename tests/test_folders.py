"""Tests for scratch directory selection, cleanup and overwrite protection."""

from types import SimpleNamespace

import pytest

from formulary.errors import UnrecognizedOutputError, MissingInputError
from formulary.scaling.staging import stage
from formulary.sources.bronze import write_csv
from formulary.sources.folders import glob_paths, scratch_scope, shared_root


def make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    """Build a SparkSession stub, since a second session cannot run alongside the test session."""
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_root_uses_configured_checkpoint_dir():
    assert (
        shared_root(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        shared_root(make_stub_session("yarn", {}))


def test_local_session_reuses_its_shared_root():
    session = make_stub_session("local[2]", {})
    assert shared_root(session) == shared_root(session)


@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_write_csv_does_not_overwrite_non_table_paths(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(UnrecognizedOutputError):
        write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_scratch_scope_deletes_only_files_staged_in_scope(spark):
    unscoped_file = stage(spark.range(1)).inputFiles()[0]
    with scratch_scope():
        scoped_file = stage(spark.range(1)).inputFiles()[0]
        assert glob_paths(spark, scoped_file)
    assert glob_paths(spark, unscoped_file) and not glob_paths(spark, scoped_file)
