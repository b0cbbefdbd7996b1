"""Test that scratch tables are written to the shared folder and that cleanup deletes nothing else."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from citeweave.jvm import ScratchFolder
from citeweave.runtime import (
    drop_scratch_tables,
    materialize,
    releases_scratch,
    scratch_scope,
    get_shared_folder,
)


def test_scratch_tables_use_checkpoint_dir_and_are_dropped_on_scope_exit(
    spark, tmp_path
):
    spark.range(3).write.parquet(str(tmp_path / "foreign"))
    external_df = spark.read.parquet(str(tmp_path / "foreign"))
    with scratch_scope():
        scratch_df = materialize(external_df)
        assert scratch_df.count() == 3 and all(
            get_shared_folder(spark).split(":")[-1] in path
            for path in scratch_df.inputFiles()
        )
    drop_scratch_tables(external_df)
    assert external_df.count() == 3
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        scratch_df.collect()


def test_query_retains_only_scratch_tables_referenced_by_result(spark):
    scratch_dfs = []

    @releases_scratch
    def run_query():
        scratch_dfs.append(materialize(spark.range(3)))
        return materialize(scratch_dfs[0].filter("id > 0")).groupBy().count()

    assert run_query().collect() == [(2,)]
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        scratch_dfs[0].collect()


def test_scratch_folder_release_rejects_untracked_path(spark, tmp_path):
    with pytest.raises(KeyError):
        ScratchFolder(spark, str(tmp_path)).release(str(tmp_path))
    assert tmp_path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///scratch"
