"""Tests for scratch storage in the cluster's shared checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from shelfmill.operators.components import connected_components
from shelfmill.sources.scratch import (
    CHECKPOINT_SETTING,
    clear_scratch,
    materialised,
    materialise_and_clean_up,
    get_scratch_root,
    temporary_folder,
)


def test_intermediate_tables_are_written_to_checkpoint_directory(spark):
    files = materialised(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)


def test_clear_scratch_removes_only_files_from_current_process(spark):
    scratch_root = Path(get_scratch_root(spark).removeprefix("file:"))
    (scratch_root / "of-another-job").touch()
    connected_components(spark.range(3).selectExpr("id AS node", "id + 1 AS other"))
    clear_scratch(spark)
    assert [path.name for path in scratch_root.rglob("*") if path.is_file()] == [
        "of-another-job"
    ]


def test_temporary_folder_is_removed_on_failure(spark):
    with pytest.raises(KeyError), temporary_folder(spark, "sample") as temp_dir:
        path = Path(temp_dir.removeprefix("file:"))
        assert path.is_dir()
        raise KeyError
    assert not path.exists()


def test_cluster_never_falls_back_to_local_directory():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_root(mock_spark)


def test_cleanup_removes_intermediate_files_and_keeps_final_result(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(materialised(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    result_df = materialise_and_clean_up(spark, compute)
    assert not any(
        Path(file.removeprefix("file:")).exists()
        for file in intermediate_dfs[0].inputFiles()
    )
    assert result_df.count() == 2
