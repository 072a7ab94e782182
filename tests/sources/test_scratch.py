from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from forecourt.sources.scratch import ScratchSpace, materialize, scratch_folder
from tests.building import collect_sorted


def test_materialize_writes_to_session_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    assert collect_sorted(df, "id") == [0, 1, 2]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_tables_are_deleted_on_release_or_context_exit(spark):
    def get_input_paths(df):
        return [Path(urlparse(file).path) for file in df.inputFiles()]

    with ScratchSpace(spark) as scratch:
        released_df = scratch.store(spark.range(3))
        retained_df = scratch.store(spark.range(2))
        result_df = materialize(released_df)
        scratch.release(released_df)
        assert not any(file.exists() for file in get_input_paths(released_df))
        assert collect_sorted(retained_df, "id") == [0, 1]
    assert not any(file.exists() for file in get_input_paths(retained_df))
    assert collect_sorted(result_df, "id") == [0, 1, 2]
