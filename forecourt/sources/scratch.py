"""Storage for intermediate results that tolerates executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from forecourt.session import settings_changed
from forecourt.sources.files import Folder

# Shuffle files are not reused after a write, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Folder(spark, checkpoint_dir or Path(tempfile.gettempdir()).as_uri())


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame as Parquet to a new directory and read it back."""
    spark = rows.sparkSession
    with settings_changed(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return _checkpoint_folder(spark).make_temporary(f"forecourt-{uuid4().hex}").path


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch directory and read it back.

    This truncates the lineage, avoids recomputing a reused result, and lets the optimizer choose
    downstream join strategies from its actual size. The files are kept until the application
    exits; use :class:`ScratchSpace` for intermediate data that the caller's result does not read.
    """
    return write_and_read(rows, f"{scratch_folder(rows.sparkSession)}/rows")


class ScratchSpace:
    """Context manager that stores intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = _checkpoint_folder(spark).make_temporary(
            f"forecourt-{uuid4().hex}"
        )
        self._names: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def store(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but the files are deleted when the context exits."""
        name = uuid4().hex
        materialized_df = write_and_read(rows, f"{self._folder.path}/{name}")
        self._names[materialized_df] = name
        return materialized_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete results of :meth:`store` early. They must not be read afterwards."""
        for df in dfs:
            self._folder.remove(self._names.pop(df))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame and unpersist it on exit. This preserves lineage and leaves no files."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
