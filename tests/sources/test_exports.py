from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from forecourt.schemas import MEASURE_TYPE
from forecourt.sources.exports import (
    export_query,
    export_rows,
    export_table,
    find_unused_exports,
)
from forecourt.sources.files import Folder
from tests.building import fail_on_compute, collect_sorted


@pytest.fixture(autouse=True)
def numbers(spark):
    df = spark.range(6, numPartitions=3).withColumn(
        "half", (F.col("id") / 2).cast(MEASURE_TYPE)
    )
    df.createOrReplaceTempView("numbers")
    return df


def test_export_uses_table_name_and_zstd_compression_and_preserves_types(
    spark, tmp_path, numbers
):
    path = export_table(spark, "numbers", str(tmp_path))
    assert path == str(tmp_path / "numbers.parquet")
    assert spark.read.parquet(path).dtypes == numbers.dtypes
    column_chunks = [
        pq.read_metadata(file).row_group(0).column(0)
        for file in Path(path).glob("part-*")
    ]
    assert [chunk.compression for chunk in column_chunks] == ["ZSTD"] * 3


def test_export_overwrites_previous_export(spark, tmp_path):
    export_table(spark, "numbers", str(tmp_path))
    path = export_table(
        spark, "numbers", str(tmp_path), ["half"], "id > 2", single_file=True
    )
    assert collect_sorted(spark.read.parquet(path)) == [(1.5,), (2.0,), (2.5,)]
    assert len(list(Path(path).glob("part-*"))) == 1
    (replaced_path,) = find_unused_exports(spark, str(tmp_path))
    assert pq.read_table(replaced_path).num_rows == 6


def test_failed_export_raises_and_preserves_previous_export(spark, tmp_path, numbers):
    path = export_rows(numbers, str(tmp_path), "numbers")
    with pytest.raises(SparkRuntimeException, match="made-up fault"):
        export_rows(fail_on_compute(numbers), str(tmp_path), "numbers")
    assert spark.read.parquet(path).count() == 6


@pytest.mark.parametrize("killed", [False, True])
def test_export_recovers_from_interruption_between_renames(
    spark, tmp_path, numbers, monkeypatch, killed
):
    path = export_rows(numbers, str(tmp_path), "numbers")
    original_rename = Folder.rename

    def rename_or_interrupt(folder, name, new_name):
        if "draft" in name or (killed and "replaced" in name):
            raise InterruptedError("made-up stop")
        original_rename(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename", rename_or_interrupt)
        export_rows(numbers.limit(2), str(tmp_path), "numbers")
    assert Path(path).exists() != killed
    with pytest.raises(SparkRuntimeException, match="made-up fault"):
        export_rows(fail_on_compute(numbers), str(tmp_path), "numbers")
    assert spark.read.parquet(path).count() == (2 if killed else 6)


def test_query_export_is_named_after_sql_file(spark, tmp_path):
    sql_file = tmp_path / "total.sql"
    sql_file.write_text("SELECT sum(id) AS total FROM numbers;\n")
    export_query(spark, sql_file, str(tmp_path))
    assert collect_sorted(spark.read.parquet(str(tmp_path / "total.parquet"))) == [
        (15,)
    ]
