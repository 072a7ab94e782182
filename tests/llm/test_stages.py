import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from forecourt.llm.stages import resume_stages
from tests.llm.corpus import (
    sorted_rows,
    benchmark_frame,
    write_corpus_folder,
    corpus_frame,
)


def test_completed_stages_are_skipped_until_an_input_changes(spark, tmp_path):
    corpus_dir = write_corpus_folder(
        spark, tmp_path, [(n, "text") for n in range(6)], [], [(1, "item")]
    )
    calls = []

    def make_filter_stage(name, condition):
        def apply(spark, docs_df, data_dir):
            calls.append(name)
            return docs_df.filter(condition)

        return name, apply

    def run(*stages):
        calls.clear()
        return sorted_rows(
            resume_stages(spark, corpus_dir, stages, f"{tmp_path}/stages").select(
                "doc_id"
            )
        )

    even_stage = make_filter_stage("even", "doc_id % 2 = 0")
    late_stage = make_filter_stage("late", "doc_id > 1")
    with pytest.raises(SparkRuntimeException, match="stopped"):
        run(
            even_stage,
            make_filter_stage(
                "late", F.isnull(F.assert_true(F.col("doc_id") < 4, "stopped"))
            ),
        )
    assert (run(even_stage, late_stage), calls) == ([(2,), (4,)], ["late"])
    assert (run(even_stage, late_stage), calls) == ([(2,), (4,)], [])

    corpus_frame(spark, [(8, "new")]).write.parquet(
        f"{corpus_dir}/documents.parquet", mode="append"
    )
    assert (run(even_stage, late_stage), calls) == (
        [(2,), (4,), (8,)],
        ["even", "late"],
    )
    benchmark_frame(spark, [(2, "new")]).write.parquet(
        f"{corpus_dir}/benchmark.parquet", mode="append"
    )
    assert (run(even_stage, late_stage), calls) == (
        [(2,), (4,), (8,)],
        ["even", "late"],
    )
