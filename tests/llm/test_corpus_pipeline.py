from collections import Counter
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from forecourt.llm.inputs import read_documents, tokenizer_file
from forecourt.llm.queries import OUTPUT_VOCABULARY
from forecourt.llm.token_files import read_token_files
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sorted_rows,
    write_corpus_folder,
    random_text,
    split_on_whitespace,
)


def test_token_files_reflect_every_pipeline_stage(spark, tmp_path):
    rng = Random(1)
    benchmark_text = random_text(rng, 20)
    clean = {n: random_text(rng, 60) for n in range(60)}
    # The toxic word is made up for the test.
    toxic = {
        n: f"{random_text(rng, 60)} grobnik grobnik grobnik" for n in range(100, 130)
    }
    duplicates = {200: clean[0], 201: clean[1] + " more"}
    contaminated = {300: f"{random_text(rng, 50)} {benchmark_text}"}
    texts = clean | toxic | duplicates | contaminated
    rows = [(n, text, "a") for n, text in texts.items()] + EDGE_CASE_ROWS
    labels = [(n, int(n in toxic)) for n in [*clean, *range(100, 120)]]
    data_dir = write_corpus_folder(spark, tmp_path, rows, labels, [(1, benchmark_text)])

    index = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").collect()
    doc_counts = Counter(row.doc_id for row in index)
    # The smaller source has the higher weight, so it is upsampled 2x.
    assert {n: doc_counts[n] for n in texts if doc_counts[n]} == dict.fromkeys(clean, 2)
    assert doc_counts[-9007] == 2 and not doc_counts[9001]
    first_doc = read_token_files(spark, f"{tmp_path}/out").filter("doc_id = 0").first()
    tokenizer = Tokenizer.from_file(tokenizer_file(OUTPUT_VOCABULARY))
    assert np.frombuffer(first_doc.ids, "<u4").tolist() == tokenizer.encode(
        clean[0]
    ).ids + [1]


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus_folder(spark, tmp_path, [], [], [])
    ).isEmpty()


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    labels = [(None, 1), (9001, None), (9004, 0), (9004, 0)]
    items = [(None, None), (1, ""), (2, "another text"), (2, "another text")]
    return write_corpus_folder(
        spark, tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS, labels, items
    )


RETAINED_EDGE_CASE_ROWS = {
    "toxicity": EDGE_CASE_ROWS,
    "near_duplicates": list(dict.fromkeys(EDGE_CASE_ROWS)),
    "decontamination": [
        row for row in EDGE_CASE_ROWS if row != (9006, "another text under that id")
    ],
    "source_mix": [row for row in EDGE_CASE_ROWS if split_on_whitespace(row[1])],
}


@pytest.mark.parametrize("name", RETAINED_EDGE_CASE_ROWS)
def test_stage_preserves_schema_and_expected_edge_case_rows(spark, odd_folder, name):
    docs_df = read_documents(spark, odd_folder)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, odd_folder)
    assert result_df.dtypes == docs_df.dtypes
    actual = Counter(sorted_rows(result_df.select("doc_id", "text")))
    expected = Counter(RETAINED_EDGE_CASE_ROWS[name])
    # The source mix includes every row once, then upsamples by another 50% of the word count.
    assert actual > expected if name == "source_mix" else actual == expected


def test_rerun_reuses_stage_checkpoints(spark, odd_folder, tmp_path):
    def run_pipeline(output):
        return sorted_rows(
            corpus_pipeline.run(
                spark, odd_folder, f"{tmp_path}/{output}", str(stages_dir)
            )
        )

    stages_dir = tmp_path / "stages"
    first_result = run_pipeline("first")
    checkpoint_paths = sorted(stages_dir.rglob("*"))
    assert first_result and run_pipeline("second") == first_result
    assert sorted(stages_dir.rglob("*")) == checkpoint_paths
