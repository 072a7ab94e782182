"""Five-stage pipeline that turns raw documents into token files for training.

Each stage takes the session, the previous stage's output and the data directory, from which it may
read labels or a benchmark. All stages except the last preserve the input schema, including extra
columns. Every stage accepts an empty DataFrame.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER [--keep-stages FOLDER]
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm.decontamination import find_matches, remove_contaminated
from forecourt.llm.inputs import (
    read_benchmark,
    read_documents,
    read_labels,
    tokenizer_file,
)
from forecourt.llm.mixing import apply_mix, plan_mix, assign_cyclic_weights
from forecourt.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from forecourt.llm.queries import (
    END_ID,
    OUTPUT_VOCABULARY,
    SOURCE_WEIGHTS,
    toxicity_held_out,
)
from forecourt.llm.stages import Stage, resume_stages
from forecourt.llm.token_files import index_token_files, write_token_files
from forecourt.llm.toxicity import drop_toxic
from forecourt.llm.toxicity_training import train_toxicity_model
from forecourt.session import start_session
from forecourt.sources.scratch import ScratchSpace, scratch_folder


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a lexicon learned from the training labels.

    Classification depends only on the text, so duplicates are either all kept or all dropped.
    Null and empty texts never match.
    """
    labels = read_labels(spark, sf_dir).filter(~toxicity_held_out())
    return drop_toxic(docs, train_toxicity_model(docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id per group (nulls last).

    Rows without words are not grouped and are always kept.
    """
    return drop_near_duplicates(docs, group_near_duplicates(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept, as is a clean row that shares its id with a contaminated one.
    """
    return remove_contaminated(docs, find_matches(docs, read_benchmark(spark, sf_dir)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents so that each source reaches its target share of words.

    A document appears once per pass that samples it, so at most twice. A null source is treated as
    its own source. Rows without words contribute nothing to the mix and are dropped.
    """
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write every row as token ids in id order, and return an index built from the written files.

    A null text yields only the end token, and null ids sort last. Without ``output``, the files are
    written to a scratch directory that lasts until the application ends.
    """
    output = output or f"{scratch_folder(spark)}/tokens"
    write_token_files(docs, tokenizer_file(OUTPUT_VOCABULARY), output, END_ID)
    return index_token_files(spark, output)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    keep_stages: str | None = None,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages.

    Intermediate output is deleted as soon as the next stage finishes. If ``keep_stages`` names a
    directory, the output is retained there instead, and a restarted run skips completed stages.
    """
    *selection_stages, (_, final_stage) = STAGES
    if keep_stages:
        return final_stage(
            spark,
            resume_stages(spark, sf_dir, selection_stages, keep_stages),
            sf_dir,
            output,
        )
    with ScratchSpace(spark) as scratch:
        source_docs = docs = read_documents(spark, sf_dir)
        for _, stage in selection_stages:
            previous_docs, docs = docs, scratch.store(stage(spark, docs, sf_dir))
            if previous_docs is not source_docs:
                scratch.release(previous_docs)
        return final_stage(spark, docs, sf_dir, output)


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Filter, deduplicate, mix and tokenize a corpus."
    )
    parser.add_argument(
        "data", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output", help="a new folder for the token files and their index"
    )
    parser.add_argument(
        "--keep-stages", help="where to keep each stage's result, for resuming"
    )
    arguments = parser.parse_args()
    index = run(
        start_session(), arguments.data, arguments.output, arguments.keep_stages
    )
    index.write.parquet(f"{arguments.output}/index")
