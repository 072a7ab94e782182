"""Queries that run each operator on a data directory and return one result row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import licenses
from forecourt.llm.decontamination import contamination_report, find_matches
from forecourt.llm.documents import in_fold
from forecourt.llm.host_quality import apply_quality_rules
from forecourt.llm.inputs import (
    read_benchmark,
    read_documents,
    read_labels,
    tokenizer_file,
)
from forecourt.llm.katz import score_documents, train_katz
from forecourt.llm.language import identify_languages, train_language_model
from forecourt.llm.license_templates import LICENSE_NAMES
from forecourt.llm.mixing import plan_mix, assign_cyclic_weights
from forecourt.llm.near_duplicates import group_near_duplicates
from forecourt.llm.token_counts import count_tokens
from forecourt.llm.token_files import index_token_files, write_token_files
from forecourt.llm.toxicity import THRESHOLD, score_toxicity
from forecourt.llm.toxicity_training import train_toxicity_model
from forecourt.sources.scratch import scratch_folder

#: Weights assigned to the sources round-robin.
SOURCE_WEIGHTS = (3, 1, 2)
COUNTING_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
OUTPUT_VOCABULARY = "word_bpe_49k.json"
END_ID = 1


def toxicity_held_out() -> Column:
    """Return a predicate for the third of ids whose toxicity labels are held out for evaluation."""
    return in_fold(3, 1)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mix 1.5 times the size of the corpus."""
    docs = read_documents(spark, data_dir)
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shard"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document names or quotes. ``base`` columns cover name matches only."""
    # License names come first in the template list.
    name_spans = F.filter("spans", lambda span: span.template < len(LICENSE_NAMES))
    labels = F.lit([template.label for template in LICENSE_NAMES])
    base_labels = F.array_distinct(
        F.transform(name_spans, lambda span: labels[span.template])
    )
    return licenses.scan(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(name_spans).cast("bigint").alias("n_base"),
        F.array_min(name_spans.first_word).alias("first_word"),
        F.array_max(name_spans.first_word).alias("last_word"),
        F.array_join(F.sort_array(base_labels), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality signals and filter decision, using its source as the host."""
    base_rules = F.lit(["too_short", "repetitive"])
    return apply_quality_rules(read_documents(spark, data_dir), "source").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_blocked",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a bigram model trained on 6/7 of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(7, 2)
    model = train_katz(docs.filter(~held_out), f"{scratch_folder(spark)}/model")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its near-duplicate group's smallest id, and flag that id as kept."""
    groups = group_near_duplicates(read_documents(spark, data_dir))
    return groups.select(
        "key.doc_id",
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        F.col("key.doc_id").eqNullSafe(F.col("keeper.doc_id")).alias("kept"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matched item ids."""
    docs = read_documents(spark, data_dir)
    matches = find_matches(docs, read_benchmark(spark, data_dir))
    return contamination_report(docs, matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained on 2/3 of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids, then read the files back and return their index."""
    docs = read_documents(spark, data_dir)
    path = f"{scratch_folder(spark)}/tokens"
    write_token_files(docs, tokenizer_file(OUTPUT_VOCABULARY), path, END_ID)
    return index_token_files(spark, path)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on 2/3 of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = toxicity_held_out()
    model = train_toxicity_model(docs, read_labels(spark, data_dir).filter(~held_out))
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    counts = count_tokens(
        read_documents(spark, data_dir), tokenizer_file(COUNTING_VOCABULARY)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
