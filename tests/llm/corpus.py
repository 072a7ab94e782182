"""Small test corpora and reference word tokenizers. All texts are synthetic."""

import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import frame

_DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "source": "string", "lang": "string"}
)
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "of",
    "score",
    "size",
    "spans",
    "words",
    "count",
    "host",
    "lot",
    "a.b",
]

LONG_TEXT = " ".join(f"w{n * n % 5003}" for n in range(40_000))
#: Duplicate rows, null and duplicate IDs, and null, empty, blank, short, non-ASCII and long texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "x"),
    (9005, "ÉCOLE école İ K 日本語 no break 😀\x00end"),
    (9006, "the same row twice over again"),
    (9006, "the same row twice over again"),
    (9006, "another text under that id"),
    (None, "a text that has no id at all"),
    (None, None),
    (-9007, LONG_TEXT),
    (9008, "z" * 30_000),
]


def corpus_frame(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a corpus from (id, text[, source, lang]) rows, adding columns operators must ignore."""
    table = pa.Table.from_pylist(
        [dict(zip(_DOCUMENTS_SCHEMA.names, row)) for row in rows], _DOCUMENTS_SCHEMA
    )
    extra_columns = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .select("*", n_chars, *extra_columns)
    )


def benchmark_frame(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a benchmark DataFrame from (item_id, text) rows."""
    return corpus_frame(spark, rows).select(
        F.col("doc_id").alias("item_id"), "text", "key"
    )


def write_corpus_folder(
    spark: SparkSession, path: Path, rows: list, labels: list, items: list
) -> str:
    """Write documents, toxicity labels and benchmark items as Parquet and return the directory."""
    corpus_frame(spark, rows).write.parquet(f"{path}/documents.parquet")
    frame(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    benchmark_frame(spark, items).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def random_text(rng: Random, n_words: int, vocabulary: int = 100_000) -> str:
    """Generate random words. With the default vocabulary, two texts rarely share an n-gram."""
    return " ".join(f"t{rng.randrange(vocabulary)}" for _ in range(n_words))


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic order for comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=repr)
