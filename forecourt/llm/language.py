"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents and then shipped to the executors.
Each text is split into consecutive byte windows, and their probabilities are averaged, weighted by
window length, so a multilingual text gets its dominant language. Prediction is a single pass with
no shuffle.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from forecourt.llm.arrays import sizes_to_offsets, concat_ranges
from forecourt.llm.byte_cnn import PADDING_ID, ByteCnn
from forecourt.llm.documents import doc_id, document_text
from forecourt.llm.tasks import collect_at_most, make_text_udf, to_struct
from forecourt.llm.words import utf8_bytes

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
_SAMPLE_HASH_RANGE = 1 << 52


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Network architecture and training hyperparameters.

    The sample has at most ``sample_documents`` distinct texts, roughly balanced across languages.
    Each contributes an excerpt of up to ``excerpt_bytes`` from a seeded random offset.
    """

    sample_documents: int = 4000
    excerpt_bytes: int = 2048
    window_bytes: int = 64
    widths: tuple[int, ...] = (2, 3, 5)
    filters: int = 16
    depth: int = 8
    steps: int = 800
    batch_size: int = 64
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its class labels."""

    languages: tuple[str, ...]
    network: ByteCnn
    window_bytes: int

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's language as ``lang_pred`` and its mean probability as ``score``."""
        data, offsets = utf8_bytes(texts)
        sizes = np.diff(offsets)
        class_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages and len(data):
            non_empty = sizes > 0
            n_windows = -(-sizes[non_empty] // self.window_bytes)
            starts = np.repeat(
                offsets[:-1][non_empty], n_windows
            ) + self.window_bytes * concat_ranges(0, n_windows)
            lengths = np.minimum(
                np.repeat(offsets[1:][non_empty], n_windows) - starts, self.window_bytes
            )
            probs = self.network.predict(
                _extract_windows(data, starts, lengths, self.window_bytes)
            )
            totals = np.add.reduceat(
                probs * lengths[:, None], sizes_to_offsets(n_windows)[:-1]
            )
            class_ids[non_empty], scores[non_empty] = totals.argmax(axis=1), totals.max(
                1
            ) / totals.sum(1)
        labels = pa.array([*self.languages, UNDETERMINED])
        return to_struct(lang_pred=labels.take(class_ids), score=scores)


def train_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a classifier to predict ``lang`` from ``text``, skipping rows with no label or letters.

    Duplicate texts count once, and the model does not depend on row order. If no training rows
    remain, the model classifies every text as undetermined.
    """
    sample = _sample_excerpts(docs, config)
    languages = tuple(sorted({row.lang for row in sample}))
    architecture = config.widths, config.filters, config.depth
    network = ByteCnn(len(languages), *architecture, config.seed)
    if sample:
        network.fit(
            _generate_batches(sample, config), config.steps, config.learning_rate
        )
    return LanguageModel(languages, network, config.window_bytes)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, predicted from its text alone.

    A null text, or one with no letters, is ``und`` with score 0. Long texts are not truncated, ties
    are broken by language name, and duplicate rows and null ids are preserved. Empty input returns
    no rows, and extra columns are ignored regardless of their names.
    """
    predict = make_text_udf(
        docs.sparkSession, model.predict, "lang_pred string, score double"
    )
    prediction = predict(F.when(_has_letter(), document_text()))
    return docs.select(doc_id(), prediction.alias("found")).select("doc_id", "found.*")


def _has_letter() -> Column:
    return document_text().rlike(r"\p{L}")


def _sample_excerpts(docs: DataFrame, config: LanguageTrainingConfig) -> list[Row]:
    """Collect a stratified sample of rows with ``lang`` and ``excerpt``, sorted by language."""
    labelled = docs.filter(F.col("lang").isNotNull() & _has_letter()).select(
        F.col("lang").cast("string").alias("lang"),
        document_text().cast("binary").alias("bytes"),
        F.pmod(F.xxhash64(F.lit(config.seed), "text"), F.lit(_SAMPLE_HASH_RANGE)).alias(
            "lot"
        ),
    )
    counts_df = labelled.groupBy("lang").agg(F.approx_count_distinct("lot"))
    lang_counts = collect_at_most(counts_df, MAX_LANGUAGES, "languages")
    if not lang_counts:
        return []
    lang_count = F.create_map(*(F.lit(value) for row in lang_counts for value in row))[
        F.col("lang")
    ]
    # Estimate each text's rank within its language when ordered by the sampling hash ("lot").
    approx_rank = F.col("lot") / _SAMPLE_HASH_RANGE * lang_count
    max_offset = F.greatest(F.length("bytes") - config.excerpt_bytes, F.lit(0))
    start = (F.col("lot") % (max_offset + 1) + 1).cast("int")
    excerpt = F.substring("bytes", start, config.excerpt_bytes)
    sampled = labelled.filter(approx_rank < config.sample_documents / len(lang_counts))
    excerpts = sampled.select(
        "lang", approx_rank.alias("turn"), excerpt.alias("excerpt")
    ).distinct()
    return sorted(
        excerpts.orderBy("turn", "lang").limit(config.sample_documents).collect()
    )


def _generate_batches(
    sample: list[Row], config: LanguageTrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows and their class ids, sampling classes uniformly.

    Some windows are truncated to mimic the end of a text.
    """
    rng = np.random.default_rng(config.seed)
    width = config.window_bytes
    batch_size = config.batch_size
    data = np.frombuffer(b"".join(row.excerpt for row in sample), np.uint8)
    offsets = sizes_to_offsets([len(row.excerpt) for row in sample])
    class_offsets = sizes_to_offsets([*Counter(row.lang for row in sample).values()])
    while True:
        class_ids = rng.integers(len(class_offsets) - 1, size=batch_size)
        indices = rng.integers(class_offsets[class_ids], class_offsets[class_ids + 1])
        target_lengths = np.minimum(rng.integers(1, 3 * width, size=batch_size), width)
        lengths = np.minimum(target_lengths, offsets[indices + 1] - offsets[indices])
        starts = rng.integers(offsets[indices], offsets[indices + 1] - lengths + 1)
        yield _extract_windows(data, starts, lengths, width), class_ids


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    positions = np.arange(width)
    windows = data.take(starts[:, None] + positions, mode="clip").astype(np.int16)
    windows[positions >= lengths[:, None]] = PADDING_ID
    return windows
