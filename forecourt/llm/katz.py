"""An n-gram language model with Katz backoff, trained and applied without a broadcast.

See Katz, "Estimation of Probabilities from Sparse Data for the Language Model Component of a
Speech Recognizer" (1987). The probability of a seen n-gram is its count, minus a Good-Turing
discount, divided by the count of its context. An unseen n-gram gets the context's backoff weight
times the next lower-order probability. Each weight normalizes its context's probabilities to sum
to 1, and the mass discounted from unigrams goes to the unknown word. Discounts are fixed-point
multiples of 1 / 65,536, so all sums are exact and results do not depend on partitioning.

The model is a Parquet table, partitioned by ``order``, with a row for every n-gram of the training
texts: its ``key``, ``count``, ``discount`` and ``log_backoff``. Nothing is pruned.
:mod:`forecourt.llm.ngram_blocks` describes how documents are joined to the table.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import log10
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import ngram_blocks as blocks
from forecourt.llm.arrays import (
    sizes_to_offsets,
    slice_by_size,
    differs_from_previous,
    concat_ranges,
    segment_sums,
)
from forecourt.llm.ngram_blocks import BEGIN, BLOCK_SCHEMA, Block, Chunk
from forecourt.llm.packing import pack
from forecourt.operators.sets import union_all
from forecourt.sources.scratch import ScratchSpace, materialize

#: Fixed-point scale of the discounts: this many units equal a count of 1.
COUNT_SCALE = 1 << 16
#: Counts above this are treated as reliable and get no Good-Turing discount.
MAX_DISCOUNTED_COUNT = 5
#: The discount applied to reliable counts, so that no context gives a word zero probability.
RESERVED_MASS = COUNT_SCALE // 100

_TOKEN_BATCH_SIZE = 1 << 16
_MODEL_COLUMNS = {
    "key": "bigint",
    "count": "bigint",
    "discount": "bigint",
    "log_backoff": "double",
}
_MODEL_SCHEMA = ", ".join(map(" ".join, _MODEL_COLUMNS.items()))
# The Parquet v2 writer delta-encodes the sorted keys.
_MODEL_WRITE_OPTIONS = {"parquet.writer.version": "v2", "compression": "zstd"}
_COUNTS_SCHEMA = f"{BLOCK_SCHEMA}, spectrum array<bigint>"
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double"
)


def good_turing_discounts(spectrum: Mapping[int, int]) -> np.ndarray:
    """Return fixed-point discounts indexed by count; the last entry covers all higher counts.

    ``spectrum[r]`` is the number of n-grams seen ``r`` times. If it is too irregular for an
    estimate to lie between 0 and the count, as in heavily duplicated data, that count is treated
    as reliable.
    """
    cutoff = MAX_DISCOUNTED_COUNT + 1
    discounts = np.full(MAX_DISCOUNTED_COUNT + 2, RESERVED_MASS)
    discounts[0] = 0
    n_singletons = spectrum.get(1, 0)
    cutoff_mass = cutoff * spectrum.get(cutoff, 0)
    for count in range(1, cutoff):
        if n_singletons > cutoff_mass and spectrum.get(count):
            adjusted_count = (count + 1) * spectrum.get(count + 1, 0) / spectrum[count]
            discount = round(
                COUNT_SCALE
                * (count - adjusted_count)
                * n_singletons
                / (n_singletons - cutoff_mass)
            )
            if 0 < discount < COUNT_SCALE * count:
                discounts[count] = discount
    return discounts


class _Discounts(NamedTuple):
    """Good-Turing discounts per order, starting at unigrams, and the training token count."""

    by_order: Sequence[np.ndarray]
    n_tokens: int

    def of(self, order: int, counts: np.ndarray) -> np.ndarray:
        return self.by_order[order - 1].take(counts, mode="clip")


@dataclass(frozen=True)
class KatzModel:
    """A persisted model's table path and the summary statistics needed for scoring."""

    path: str
    order: int
    n_rows: int
    #: Total and distinct training token counts, including one end token per document.
    n_tokens: int
    n_types: int
    unknown_probability: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :func:`train_katz`."""
        model_df = _read_model_table(spark, path)
        order, n_rows = model_df.agg(F.max("order"), F.count("*")).first()
        unigrams = model_df.filter((F.col("order") == 1) & (F.col("key") != BEGIN))
        totals = unigrams.agg(F.count("*"), F.sum("count"), F.sum("discount"))
        n_types, n_tokens, total_discount = totals.first()
        unknown_probability = (
            total_discount / (COUNT_SCALE * n_tokens) if n_tokens else 1.0
        )
        return cls(
            path, order or 1, n_rows, n_tokens or 0, n_types, unknown_probability
        )


def train_katz(docs: DataFrame, path: str, order: int = 2) -> KatzModel:
    """Count every n-gram up to ``order`` and write the model to a new directory.

    Texts are split on ASCII whitespace, ASCII letters are lowercased, and an end token is appended.
    A null or empty text yields only the end token, and long texts are not truncated. Every row is
    counted, including duplicates and rows with null ids. A model trained on empty input gives
    every text probability 1.
    """
    if order < 1:
        raise ValueError("A model needs an order of at least 1")
    with ScratchSpace(docs.sparkSession) as scratch:
        chunks = scratch.store(blocks.tokenize(docs))
        n_shards = blocks.count_shards(chunks)
        partial_counts = chunks.mapInArrow(
            partial(_emit_partial_counts, order, n_shards), BLOCK_SCHEMA
        )
        by_shard = partial_counts.groupBy("order", "shard")
        counts = scratch.store(by_shard.applyInArrow(_merge_counts, _COUNTS_SCHEMA))
        totals = counts.filter("chunk IS NULL")
        replies = counts.filter("chunk IS NOT NULL")
        discounts = _fit_discounts(totals, order)

        with_counts = chunks.groupBy("chunk").cogroup(replies.groupBy("chunk"))
        emit_masses = partial(_emit_backoff_masses, discounts, n_shards)
        masses = scratch.store(with_counts.applyInArrow(emit_masses, BLOCK_SCHEMA))
        scratch.release(chunks)
        for n in range(1, order + 1):
            order_blocks = (
                totals.drop("spectrum").unionByName(masses).filter(F.col("order") == n)
            )
            rows = order_blocks.groupBy("shard").applyInArrow(
                lambda shard: _build_model_rows(discounts, shard), _MODEL_SCHEMA
            )
            rows.write.options(**_MODEL_WRITE_OPTIONS).parquet(f"{path}/order={n}")
    return KatzModel.load(docs.sparkSession, path)


def score_documents(docs: DataFrame, model: KatzModel, passes: int = 2) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for every row.

    ``score`` uses the Katz model, and ``unigram_score`` uses its unigram counts with add-one
    smoothing. Texts are tokenized as in :func:`train_katz`, and identical texts get identical
    results. Both shuffles are split into ``passes`` sequential passes to reduce peak disk usage.
    Empty input returns no rows, and extra columns are ignored regardless of their names.
    """
    model_df = _read_model_table(docs.sparkSession, model.path)
    key_bounds = [((1 << 64) * i // passes) - (1 << 63) for i in range(passes + 1)]
    with ScratchSpace(docs.sparkSession) as scratch:
        chunks = scratch.store(blocks.tokenize(docs))
        n_shards = blocks.count_shards(chunks, model.n_rows)

        def look_up_key_range(low: int, high: int) -> DataFrame:
            requests = chunks.mapInArrow(
                partial(_emit_lookup_requests, model.order, n_shards, low, high),
                BLOCK_SCHEMA,
            )
            model_rows = model_df.filter(F.col("key").between(low, high))
            model_blocks = model_rows.mapInArrow(
                partial(_emit_model_blocks, n_shards), BLOCK_SCHEMA
            )
            return (
                requests.union(model_blocks)
                .groupBy("order", "shard")
                .applyInArrow(_look_up_ngrams, BLOCK_SCHEMA)
            )

        replies = union_all(
            scratch.store(look_up_key_range(low, end - 1))
            for low, end in pairwise(key_bounds)
        )

        def score_bucket(bucket: int) -> DataFrame:
            in_bucket = F.pmod(F.xxhash64("chunk"), passes) == bucket
            grouped_chunks, grouped_replies = (
                df.filter(in_bucket).groupBy("chunk") for df in (chunks, replies)
            )
            return grouped_chunks.cogroup(grouped_replies).applyInArrow(
                partial(_score_chunk, model), _SCORES_SCHEMA
            )

        return union_all(materialize(score_bucket(bucket)) for bucket in range(passes))


def _read_model_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_MODEL_SCHEMA}, order int").parquet(path)


def _emit_partial_counts(
    top_order: int, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in Chunk.each(batches):
        higher_orders = (
            np.unique(keys, return_counts=True)
            for _, keys in chunk.occurrences(top_order)
        )
        unigrams = chunk.vocabulary, np.bincount(chunk.tokens)
        for order, keys_and_counts in enumerate([unigrams, *higher_orders], 1):
            shard_blocks = blocks.partition_by_shard(
                order, chunk.number, n_shards, *keys_and_counts
            )
            yield from blocks.blocks_to_table(shard_blocks).to_batches()


def _merge_counts(sent: pa.Table) -> pa.Table:
    """Merge a shard's partial counts into totals, a frequency spectrum and per-chunk replies.

    The replies mark exactly one chunk as the owner of each n-gram.
    """
    offsets, keys, counts = blocks.gather_blocks(sent, 1)
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    totals = _scatter_add(inverse, counts, len(unique_keys))
    owner = np.empty(len(unique_keys), np.int64)
    owner[inverse] = np.arange(len(keys))
    is_owner = owner[inverse] == np.arange(len(keys))

    order = sent["order"][0].as_py()
    shard = sent["shard"][0].as_py()
    totals_block = Block(
        order, shard, None, pack(np.diff(unique_keys, prepend=0), totals)
    )
    ngram_counts = totals[unique_keys != BEGIN] if order == 1 else totals
    spectrum = np.bincount(
        np.minimum(ngram_counts, MAX_DISCOUNTED_COUNT + 2), minlength=1
    )
    # No n-gram has a count of 0, so index 0 is reused for the sum of the counts.
    spectrum[0] = ngram_counts.sum()
    result = blocks.blocks_to_table(
        [totals_block, *blocks.build_replies(sent, offsets, totals[inverse], is_owner)]
    )
    return result.append_column("spectrum", pa.array([spectrum] + [None] * len(sent)))


def _scatter_add(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    totals = np.zeros(size, np.int64)
    np.add.at(totals, indices, values)
    return totals


def _fit_discounts(totals: DataFrame, top_order: int) -> _Discounts:
    entries = totals.select("order", F.posexplode("spectrum").alias("count", "n"))
    spectra: dict[int, dict[int, int]] = defaultdict(dict)
    for order, count, n in entries.groupBy("order", "count").agg(F.sum("n")).collect():
        spectra[order][count] = n
    by_order = [
        good_turing_discounts(spectra[order]) for order in range(1, top_order + 1)
    ]
    return _Discounts(by_order, spectra[1].get(0, 0))


def _emit_backoff_masses(
    discounts: _Discounts, n_shards: int, row: pa.Table, replies: pa.Table
) -> pa.Table:
    """Aggregate each context's backoff weight terms over the n-grams this chunk owns.

    The terms are the mass removed by discounting, the mass of the n-grams' last words given the
    lower-order context, and the count of that lower-order context.
    """
    (chunk,) = Chunk.each(row.to_batches())
    ngrams = chunk.grams(len(discounts.by_order))
    counts, is_owner = zip(
        *(blocks.read_replies(replies, n + 1, 2) for n in range(len(ngrams)))
    )
    shard_blocks: list[Block] = []
    for order, (lower_ngrams, higher_ngrams) in enumerate(pairwise(ngrams), 1):
        # One end position per higher-order n-gram. The extra last slot absorbs tokens that end none.
        end_positions = np.empty(len(higher_ngrams.keys) + 1, np.int64)
        end_positions[higher_ngrams.at] = np.arange(len(higher_ngrams.at))
        owned_ids = np.flatnonzero(is_owner[order])
        positions = end_positions[owned_ids]
        context_ids = lower_ngrams.at[positions - 1]
        n_contexts = len(lower_ngrams.keys)
        discount_mass = _scatter_add(
            context_ids, discounts.of(order + 1, counts[order][owned_ids]), n_contexts
        )
        lower_counts = counts[order - 1][lower_ngrams.at[positions]]
        lower_mass = _scatter_add(
            context_ids,
            COUNT_SCALE * lower_counts - discounts.of(order, lower_counts),
            n_contexts,
        )
        lower_total = np.zeros(n_contexts, np.int64)
        lower_total[context_ids] = (
            counts[order - 2][ngrams[order - 2].at[positions - 1]]
            if order > 1
            else discounts.n_tokens
        )
        columns = (
            column[discount_mass > 0]
            for column in (lower_ngrams.keys, discount_mass, lower_mass, lower_total)
        )
        shard_blocks += blocks.partition_by_shard(
            order, chunk.number, n_shards, *columns
        )
    return blocks.blocks_to_table(shard_blocks)


def _build_model_rows(discounts: _Discounts, shard: pa.Table) -> pa.Table:
    """Build a shard's model rows from its total counts and per-context backoff masses."""
    totals, masses = blocks.split_table_rows(shard)
    _, keys, counts = blocks.gather_blocks(totals, 1)
    _, context_keys, discount_mass, lower_mass, lower_total = blocks.gather_blocks(
        masses, 3
    )
    indices = np.searchsorted(keys, context_keys)
    leftover_prob = _scatter_add(indices, discount_mass, len(keys))[indices] / (
        COUNT_SCALE * counts[indices]
    )
    scaled_total = COUNT_SCALE * lower_total
    unseen_prob = (
        scaled_total - _scatter_add(indices, lower_mass, len(keys))[indices]
    ) / scaled_total
    log_backoff = np.zeros(len(keys))
    log_backoff[indices] = np.log10(leftover_prob / unseen_prob)
    discount = discounts.of(shard["order"][0].as_py(), counts)
    return pa.table([keys, counts, discount, log_backoff], names=list(_MODEL_COLUMNS))


def _emit_lookup_requests(
    top_order: int,
    n_shards: int,
    low: int,
    high: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in Chunk.each(batches):
        higher_orders = (keys for _, keys in chunk.occurrences(top_order))
        for order, keys in enumerate([chunk.vocabulary, *higher_orders], 1):
            keys = np.sort(keys[(low <= keys) & (keys <= high)])
            shard_blocks = blocks.partition_by_shard(
                order, chunk.number, n_shards, keys[differs_from_previous(keys)]
            )
            yield from blocks.blocks_to_table(shard_blocks).to_batches()


def _emit_model_blocks(
    n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *columns, orders = (column.to_numpy() for column in batch.columns)
        sort_indices = np.argsort(columns[0], kind="stable")
        for order in np.unique(orders).tolist():
            indices = sort_indices[orders[sort_indices] == order]
            shard_blocks = blocks.partition_by_shard(
                order, None, n_shards, *(c[indices].view(np.int64) for c in columns)
            )
            yield from blocks.blocks_to_table(shard_blocks).to_batches()


def _look_up_ngrams(shard: pa.Table) -> pa.Table:
    """Return the model columns for each requested key, or zeros if the key is missing."""
    model_blocks, requests = blocks.split_table_rows(shard)
    _, keys, *columns = blocks.gather_blocks(model_blocks, 3)
    offsets, requested_keys = blocks.gather_blocks(requests, 0)
    sort_indices = np.append(np.argsort(keys, kind="stable"), len(keys))
    indices = sort_indices[np.searchsorted(keys[sort_indices[:-1]], requested_keys)]
    indices[np.append(keys, 0)[indices] != requested_keys] = len(keys)
    values = (np.append(column, 0)[indices] for column in columns)
    return blocks.blocks_to_table(blocks.build_replies(requests, offsets, *values))


def _score_chunk(model: KatzModel, row: pa.Table, replies: pa.Table) -> pa.Table:
    (chunk,) = Chunk.each(row.to_batches())
    ngrams = chunk.grams(model.order)
    entries = [blocks.read_replies(replies, n + 1, 3) for n in range(model.order)]

    def log_probability(order: int, positions: np.ndarray) -> np.ndarray:
        """Return the log10 probability at each position, given up to ``order - 1`` prior tokens."""
        if order == 0:
            return np.full(len(positions), log10(model.unknown_probability))
        counts, discounts, _ = entries[order - 1]
        ngram_ids = ngrams[order - 1].at[positions]
        seen = ngram_ids >= 0
        seen[seen] = counts[ngram_ids[seen]] > 0
        result = np.empty(len(positions))
        result[~seen] = log_probability(order - 1, positions[~seen])
        totals = model.n_tokens
        if order > 1:
            context_counts, _, log_backoffs = entries[order - 2]
            context_ids = ngrams[order - 2].at[positions - 1]
            needs_backoff = ~seen & (ngram_ids >= 0)
            result[needs_backoff] += log_backoffs.view(np.float64)[
                context_ids[needs_backoff]
            ]
            totals = context_counts[context_ids[seen]]
        result[seen] = np.log10(
            (counts[ngram_ids[seen]] - discounts[ngram_ids[seen]] / COUNT_SCALE)
            / totals
        )
        return result

    def score_batch(doc_slice: slice) -> pa.Table:
        lengths = np.diff(chunk.bounds)[doc_slice] - 1
        positions = concat_ranges(chunk.bounds[doc_slice] + 1, lengths)
        offsets = sizes_to_offsets(lengths)
        word_counts = entries[0][0][chunk.tokens[positions]]
        unigram_log_probs = np.log10(
            (word_counts + 1) / (model.n_tokens + model.n_types + 1)
        )
        return pa.table(
            {
                "doc_id": row["doc_ids"][0].values[doc_slice],
                "n_tokens": lengths,
                "n_known": segment_sums(np.sign(word_counts), offsets),
                "unigram_score": segment_sums(unigram_log_probs, offsets),
                "score": segment_sums(log_probability(model.order, positions), offsets),
            }
        )

    return pa.concat_tables(
        map(score_batch, slice_by_size(np.diff(chunk.bounds), _TOKEN_BATCH_SIZE))
    )
