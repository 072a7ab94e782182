"""Benchmark contamination detection in training documents using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every
suffix of every benchmark item is looked up by binary search, and the occurrences are extended to
maximal exact matches. Words are compared exactly, without hashing. The corpus is scanned once per
benchmark block, and only matches are shuffled.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.arrays import slice_by_size, concat_ranges
from forecourt.llm.documents import KEY_TYPE, to_keyed_rows, row_key, document_text
from forecourt.llm.suffix_array import SuffixArray
from forecourt.llm.tasks import distribute_package, slice_batches
from forecourt.llm.words import ALPHANUMERIC_SPLITTER
from forecourt.operators.dedupe import first_per_key, ascending_nulls_last
from forecourt.operators.sets import union_all
from forecourt.sources.scratch import materialize

WINDOW_WORDS = 10
#: Bytes of training text per suffix array. A larger document gets its own shard.
SHARD_BYTES = 4 << 20
#: Target bytes of benchmark text per broadcast.
BLOCK_BYTES = 16 << 20

_OCCURRENCE_BATCH_SIZE = 1 << 20
_NO_TOKEN = -1
_MATCH_SCHEMA = f"key {KEY_TYPE}, first_word bigint, item_id string, item_word bigint, length bigint"


class _BenchmarkBlock:
    """A block of benchmark items stored as a flat token array, with a separator after each item."""

    def __init__(self, table: pa.Table, window_size: int) -> None:
        words = ALPHANUMERIC_SPLITTER.split(table["text"].combine_chunks())
        self.ids = table["item_id"].combine_chunks()
        self._vocabulary, token_ids = words.numbered()
        self._numbers = np.insert(token_ids, words.bounds[1:], len(self._vocabulary))
        self.starts = words.bounds[:-1] + np.arange(len(table))
        widths = np.minimum(words.counts(), window_size)
        n_suffixes = np.where(widths > 0, words.counts() - widths + 1, 0)
        #: Start offsets of the suffixes that contain a full window, and the window widths in words.
        self.suffixes = concat_ranges(self.starts, n_suffixes)
        self.widths = np.repeat(widths, n_suffixes)

    def as_tokens(self, vocabulary: pa.Array) -> np.ndarray:
        """Encode the block with a shard's vocabulary. Separators and unknown words never match."""
        shard_token_ids = (
            pc.index_in(self._vocabulary, vocabulary).fill_null(_NO_TOKEN).to_numpy()
        )
        return np.append(shard_token_ids, _NO_TOKEN)[self._numbers]


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find all maximal exact matches of at least ``window_size`` words.

    Shorter items must match in full. Each row has the document ``key``, the document offset
    ``first_word``, the ``item_id`` as a string, the item offset ``item_word`` and the ``length``.
    Offsets are zero-based word positions. Matching ignores ASCII case and punctuation.

    Null and empty texts never match, long texts are not truncated, and matches from duplicate rows
    are deduplicated. The result is empty if either input is empty. Extra columns are ignored,
    regardless of name.
    """
    spark = docs.sparkSession
    distribute_package(spark)
    texts_df = docs.select(row_key(), document_text().alias("text"))
    items_df = benchmark.select(
        F.col("item_id").cast("string"), document_text().alias("text")
    )
    n_bytes = (
        items_df.agg(
            F.sum(F.octet_length(F.concat_ws(" ", *items_df.columns)))
        ).first()[0]
        or 0
    )
    n_blocks = n_bytes // block_bytes + 1
    match_dfs = []
    for block_index in range(n_blocks):
        block_df = items_df.filter(
            F.pmod(F.xxhash64(*items_df.columns), n_blocks) == block_index
        ).distinct()
        broadcast_block = spark.sparkContext.broadcast(
            _BenchmarkBlock(block_df.toArrow(), window_size)
        )
        matches_df = texts_df.mapInArrow(
            partial(_search_shards, broadcast_block), _MATCH_SCHEMA
        )
        match_dfs.append(materialize(matches_df.distinct()))
        broadcast_block.destroy()
    return union_all(match_dfs)


def longest_matches(matches: DataFrame) -> DataFrame:
    """Return each item's longest match across shards, breaking ties by lowest key, then offset."""
    order = [
        F.desc("length"),
        *ascending_nulls_last(["key.doc_id", "key", "first_word", "item_word"]),
    ]
    return first_per_key(matches, ["item_id"], order)


def contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Summarize :func:`find_matches` output for every row, including null and duplicate ids.

    The result has ``doc_id``, ``n_words``, ``n_hit`` (words covered by a match), the sorted
    ``item_ids`` and the ``longest_match``. Items with a null id count towards ``n_hit`` but are
    omitted from ``item_ids``.
    """
    start = F.col("first_word")
    end = F.col("first_word") + F.col("length")
    preceding_rows = (
        Window.partitionBy("key")
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = F.greatest(
        end - F.greatest(start, F.max(end).over(preceding_rows)), F.lit(0)
    )
    by_document = matches.withColumn("newly_hit", newly_covered).groupBy("key")
    match_stats_df = by_document.agg(
        F.sum("newly_hit").alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("length").alias("longest_match"),
    )
    word_counts_df = docs.select(
        row_key(), ALPHANUMERIC_SPLITTER.count(document_text()).alias("n_words")
    )
    return word_counts_df.join(materialize(match_stats_df), "key", "left").select(
        "key.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("longest_match", F.lit(0)).alias("longest_match"),
    )


def remove_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop rows with a match, preserving all columns. Clean duplicates and empty texts are kept."""
    contaminated_keys_df = materialize(matches.select("key").distinct())
    return (
        to_keyed_rows(docs)
        .join(contaminated_keys_df, "key", "left_anti")
        .select("row.*")
    )


def _search_shards(
    items: Broadcast[_BenchmarkBlock], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in slice_batches(batches, SHARD_BYTES):
        yield from _search_shard(items.value, shard)


def _search_shard(
    items: _BenchmarkBlock, shard: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    words = ALPHANUMERIC_SPLITTER.split(shard["text"])
    vocabulary, token_ids = words.numbered()
    # Append a unique sentinel to each document so comparisons cannot cross document boundaries.
    row_indices = np.arange(len(shard))
    suffix_array = SuffixArray(
        np.insert(token_ids, words.bounds[1:], len(vocabulary) + row_indices)
    )
    row_starts = words.bounds[:-1] + row_indices

    query_tokens = items.as_tokens(vocabulary)
    low, high = suffix_array.find(query_tokens, items.suffixes, items.widths)
    n_occurrences = high - low
    for batch_slice in slice_by_size(n_occurrences, _OCCURRENCE_BATCH_SIZE):
        shard_starts = suffix_array.order[
            concat_ranges(low[batch_slice], n_occurrences[batch_slice])
        ]
        query_starts = np.repeat(
            items.suffixes[batch_slice], n_occurrences[batch_slice]
        )
        is_match_start = (
            suffix_array.tokens[shard_starts - 1] != query_tokens[query_starts - 1]
        )
        shard_starts = shard_starts[is_match_start]
        query_starts = query_starts[is_match_start]
        matched_rows = np.searchsorted(row_starts, shard_starts, "right") - 1
        matched_items = np.searchsorted(items.starts, query_starts, "right") - 1
        yield pa.record_batch(
            {
                "key": shard["key"].take(matched_rows),
                "first_word": shard_starts - row_starts[matched_rows],
                "item_id": items.ids.take(matched_items),
                "item_word": query_starts - items.starts[matched_items],
                "length": suffix_array.match_lengths(
                    query_tokens, query_starts, shard_starts
                ),
            }
        )
