"""Shuffle format for exchanging n-grams between documents and the shards that count them.

Documents are tokenized into *chunks*. An n-gram is identified by a 64-bit fingerprint, its *key*,
and a *shard* is a range of keys. Each chunk sends each distinct key once, which avoids skew: even a
word making up a third of the corpus adds only one entry per chunk to its shard. The data sent
between one chunk and one shard is packed into a single row, a *block*. Replies omit the keys and
return values in the order in which the keys were sent.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    sizes_to_offsets,
    differs_from_previous,
    concat_ranges,
    mix64,
    to_list_array,
)
from forecourt.llm.documents import doc_id, document_text
from forecourt.llm.packing import pack, unpack
from forecourt.llm.tasks import distribute_package, slice_batches
from forecourt.llm.words import WHITESPACE_SPLITTER, fingerprints
from forecourt.operators.layout import get_shuffle_partitions

#: Keys of the begin-of-document and end-of-document markers.
BEGIN, END = 0, 1
#: Bytes of text per chunk. A larger document gets its own chunk.
CHUNK_BYTES = 8 << 20
#: Target number of entries per shard for each n-gram order.
SHARD_ENTRIES = 1 << 21

#: A block with a null chunk holds rows of the shard's own table.
BLOCK_SCHEMA = "order int, shard bigint, chunk bigint, packed binary"
_BLOCK_ARROW_SCHEMA = pa.schema(
    {"order": "int32", "shard": "int64", "chunk": "int64", "packed": "binary"}
)


class Block(NamedTuple):
    """A row matching :data:`BLOCK_SCHEMA`."""

    order: int
    shard: int
    chunk: int | None
    packed: bytes


class NGrams(NamedTuple):
    """The distinct n-grams of one order, as sorted ``keys``.

    For each token, ``at`` holds the index in ``keys`` of the n-gram ending there, or -1 if none.
    """

    keys: np.ndarray
    at: np.ndarray


@dataclass(frozen=True)
class Chunk:
    """Whole documents with begin and end markers, as indices into a sorted vocabulary of keys."""

    number: int
    vocabulary: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def each(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[Self]:
        """Deserialize chunks from the rows produced by :func:`tokenize`."""
        for batch in batches:
            for chunk_id, packed in zip(batch["chunk"], batch["packed"]):
                deltas, tokens, lengths = unpack(packed.as_py())
                yield cls(
                    chunk_id.as_py(), deltas.cumsum(), tokens, sizes_to_offsets(lengths)
                )

    def occurrences(self, max_order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For orders 2 to ``max_order``, yield a mask of n-gram end positions and their keys."""
        keys = word_keys = self.vocabulary.view(np.uint64)[self.tokens]
        is_complete = np.ones(len(word_keys), bool)
        for _ in range(1, max_order):
            keys = mix64(np.roll(keys, 1)) + word_keys
            is_complete = np.roll(is_complete, 1)
            is_complete[self.bounds[:-1]] = False
            yield is_complete, keys[is_complete].view(np.int64)

    def grams(self, max_order: int) -> list[NGrams]:
        """Return the n-grams of orders 1 to ``max_order``. They never cross document boundaries."""
        ngrams = [NGrams(self.vocabulary, self.tokens)]
        for is_complete, keys in self.occurrences(max_order):
            key_indices = np.full(len(is_complete), -1, np.int32)
            unique_keys, key_indices[is_complete] = np.unique(keys, return_inverse=True)
            ngrams.append(NGrams(unique_keys, key_indices))
        return ngrams


def tokenize(docs: DataFrame) -> DataFrame:
    """Tokenize documents into rows of ``chunk``, ``doc_ids``, ``n_tokens`` and ``packed``.

    Materialize the result to keep the chunk ids stable.
    """
    distribute_package(docs.sparkSession)
    texts = docs.select(doc_id(), document_text().alias("text"))
    chunks = texts.mapInArrow(
        _tokenize, "doc_ids array<bigint>, n_tokens bigint, packed binary"
    )
    return chunks.withColumn("chunk", F.monotonically_increasing_id())


def count_shards(chunks: DataFrame, n_table_rows: int = 0) -> int:
    """Return a shard count high enough for each shard to fit in a task and to use all partitions."""
    n_entries = (chunks.agg(F.sum("n_tokens")).first()[0] or 0) + n_table_rows
    return max(2 * get_shuffle_partitions(chunks), n_entries // SHARD_ENTRIES)


def partition_by_shard(
    order: int,
    chunk_id: int | None,
    n_shards: int,
    keys: np.ndarray,
    *columns: np.ndarray,
) -> Iterator[Block]:
    """Range-partition sorted keys and their columns, yielding one block per non-empty shard."""
    shards = ((keys >> 32) * n_shards) >> 32
    for start, stop in pairwise(
        [*np.flatnonzero(differs_from_previous(shards)), len(keys)]
    ):
        deltas = np.diff(keys[start:stop], prepend=0)
        packed = pack(deltas, *(column[start:stop] for column in columns))
        yield Block(order, int(shards[start]), chunk_id, packed)


def gather_blocks(blocks: pa.Table, n_columns: int) -> tuple[np.ndarray, ...]:
    """Unpack :func:`partition_by_shard` blocks into offsets and concatenated keys and columns."""
    unpacked = [unpack(packed.as_py()) for packed in blocks["packed"]]
    parts = [[deltas.cumsum(), *columns] for deltas, *columns in unpacked]
    empty_columns = [np.zeros(0, np.int64)] * (1 + n_columns)
    return sizes_to_offsets([len(part[0]) for part in parts]), *map(
        np.concatenate, zip(empty_columns, *parts)
    )


def build_replies(
    blocks: pa.Table, offsets: np.ndarray, *columns: np.ndarray
) -> Iterator[Block]:
    """Yield one reply per gathered block, containing that block's slice of the columns."""
    headers = blocks.select(["order", "shard", "chunk"]).to_pylist()
    for header, (start, stop) in zip(headers, pairwise(offsets)):
        yield Block(**header, packed=pack(*(column[start:stop] for column in columns)))


def read_replies(blocks: pa.Table, order: int, n_columns: int) -> list[np.ndarray]:
    """Return a chunk's reply columns for one n-gram order, aligned with the keys it sent."""
    sorted_blocks = blocks.filter(pc.equal(blocks["order"], order)).sort_by("shard")
    parts = (unpack(packed.as_py()) for packed in sorted_blocks["packed"])
    return [
        np.concatenate(column)
        for column in zip([np.zeros(0, np.int64)] * n_columns, *parts)
    ]


def split_table_rows(blocks: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split blocks into those from the shard's own table and those sent by chunks."""
    is_table_block = blocks["chunk"].is_null()
    return blocks.filter(is_table_block), blocks.filter(pc.invert(is_table_block))


def blocks_to_table(blocks: Iterable[Block]) -> pa.Table:
    """Convert blocks to an Arrow table matching :data:`BLOCK_SCHEMA`."""
    return pa.Table.from_pylist(
        [block._asdict() for block in blocks], _BLOCK_ARROW_SCHEMA
    )


def _tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, CHUNK_BYTES):
        words = WHITESPACE_SPLITTER.split(batch["text"])
        unique_words, word_indices = words.numbered()
        keys = fingerprints(unique_words).view(np.int64)
        vocabulary, token_ids = np.unique(
            np.append(keys, [BEGIN, END]), return_inverse=True
        )
        offsets = sizes_to_offsets(words.counts() + 2)
        tokens = np.empty(offsets[-1], np.int64)
        tokens[concat_ranges(offsets[:-1] + 1, words.counts())] = token_ids[
            word_indices
        ]
        tokens[offsets[:-1]], tokens[offsets[1:] - 1] = token_ids[-2:]
        yield pa.record_batch(
            {
                "doc_ids": to_list_array(batch["doc_id"], [0, len(batch)]),
                "n_tokens": [len(tokens)],
                "packed": [
                    pack(np.diff(vocabulary, prepend=0), tokens, np.diff(offsets))
                ],
            }
        )
