"""Write a corpus as compressed token ids and read it back.

A token file directory holds two Parquet tables, so Spark commits them like any other output on any
file system:

``segments``
    Batches of whole documents in id order: their ``doc_ids`` and ``lengths``, and the ``blocks`` of
    :mod:`forecourt.llm.range_coder` that hold their ``n_ids`` ids. Each segment belongs to a
    partition (``part``) written by a single task, and starts ``offset`` ids into it.
``parts``
    The offset (``part_start``) of each partition in the full token stream. This table is written
    last, so a directory without it is incomplete and cannot be read.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.llm import range_coder
from forecourt.llm.arrays import sizes_to_offsets, slice_by_size, to_list_array
from forecourt.llm.documents import doc_id, document_text
from forecourt.llm.tasks import (
    SLICE_BYTES,
    release_memory,
    distribute_package,
    slice_batches,
)
from forecourt.llm.text_encoder import TextEncoder
from forecourt.session import settings_changed

#: Maximum number of ids per segment, unless a single document has more.
SEGMENT_IDS = range_coder.LANES * range_coder.BLOCK_IDS

# Bytes of text per Arrow batch, to limit how much text is buffered alongside a segment.
_TEXT_BYTES = 4 * SLICE_BYTES
_SEGMENT_SCHEMA = """part int, offset bigint, n_ids bigint,
    doc_ids array<bigint>, lengths array<bigint>, blocks array<binary>"""
# Segment rows are few, large and already compressed.
_SEGMENT_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame, tokenizer_file: str, path: str, end_id: int
) -> None:
    """Write each row's token ids, then ``end_id``, to a new directory by ascending ``doc_id``.

    ``tokenizer_file`` is a tokenizers library JSON file that only the driver reads. A null or empty
    text produces only the end id, and a long text spans as many blocks as needed. Null ids sort
    last, ties on id are broken by a hash of the text, and duplicate rows are all written. Empty
    input produces files that read back as empty, and other columns are ignored regardless of their
    names.
    """
    spark = docs.sparkSession
    distribute_package(spark)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = spark.sparkContext.broadcast(TextEncoder(tokenizer_json, end_id))
    keyed_docs = docs.select(
        doc_id(),
        document_text().alias("text"),
        F.xxhash64("text").alias("text_hash"),
        # Order among duplicate rows is irrelevant, so this key can spread them across partitions.
        F.spark_partition_id().alias("origin"),
    )
    sorted_docs = keyed_docs.orderBy(F.asc_nulls_last("doc_id"), "text_hash", "origin")
    segments = sorted_docs.select("doc_id", "text").mapInArrow(
        partial(_write, encoder), _SEGMENT_SCHEMA
    )
    with settings_changed(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(_TEXT_BYTES)}
    ):
        segments.write.options(**_SEGMENT_OPTIONS).parquet(f"{path}/segments")
    encoder.destroy()

    # One row per shuffle partition regardless of corpus size, so it is safe to sort and broadcast.
    part_sizes = (
        _read_segments(spark, path).groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    )
    start = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")
    part_sizes.select("part", start.alias("part_start")).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode and verify a directory of token files.

    Each document has its ``doc_id``, its ``start`` in the full token stream, ``n_tokens``, and
    ``ids`` as little-endian unsigned 32-bit integers. A corrupt block fails the job.
    """
    distribute_package(spark)
    parts = spark.read.schema("part int, part_start bigint").parquet(f"{path}/parts")
    documents = _read_segments(spark, path).mapInArrow(
        _read, "part int, offset bigint, doc_id bigint, n_tokens bigint, ids binary"
    )
    start = (F.col("part_start") + F.col("offset")).alias("start")
    return documents.join(F.broadcast(parts), "part").select(
        "doc_id", start, "n_tokens", "ids"
    )


def index_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return :func:`read_token_files` output with ``ids`` replaced by a checksum, ``ids_crc32``."""
    return (
        read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")


def _write(
    encoder: Broadcast[TextEncoder], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for segment in _tokenize_into_segments(encoder.value, batches):
        doc_ids, ids, lengths = zip(*segment)
        ids = np.concatenate(ids)
        lengths = np.concatenate(lengths)
        segment.clear()
        release_memory()
        yield pa.record_batch(
            {
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "offset": [offset],
                "n_ids": [len(ids)],
                "doc_ids": to_list_array(pa.concat_arrays(doc_ids), [0, len(lengths)]),
                "lengths": to_list_array(lengths, [0, len(lengths)]),
                "blocks": [range_coder.encode(ids)],
            }
        )
        offset += len(ids)
        del ids
        release_memory()


def _tokenize_into_segments(
    encoder: TextEncoder, batches: Iterable[pa.RecordBatch]
) -> Iterator[list[tuple]]:
    """Buffer tokenized slices, yielding a segment when the next slice would overflow it."""
    segment, n_ids = [], 0
    for batch in slice_batches(batches, 2 * _TEXT_BYTES):
        ids, lengths = encoder.encode(batch["text"])
        if segment and n_ids + len(ids) > SEGMENT_IDS:
            yield segment
            segment, n_ids = [], 0
        # Copy the document ids, since a slice would keep the whole batch's texts in memory.
        segment.append((pa.concat_arrays([batch["doc_id"]]), ids, lengths))
        n_ids += len(ids)
    if segment:
        yield segment


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment in batch.to_struct_array():
            yield from _decode_segment(segment)
            release_memory()


def _decode_segment(segment: pa.StructScalar) -> Iterator[pa.RecordBatch]:
    ids = range_coder.decode(segment["blocks"].as_py())
    lengths = segment["lengths"].values.to_numpy()
    offsets = sizes_to_offsets(lengths)
    if offsets[-1] != len(ids):
        raise range_coder.CorruptBlockError(
            "A segment's lengths do not match its blocks"
        )
    for doc_slice in slice_by_size(lengths, SLICE_BYTES):
        slice_offsets = offsets[doc_slice.start : doc_slice.stop + 1]
        yield pa.record_batch(
            {
                "part": pa.repeat(segment["part"], len(slice_offsets) - 1),
                "offset": segment["offset"].as_py() + slice_offsets[:-1],
                "doc_id": segment["doc_ids"].values[doc_slice],
                "n_tokens": lengths[doc_slice],
                "ids": [
                    ids[start:stop].tobytes() for start, stop in pairwise(slice_offsets)
                ],
            }
        )
