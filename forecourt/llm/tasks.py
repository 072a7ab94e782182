"""Helpers for running NumPy code in Spark tasks on size-bounded batches of text."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from io import BytesIO
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.arrays import slice_by_size
from forecourt.sources.files import Folder
from forecourt.sources.scratch import scratch_folder

#: Bytes of text processed at once, chosen so that the derived arrays fit in the CPU cache.
SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that a slice of empty texts is also bounded.
_ROW_BYTES = 256
_PACKAGE = Path(__file__).parents[1]
_ARCHIVE_NAME = f"{_PACKAGE.name}-tasks.zip"
_DISTRIBUTION_LOCK = Lock()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to executors so they need not install it. Repeated calls are no-ops."""
    sc = spark.sparkContext
    with _DISTRIBUTION_LOCK:
        if _PACKAGE.is_dir() and not any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            folder = Folder(spark, scratch_folder(spark))
            folder.write_bytes(_ARCHIVE_NAME, _zip_package())
            sc.addPyFile(folder.uri(_ARCHIVE_NAME))


def release_memory() -> None:
    """Return freed memory to the OS. Arrow and NumPy otherwise retain it, even in idle workers."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def slice_texts_by_size(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return slices of about ``slice_bytes`` bytes each, without splitting any text."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, slice_bytes
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`slice_texts_by_size` to its ``text`` column."""
    for batch in batches:
        yield from (
            batch[rows] for rows in slice_texts_by_size(batch["text"], slice_bytes)
        )
    release_memory()


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that maps an array of texts to one value per text."""
    distribute_package(spark)

    @F.arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [func(texts[rows]) for rows in slice_texts_by_size(texts, slice_bytes)]
        )
        release_memory()
        return values

    return text_udf


def to_struct(**fields: object) -> pa.StructArray:
    """Build an Arrow struct array from arrays of equal length."""
    return pa.record_batch(fields).to_struct_array()


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising instead of truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit:,} {description}")
    return rows


def _zip_package() -> bytes:
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
