"""Shared document column expressions and the key that joins operator results back to documents.

Ids may be null or duplicated, so rows are identified by a composite *key* of the id and a hash of
the text. Rows with the same key get the same results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def doc_id() -> Column:
    """Return the document id as a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def document_text() -> Column:
    """Return the text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def row_key() -> Column:
    """Build the row's join key as a struct, which makes joins null-safe on the id."""
    # Cast to the stored key type. Otherwise a join would add an implicit cast and an extra shuffle.
    return F.struct(doc_id(), F.xxhash64("text")).cast(KEY_TYPE).alias("key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, nesting its columns in ``row`` to avoid name collisions."""
    return docs.select(row_key(), F.struct("*").alias("row"))


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``n_folds`` is ``fold``. False for null ids."""
    assigned_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return assigned_fold.eqNullSafe(fold)
