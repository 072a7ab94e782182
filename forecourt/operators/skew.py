"""A salted join that spreads skewed keys across multiple tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.layout import get_shuffle_partitions

_SALTS_PER_PARTITION = 2


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    size: str | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup with one row per key, using null-safe equality.

    A key that would fill more than half a partition is salted with a hash of ``spread_by``, and
    only the lookup rows of these hot keys are replicated. This needs no tuning and, unlike Spark's
    built-in skew handling, also works after an aggregation. Counting rows per key takes an extra
    pass, unless ``size`` names a lookup column that holds the counts.
    """
    key_counts = lookup.select(key, size) if size else df.groupBy(key).count()
    hot_keys = F.broadcast(_find_hot_keys(key_counts.toDF("_hot", "_size")))
    n_salts = F.coalesce("_salts", F.lit(1))
    salted = df.join(hot_keys, F.col(key).eqNullSafe(F.col("_hot")), "left").select(
        *df.columns, F.pmod(F.xxhash64(spread_by), n_salts).alias("_salt")
    )
    value_cols = [name for name in lookup.columns if name != key]
    replicated = lookup.join(
        hot_keys, F.col(key).eqNullSafe(F.col("_hot")), "left"
    ).select(
        F.col(key).alias("_key"),
        *value_cols,
        F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_piece")
    )
    join_condition = F.col(key).eqNullSafe(F.col("_key")) & (
        F.col("_salt") == F.col("_piece")
    )
    return salted.join(replicated, join_condition, how).select(*df.columns, *value_cols)


def _find_hot_keys(key_counts: DataFrame) -> DataFrame:
    """Return the keys that need multiple salts: fewer than ``n_buckets`` at any data volume."""
    n_buckets = _SALTS_PER_PARTITION * get_shuffle_partitions(key_counts)
    row_fraction = F.col("_size") / key_counts.agg(F.sum("_size")).scalar()
    n_salts = F.least(F.col("_size"), F.ceil(row_fraction * n_buckets))
    return key_counts.select("_hot", n_salts.alias("_salts")).filter(
        F.col("_salts") > 1
    )
