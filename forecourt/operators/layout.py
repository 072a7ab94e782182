"""Partition sizing for stages where input size is a poor estimate of the workload.

Spark sizes partitions by compressed bytes. Price rows compress so well that they expand tenfold in
a sort, and chained windows hold several sorts at once. These stages are sized by row count instead.
"""

import re
from collections.abc import Iterable, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from math import ceil
from statistics import median

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions import ColumnOrName
from forecourt.functions.dates import day_literal, month_start
from forecourt.session import settings_changed

#: Target number of daily price rows, or their equivalent in derived data, per task.
ROWS_PER_TASK = 250_000

_BYTES_PER_MB = 2**20
_HASH_BUCKETS = 1024
_SPLITS_PER_CORE = 4


@dataclass(frozen=True)
class RowCounts:
    """Row counts per month of ``date`` and per hash bucket of a key."""

    months: dict[date, int]
    buckets: dict[int, int]


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread_for_fan_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by the keys with an explicit count so AQE does not coalesce small partitions."""
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def count_rows(rows: DataFrame, key: str) -> RowCounts:
    """Count rows per month and per hash bucket of ``key`` in one scan, for partition sizing.

    The collected result is bounded by the number of months and the fixed number of buckets.
    """
    bucketed = rows.select(
        month_start().alias("month"), _hash_bucket(key).alias("bucket")
    )
    counts = (
        bucketed.groupingSets([["month"], ["bucket"]], "month", "bucket")
        .count()
        .collect()
    )
    return RowCounts(
        months={month: n_rows for month, bucket, n_rows in counts if bucket is None},
        buckets={bucket: n_rows for _, bucket, n_rows in counts if bucket is not None},
    )


def estimate_partitions(
    rows: DataFrame, weight: int = 1, *, counts: RowCounts | None = None
) -> int:
    """Estimate the number of partitions needed if each row represents ``weight`` daily rows.

    Without ``counts`` this triggers a count, so pass a DataFrame read directly from files.
    """
    n_rows = sum(counts.months.values()) if counts else rows.count()
    return ceil(n_rows * weight / ROWS_PER_TASK)


def estimate_partitions_per_month(
    rows: DataFrame, *, counts: RowCounts | None = None
) -> dict[date, int]:
    """Like :func:`estimate_partitions`, per month of ``date``. Collects only one row per month."""
    monthly_counts = (
        counts.months.items()
        if counts
        else rows.groupBy(month_start()).count().collect()
    )
    return {
        month: ceil(n_rows / ROWS_PER_TASK) for month, n_rows in sorted(monthly_counts)
    }


def split_skewed_rows(
    rows: DataFrame, n_tasks: int, key: str, *, counts: RowCounts | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows by hash bucket of ``key`` into unskewed and skewed (``None`` if there is no skew).

    All buckets grow with the table, so a bucket is skewed only if it exceeds the median size by
    more than ``ROWS_PER_TASK``.
    """
    if n_tasks <= 1:
        return rows, None
    bucket_counts = (counts or count_rows(rows, key)).buckets
    median_count = median(
        bucket_counts.get(bucket, 0) for bucket in range(_HASH_BUCKETS)
    )
    skewed_buckets = [
        bucket
        for bucket, n_rows in bucket_counts.items()
        if n_rows > median_count + ROWS_PER_TASK
    ]
    if not skewed_buckets:
        return rows, None
    is_skewed = _hash_bucket(key).isin(skewed_buckets)
    return rows.filter(~is_skewed), rows.filter(is_skewed)


def repartition_by_keys(rows: DataFrame, n_tasks: int, *keys: str) -> DataFrame:
    """Hash partition by the keys into at least ``n_tasks`` partitions and at least one per core.

    If ``n_tasks`` is 1 or less, Spark chooses the partition count.
    """
    if n_tasks <= 1:
        return rows.repartition(*keys)
    return rows.repartition(
        max(n_tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def repartition_by_range(
    rows: DataFrame, n_tasks: int, *order: ColumnOrName
) -> DataFrame:
    """Like :func:`repartition_by_keys`, but range partition by ``order``."""
    if n_tasks <= 1:
        return rows.repartitionByRange(*order)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartitionByRange(max(n_tasks, n_cores), *order)


def repartition_by_month(
    rows: DataFrame, partition_counts: Mapping[date, int], key: str
) -> DataFrame:
    """Give each ``month`` its own partitions and distribute its rows by the hash of ``key``.

    ``partition_counts`` comes from :func:`estimate_partitions_per_month`. The added ``task`` column
    holds the partition id. Aggregations and windows keyed on it need no further shuffle.
    """
    if not partition_counts:
        return rows.withColumn("task", F.lit(0))

    def lookup_by_month(values: Iterable[int]) -> Column:
        months = F.array(*map(day_literal, partition_counts))
        return F.map_from_arrays(months, F.lit(list(values)))[F.col("month")]

    last_partition_id = lookup_by_month(accumulate(partition_counts.values())) - 1
    partition_id = last_partition_id - F.pmod(
        F.hash(key), lookup_by_month(partition_counts.values())
    )
    return rows.withColumn("task", partition_id).repartitionById(
        sum(partition_counts.values()), "task"
    )


def small_shuffle_partitions(
    spark: SparkSession, n_tasks: int
) -> AbstractContextManager[None]:
    """Temporarily cap partition sizes and configure at least ``n_tasks`` shuffle partitions."""
    partitions_key = "spark.sql.shuffle.partitions"
    size_limits = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * _BYTES_PER_MB,
        "spark.sql.files.maxPartitionBytes": 64 * _BYTES_PER_MB,
    }
    settings = {
        key: _cap_size_setting(spark.conf.get(key, None), max_bytes)
        for key, max_bytes in size_limits.items()
    }
    settings[partitions_key] = str(max(n_tasks, int(spark.conf.get(partitions_key))))
    return settings_changed(spark, settings)


def small_input_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily configure Spark to read files in several input splits per core.

    By default Spark targets one split per core but often creates a few more, which become
    stragglers while the other cores sit idle.
    """
    config_key = "spark.sql.files.minPartitionNum"
    target_splits = _SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    configured_splits = int(spark.conf.get(config_key, None) or 0)
    return settings_changed(
        spark, {config_key: str(max(target_splits, configured_splits))}
    )


def _hash_bucket(key: str) -> Column:
    """Return the hash bucket of the key. Null keys are also assigned a bucket."""
    return F.pmod(F.xxhash64(key), F.lit(_HASH_BUCKETS))


def _cap_size_setting(size: str | None, max_bytes: int) -> str:
    """Cap a size setting such as ``8m`` at ``max_bytes``, defaulting to ``max_bytes`` if unset."""
    number, unit = re.match(
        r"(\d+)([kmgtp]?)", (size or str(max_bytes)).strip().lower()
    ).groups()
    return str(min(int(number) * 1024 ** "bkmgtp".index(unit or "b"), max_bytes))
