"""Exact ranks and quantiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions import ColumnOrName
from forecourt.operators.layout import repartition_by_range, estimate_partitions
from forecourt.sources.scratch import cached, materialize

_BANDS_PER_LOG_UNIT = 256


def magnitude_band(value: str) -> Column:
    """Bucket non-negative numbers into log-scale bands: about 0.4% wide, under 25,000 in total."""
    return F.floor(F.log1p(F.col(value).cast("double")) * _BANDS_PER_LOG_UNIT)


def with_running_count(
    df: DataFrame,
    keys: Sequence[str],
    band: Column,
    order: Sequence[ColumnOrName],
    weight: Column,
) -> DataFrame:
    """Add each group's cumulative weight as ``running_count`` and its total as ``group_count``.

    The cumulative weight includes the current row. ``band`` must be non-decreasing along ``order``.
    Each band is summed in its own window partition and then offset by the preceding bands, so the
    only window over a whole group processes one row per band.
    """
    # Structs compare their null fields as equal, which makes the join below null-safe.
    banded = df.withColumn("_slice", F.struct(*keys, band.alias("_band")))
    group_window = Window.partitionBy(*(F.col("_slice")[key] for key in keys))
    cumulative_weight = F.sum("_weight").over(group_window.orderBy("_slice._band"))
    offsets = (
        banded.groupBy("_slice")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            "_slice",
            (cumulative_weight - F.col("_weight")).alias("_offset"),
            F.sum("_weight").over(group_window).alias("group_count"),
        )
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        banded.join(offsets, "_slice")
        .withColumn(
            "running_count", F.col("_offset") + F.sum(weight).over(running_window)
        )
        .drop("_slice", "_offset")
    )


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the ``count`` of each value per group, materialized for reuse."""
    return materialize(df.groupBy(*keys, value).count())


def exact_percentiles(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    band: Column,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute ``group_count`` and the named percentiles per group from :func:`value_counts` output.

    Percentile ``p`` is the value at rank ``ceil(p * group_count / 100)`` (nearest-rank method), so
    50 gives the lower median. See :func:`with_running_count` for ``band``.
    """
    running_counts = with_running_count(counts, keys, band, [value], F.col("count"))

    def compute_percentile(percent: int) -> Column:
        meets_threshold = F.col("running_count") * 100 >= F.col("group_count") * percent
        return F.min(F.when(meets_threshold, F.col(value)))

    return running_counts.groupBy(*keys, "group_count").agg(
        *(
            compute_percentile(percent).alias(name)
            for name, percent in percentiles.items()
        )
    )


def with_global_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Number all rows from 1 in the given order without moving them to a single partition.

    The rows are range partitioned, sorted and materialized, which fixes the sampled range bounds.
    A row's number is its position in its partition plus the row count of all preceding partitions.
    """
    position_columns = {
        "_range": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    # Cache the input because it is read three times: to count, to sample range bounds and to sort.
    with cached(df):
        sorted_df = repartition_by_range(
            df, estimate_partitions(df), *order
        ).sortWithinPartitions(*order)
        indexed = materialize(sorted_df.withColumns(position_columns))
    partition_stats = indexed.groupBy("_range").agg(
        F.count("*").alias("_size"), F.max("_id").alias("_last")
    )
    # One row per shuffle partition regardless of data size, so it is safe to sort and broadcast.
    last_row_number = F.sum("_size").over(Window.orderBy("_range"))
    offsets = partition_stats.select(
        "_range", (last_row_number - F.col("_last")).alias("_shift")
    )
    return indexed.join(F.broadcast(offsets), "_range").select(
        (F.col("_id") + F.col("_shift")).alias(name), *df.columns
    )
