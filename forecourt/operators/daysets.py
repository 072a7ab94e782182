"""Day sets: a bitmask encoding for values that repeat from day to day.

A day set is one row per distinct value and ``month``. Its ``days`` bitmask marks the days on which
the value occurred, with bit 0 for the 1st. Packing is a plain aggregation, so it can run on raw
strings, and downstream parsing, sorting and shuffling process a repeated value once per month.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions import ColumnOrName, as_column
from forecourt.functions.dates import month_start
from forecourt.operators.dedupe import distinct_with_aggregates, ascending_nulls_last
from forecourt.operators.layout import (
    count_rows,
    repartition_by_month,
    repartition_by_keys,
    split_skewed_rows,
    estimate_partitions,
    estimate_partitions_per_month,
)

_SALT_BUCKETS = 256
_MAX_DAYS_IN_MONTH = 31


def pack_days(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group by ``columns`` and ``month``, encoding each group's dates as a ``days`` bitmask."""
    days = F.bit_or(_bit_mask(F.dayofmonth("date") - 1))
    return distinct_with_aggregates(
        df, [*columns, month_start().alias("month")], days=days
    )


def with_each_date(sets: DataFrame, days: str = "days") -> DataFrame:
    """Explode each day set into one row per day, adding a ``date`` column."""
    offsets = F.sequence(_lowest_set_bit(F.col(days)), _highest_set_bit(F.col(days)))
    return (
        sets.withColumn("_offset", F.explode(offsets))
        .filter(F.bit_get(days, "_offset") == 1)
        .withColumn("date", F.date_add("month", "_offset"))
        .drop("_offset")
    )


def unpack_days(sets: DataFrame) -> DataFrame:
    """Decode day sets back into one row per ``date``."""
    return with_each_date(sets).drop("month", "days")


def keep_min_per_day(
    sets: DataFrame, keys: Sequence[str], value_columns: Sequence[str], n_tasks: int = 1
) -> DataFrame:
    """For each key, keep each day only in the set with the lowest values, nulls last.

    A key can have any number of distinct values, so they are first deduplicated in salted groups.
    Each group yields at most 31 rows per month, which bounds the input to the per-key pass. The
    result is partitioned by key into at least ``n_tasks`` partitions, so windows and aggregations
    over a key's history need no further shuffle.
    """
    salted = sets.withColumn(
        "_salt", F.pmod(F.hash(*value_columns), F.lit(_SALT_BUCKETS))
    )
    partitioned = repartition_by_keys(salted, n_tasks, *keys, "_salt", "month")
    candidates = _resolve_overlaps(partitioned, [*keys, "_salt"], value_columns).drop(
        "_salt"
    )
    return _resolve_overlaps(
        repartition_by_keys(candidates, n_tasks, *keys), keys, value_columns
    )


def pack_min_per_day(
    df: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    value_columns: Sequence[str],
    *,
    by_month: bool = False,
) -> DataFrame:
    """Pack daily rows on all columns, ``parse`` the day sets, and apply :func:`keep_min_per_day`.

    An input split of a large table covers a few days and many keys, so map-side aggregation uses a
    lot of memory for little reduction. The rows are therefore first shuffled by the first key into
    small partitions, where the remaining steps run. Only skewed keys with too many rows for one
    task are packed map-side and deduplicated in salted groups.

    ``parse`` produces the remaining key and value columns and must pass unknown columns through.
    With ``by_month``, each output partition holds part of one month instead of full key histories.
    """
    partition_key = keys[0]
    columns = [name for name in df.columns if name != "date"]
    counts = count_rows(df, partition_key)
    if by_month:
        partition_counts = estimate_partitions_per_month(df, counts=counts)
    else:
        partition_counts = {None: estimate_partitions(df, counts=counts)}
    n_tasks = sum(partition_counts.values())
    task_columns = ["task"] if by_month else []

    def repartition(subset: DataFrame) -> DataFrame:
        return (
            repartition_by_month(subset, partition_counts, partition_key)
            if by_month
            else repartition_by_keys(subset, n_tasks, partition_key)
        )

    unskewed, skewed = df, None
    if n_tasks > len(partition_counts):
        unskewed, skewed = split_skewed_rows(df, n_tasks, partition_key, counts=counts)
    sets = pack_days(
        repartition(unskewed.withColumn("month", month_start())),
        [*task_columns, *columns],
    )
    deduped = _resolve_overlaps(parse(sets), [*keys, *task_columns], value_columns)
    if skewed is not None:
        deduped_skewed = keep_min_per_day(
            parse(pack_days(skewed, columns)), keys, value_columns, n_tasks
        )
        deduped = deduped.unionByName(repartition(deduped_skewed))
    return deduped.drop(*task_columns)


def split_into_runs(
    sets: DataFrame, keys: Sequence[str], *, at_gaps: bool = False
) -> DataFrame:
    """Split the output of :func:`keep_min_per_day` into runs wherever a key's value changes.

    Each run is a day set with its first day as ``date``. A key's runs do not overlap in time, so
    they form a series for :mod:`forecourt.operators.series`. With ``at_gaps``, a day with no value
    also ends a run.
    """
    reported_in_month = F.bit_or("days").over(Window.partitionBy(*keys, "month"))
    covered_days = F.lit(2**_MAX_DAYS_IN_MONTH - 1) if at_gaps else reported_in_month
    days, other_days = F.col("days"), F.col("_others")
    # Add 1 at the bit for the 1st and after each day with a different value. The carry propagates
    # through unreported days and sets the bit of the next reported day.
    unreported_days = F.bitwise_not(days.bitwiseOR(other_days))
    run_starts = (2 * other_days + 1 + unreported_days).bitwiseAND(days)
    earlier_days = _bit_mask(F.datediff("date", "month")) - 1
    return (
        sets.withColumn("_others", _subtract_days(covered_days, days))
        .withColumn("_starts", run_starts)
        .transform(with_each_date, "_starts")
        .withColumn(
            "days",
            _subtract_days(days, earlier_days).bitwiseAND(
                _mask_before_first_day(_subtract_days(other_days, earlier_days))
            ),
        )
        .drop("_others", "_starts")
    )


def day_count(days: ColumnOrName = "days") -> Column:
    """Return the number of days in a day set."""
    return F.bit_count(days).cast("bigint")


def first_day(days: ColumnOrName = "days") -> Column:
    """Return the earliest date in a non-empty day set."""
    return F.date_add("month", _lowest_set_bit(as_column(days)))


def last_day(days: ColumnOrName = "days") -> Column:
    """Return the latest date in a day set, or null if it is empty."""
    return F.date_add("month", _highest_set_bit(as_column(days)))


def days_before(cutoff_date: ColumnOrName) -> Column:
    """Mask ``days`` to the days before ``cutoff_date``, which must not precede ``month``."""
    n_days = F.least(F.datediff(cutoff_date, "month"), F.lit(_MAX_DAYS_IN_MONTH))
    return F.col("days").bitwiseAND(_bit_mask(n_days) - 1)


def _resolve_overlaps(
    sets: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*keys, "month")
        .orderBy(*ascending_nulls_last(value_columns))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assigned_days = F.coalesce(F.bit_or("days").over(preceding_window), F.lit(0))
    return sets.withColumn("days", _subtract_days(F.col("days"), assigned_days)).filter(
        F.col("days") != 0
    )


def _bit_mask(offset: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)


def _subtract_days(days: Column, other_days: Column) -> Column:
    return days.bitwiseAND(F.bitwise_not(other_days))


def _mask_before_first_day(days: Column) -> Column:
    """Return a mask of the days before the set's first day, or of all days if it is empty."""
    return _subtract_days(days - 1, days)


def _lowest_set_bit(days: Column) -> Column:
    return F.bit_count(_mask_before_first_day(days))


def _highest_set_bit(days: Column) -> Column:
    # Add 0.5 so floating-point error cannot put log2 of a power of two just below its exponent.
    return F.when(days != 0, F.log2(days + 0.5).cast("int"))
