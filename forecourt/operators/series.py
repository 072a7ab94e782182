"""Operators on daily time series: DataFrames that are unique by key columns and ``date``.

This uniqueness protects the window functions from skew. However many raw rows a key has, its
series has at most one row per calendar day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def window_by_date(keys: Sequence[str], date_col: str = "date") -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ascending date."""
    return Window.partitionBy(*keys).orderBy(date_col)


def is_run_start(keys: Sequence[str], values: Column) -> Column:
    """Flag each key's first row and any row whose ``values`` struct differs from the previous."""
    return ~values.eqNullSafe(F.lag(values).over(window_by_date(keys)))


def change_points(
    series: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the rows where the values change, each valid until the next change.

    ``date`` becomes ``valid_from``. ``valid_to`` is exclusive, and null for a key's last row.
    """
    return (
        series.withColumn("_starts", is_run_start(keys, F.struct(*value_cols)))
        .filter("_starts")
        .withColumn("valid_to", F.lead("date").over(window_by_date(keys)))
        .withColumnRenamed("date", "valid_from")
        .drop("_starts")
    )


def collapse_runs(
    series: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    *aggregates: Column
) -> DataFrame:
    """Collapse consecutive rows with equal values into one row per run, ignoring date gaps.

    Each output row has the keys and values, ``first_date``, the ``aggregates`` over the run, and
    ``superseded_on``: the first date of the key's next run, if there is one.
    """
    cumulative = window_by_date(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Pack the values into a struct so the windows do not decode them field by field.
    return (
        series.withColumn("_values", F.struct(*value_cols))
        .withColumn(
            "_start", F.when(is_run_start(keys, F.col("_values")), F.col("date"))
        )
        .withColumn("first_date", F.max("_start").over(cumulative))
        .groupBy(*keys, "first_date")
        .agg(*aggregates, F.any_value("_values").alias("_values"))
        .withColumn(
            "superseded_on",
            F.lead("first_date").over(window_by_date(keys, "first_date")),
        )
        .select("*", "_values.*")
        .drop("_values")
    )


def as_of_join(
    requests: DataFrame, series: DataFrame, keys: Sequence[str], matched_date_col: str
) -> DataFrame:
    """For each distinct requested key and date, return the latest series row on or before it.

    ``matched_date_col`` holds that row's date. With no match, it and the values are null.
    Both sides are unioned into one sorted timeline to avoid joining a request to every earlier row.
    """
    value_cols = [name for name in series.columns if name not in (*keys, "date")]
    observations = series.select(
        *keys,
        "date",
        F.struct(F.col("date").alias(matched_date_col), *value_cols).alias("_row")
    )
    timeline = observations.unionByName(
        requests.select(*keys, "date").distinct(), allowMissingColumns=True
    ).withColumn("_is_request", F.isnull("_row"))
    cumulative = (
        Window.partitionBy(*keys)
        .orderBy("date", "_is_request")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn("_row", F.last("_row", ignorenulls=True).over(cumulative))
        .filter("_is_request")
        .select(*keys, "date", "_row.*")
    )
