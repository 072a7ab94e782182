"""Set operations on DataFrames."""

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions import ColumnOrName


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def distinct_dates(df: DataFrame, date_col: ColumnOrName) -> list[date]:
    """Collect the distinct dates in ascending order. Low cardinality keeps the result small."""
    return sorted(day for (day,) in df.select(date_col).distinct().collect())


def compare_relations(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows of both sides, flagged with ``in_left`` and ``in_right``.

    The comparison is null-safe. A single aggregation replaces an INTERSECT and two EXCEPTs.
    """
    combined = left.withColumn("_is_left", F.lit(True)).unionByName(
        right.withColumn("_is_left", F.lit(False))
    )
    return combined.groupBy(*left.columns).agg(
        F.bool_or("_is_left").alias("in_left"),
        F.bool_or(~F.col("_is_left")).alias("in_right"),
    )
