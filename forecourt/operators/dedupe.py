"""Deduplication and top-N-per-key operators.

Spark plans a filter on ``row_number`` as a window group limit on both sides of the shuffle. Each
map task therefore shuffles at most ``n`` rows per key, regardless of the number of duplicates.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions import ColumnOrName


def distinct_with_aggregates(
    df: DataFrame, columns: Sequence[ColumnOrName], **aggregates: Column
) -> DataFrame:
    """Group by ``columns`` and compute the named aggregates, which must never be null.

    Use this to deduplicate raw strings before parsing them. The null filter drops no rows, but
    keeps parsing out of the aggregation's generated code, which Spark cannot split into small
    methods.
    """
    aggregated = df.groupBy(*columns).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return aggregated.dropna(subset=list(aggregates))


def ascending_nulls_last(columns: Iterable[str]) -> list[Column]:
    """Return ascending sort expressions for the columns, with nulls last."""
    return [F.asc_nulls_last(name) for name in columns]


def top_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    n: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked from 1 in ``rank_column``. Null is a valid key."""
    ranked = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_column) <= n).withColumn(
        rank_column, F.col(rank_column).cast("bigint")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key. Deterministic if no two distinct rows tie on ``order``."""
    return top_per_key(df, keys, order, 1, "_rank").drop("_rank")


def merge_by_key(
    existing: DataFrame | None,
    incoming: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[Column] = (),
) -> DataFrame:
    """Upsert by key, keeping the first row by ``precedence`` and preferring incoming on ties."""
    combined = incoming.withColumn("_is_stored", F.lit(False))
    if existing is not None:
        combined = combined.unionByName(existing.withColumn("_is_stored", F.lit(True)))
    return first_per_key(combined, keys, [*precedence, "_is_stored"]).drop("_is_stored")
