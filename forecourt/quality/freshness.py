"""Freshness reports comparing the marts with the latest source data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import is_in_dates, month_start
from forecourt.functions.numbers import readable_id
from forecourt.models.staging import cast_measures
from forecourt.operators.dedupe import first_per_key, ascending_nulls_last
from forecourt.operators.sets import distinct_dates, union_all
from forecourt.schemas import MEASURES, STATION_ATTRIBUTES


def pending_fact_changes(loaded: DataFrame, landed: DataFrame) -> DataFrame:
    """Report, per month, how loading the landed rows and refreshing would change the fact table.

    An incremental run skips months outside its window, even if they have late-arriving rows.
    Each landed date and station id pair counts as ``n_added``, ``n_changed`` or ``n_unchanged``.
    ``n_malformed`` counts those among them that would fail the refresh.
    """
    keys = ["station_id", "date"]
    loaded = loaded.filter(is_in_dates("date", distinct_dates(landed, "date")))
    combined = union_all(
        df.select(*keys, F.lit(is_landed).alias("is_landed"), *cast_measures())
        for df, is_landed in ((loaded, False), (landed, True))
    )
    # Each side is deduplicated to one row per key before this window compares them.
    key_window = Window.partitionBy(*keys)
    is_top_ranked = (
        F.row_number().over(
            key_window.orderBy(*ascending_nulls_last(MEASURES), "is_landed")
        )
        == 1
    )
    is_malformed = F.isnotnull("station_id") & readable_id("station_id").isNull()
    return (
        first_per_key(combined, [*keys, "is_landed"], ascending_nulls_last(MEASURES))
        .withColumns(
            {"is_new": F.count("*").over(key_window) == 1, "wins": is_top_ranked}
        )
        .filter("is_landed")
        .groupBy(month_start().alias("month"))
        .agg(
            F.count_if("is_new").alias("n_added"),
            F.count_if(F.col("wins") & ~F.col("is_new")).alias("n_changed"),
            F.count_if(~F.col("wins")).alias("n_unchanged"),
            F.count_if(is_malformed).alias("n_malformed"),
        )
    )


def find_outdated_attributes(dimension: DataFrame, current: DataFrame) -> DataFrame:
    """Find each station ``attribute`` whose dimension value differs from the source on ``as_of``.

    ``current`` is the output of ``models.stations.current_stations``.
    """
    changed_attributes = [
        F.when(~F.col(f"stored.{name}").eqNullSafe(F.col(f"current.{name}")), name)
        for name in STATION_ATTRIBUTES
    ]
    attribute = F.explode(F.array_compact(F.array(*changed_attributes))).alias(
        "attribute"
    )
    joined = dimension.alias("stored").join(current.alias("current"), "station_id")
    return joined.select("station_id", attribute, "as_of")
