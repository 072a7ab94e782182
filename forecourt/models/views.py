"""Export models and temporary view registration for querying all models with SQL."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.models.prices import distinct_price_vectors
from forecourt.schemas import BLEND_SHARES


def prices_export(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Left join the fact table to the station dimension, dropping the blend share columns."""
    prices = fact.drop(*BLEND_SHARES)
    # Each partition has far fewer stations than prices, so use a hash join to avoid sorting prices.
    return prices.join(stations.hint("shuffle_hash"), "station_id", "left").select(
        *prices.columns, *stations.drop("station_id").columns
    )


def stations_export(stations: DataFrame, prices: DataFrame) -> DataFrame:
    """Return every station with its earliest and latest date in ``prices``.

    Given the distinct price vectors, ``max_date`` is the last day the station reported new prices.
    Given the fact table, it is the last day the station reported at all.
    """
    date_ranges = prices.groupBy("station_id").agg(
        F.min("date").alias("min_date"), F.max("date").alias("max_date")
    )
    return stations.join(date_ranges, "station_id", "left")


def publish_views(**views: DataFrame) -> dict[str, DataFrame]:
    """Register each DataFrame as a temporary view and return them keyed by view name."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def publish_staged(staged: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Register staging models as ``stg_<name>`` views."""
    return publish_views(**{f"stg_{name}": df for name, df in staged.items()})


def publish_marts(fact: DataFrame, stations: DataFrame) -> dict[str, DataFrame]:
    """Register the two marts and the three views derived from them."""
    price_vectors = distinct_price_vectors(fact)
    return publish_views(
        prices=fact,
        stations=stations,
        prices_deduped=price_vectors,
        prices_export=prices_export(fact, stations),
        stations_export=stations_export(stations, price_vectors),
    )
