"""Fuel price levels by geography.

``prices`` are rows of ``models.prices.fuel_prices``, and ``places`` are rows of
``models.stations.get_latest_place_ids`` with the ids that a report groups by.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import month_start
from forecourt.functions.numbers import mean_as_double
from forecourt.models.stations import with_place_names
from forecourt.operators.daysets import with_each_date
from forecourt.operators.layout import repartition_by_keys
from forecourt.schemas import PLACE_IDS
from forecourt.sources.scratch import materialize

_STATIONS_PER_HEAT = 2000


def daily_province_prices(
    prices: DataFrame, places: DataFrame, provinces: DataFrame
) -> DataFrame:
    """Compute the count, range and mean of each fuel's prices per day and province."""
    keys = ["date", "province_id", "fuel"]
    aggregations = {
        "n_stations": F.count("*"),
        "min_price": F.min("price"),
        "max_price": F.max("price"),
        "mean_price": mean_as_double("price"),
    }
    summary = (
        prices.join(places, "station_id")
        .groupBy(*keys)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    enriched = with_place_names(summary, {"provinces": provinces})
    return enriched.select(*keys, "province_name", *aggregations)


def monthly_geography_rollup(prices: DataFrame, places: DataFrame) -> DataFrame:
    """Roll up each fuel's monthly mean price by municipality, province, region and country."""
    # Pre-aggregate by station so the four grouping sets expand few rows and need no distinct count.
    station_months = prices.groupBy(
        "station_id", month_start().alias("month"), "fuel"
    ).agg(
        F.count("*").alias("count"), F.sum(F.col("price").cast("double")).alias("total")
    )
    grouping_sets = [
        ["month", "fuel", *PLACE_IDS[:depth]] for depth in range(len(PLACE_IDS) + 1)
    ]
    level = (
        F.when(F.grouping("region_id") == 1, "country")
        .when(F.grouping("province_id") == 1, "region")
        .when(F.grouping("municipality_id") == 1, "province")
        .otherwise("municipality")
    )
    return (
        station_months.join(places, "station_id")
        .groupingSets(grouping_sets, "month", "fuel", *PLACE_IDS)
        .agg(
            level.alias("level"),
            F.sum("count").alias("n_prices"),
            F.count("*").alias("n_stations"),
            (F.sum("total") / F.sum("count")).alias("mean_price"),
        )
        .select(
            "month", "fuel", "level", *PLACE_IDS, "n_prices", "n_stations", "mean_price"
        )
    )


def cheapest_stations(
    day_sets: DataFrame, places: DataFrame, n: int = 3, n_tasks: int = 1
) -> DataFrame:
    """Return the ``n`` cheapest stations per day, municipality and fuel; ties go to the lower id.

    ``day_sets`` are rows of ``models.prices.fuel_sets``. They are exploded to daily rows only in
    the ranking tasks, of which there are at least ``n_tasks``. To avoid skew, a large city is
    ranked in several hash buckets; only each bucket's top ``n`` and station count are shuffled as
    daily rows.
    """

    def select_top_n(prices: DataFrame, *partition_cols: str) -> DataFrame:
        rank_window = Window.partitionBy(*partition_cols).orderBy("price", "station_id")
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window_cols = {
            "price_rank": F.row_number().over(rank_window).cast("bigint"),
            "n_stations": F.sum("counts_for").over(full_window),
        }
        return prices.withColumns(window_cols).filter(F.col("price_rank") <= n)

    bucket_keys = ["municipality_id", "heat", "fuel", "month"]
    bucketed = repartition_by_keys(
        day_sets.join(_with_station_buckets(places), "station_id"),
        n_tasks,
        *bucket_keys
    )
    bucket_top_n = select_top_n(
        with_each_date(bucketed).withColumn("counts_for", F.lit(1)),
        *bucket_keys,
        "date"
    )
    bucket_size = F.when(F.col("price_rank") == 1, F.col("n_stations"))
    keys = ["municipality_id", "fuel", "date"]
    candidates = repartition_by_keys(
        bucket_top_n.withColumn("counts_for", bucket_size), n_tasks, *keys
    )
    return select_top_n(candidates, *keys).select(
        "date",
        "municipality_id",
        "fuel",
        "price_rank",
        "station_id",
        "price",
        "n_stations",
    )


def _with_station_buckets(places: DataFrame) -> DataFrame:
    """Assign each station that has a municipality to a hash bucket (``heat``) of bounded size."""
    stations = materialize(places.dropna(subset="municipality_id"))
    bucket = F.pmod(F.hash("station_id"), F.ceil(F.col("count") / _STATIONS_PER_HEAT))
    with_counts = stations.join(
        stations.groupBy("municipality_id").count(), "municipality_id"
    )
    return with_counts.select("station_id", "municipality_id", bucket.alias("heat"))
