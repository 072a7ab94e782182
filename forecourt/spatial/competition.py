"""Local competition analysis: nearest competitors, markets and price comparisons.

``positions`` is the output of ``models.stations.get_latest_positions``, and ``prices`` is the
output of ``models.prices.diesel_prices``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import month_start
from forecourt.functions.numbers import mean_as_double, magnitude_bucket
from forecourt.operators.dedupe import top_per_key
from forecourt.operators.proximity import (
    single_linkage_clusters,
    find_nearest_neighbours,
    build_neighbourhoods,
)
from forecourt.operators.skew import salted_join
from forecourt.sources.scratch import materialize


def nearest_competitors(
    positions: DataFrame, k: int = 3, radius_km: float = 5
) -> DataFrame:
    """Return each station's ``k`` nearest neighbours within the radius."""
    return find_nearest_neighbours(positions, k, radius_km).select(
        F.col("id").alias("station_id"),
        F.col("rank").alias("distance_rank"),
        F.col("neighbour_id").alias("competitor_id"),
        "distance_km",
    )


def local_markets(positions: DataFrame, radius_km: float = 1) -> DataFrame:
    """Assign stations to markets by single-linkage clustering, with the radius as threshold."""
    members = materialize(
        single_linkage_clusters(positions, radius_km).toDF("station_id", "market_id")
    )
    sizes = members.groupBy("market_id").agg(F.count("*").alias("n_stations"))
    return salted_join(
        members, sizes, "market_id", spread_by="station_id", size="n_stations"
    )


def local_price_comparison(
    prices: DataFrame, positions: DataFrame, radius_km: float = 2
) -> DataFrame:
    """Compare each station's monthly mean price to the mean and min of its neighbours' means."""
    neighbourhoods = build_neighbourhoods(positions, radius_km)
    station_months = prices.groupBy(
        F.col("station_id").alias("id"), month_start().alias("month")
    )
    means = materialize(station_months.agg(mean_as_double("price").alias("mean_price")))
    block_stats = _block_summaries(neighbourhoods.members.join(means, "id"))
    # Every station is in its own neighbourhood, so exclude its contribution from each aggregate.
    n_neighbours = F.sum("size") - 1
    is_same_bucket = F.col("class") == magnitude_bucket("mean_price")
    other_buckets_sum = F.zeroifnull(F.sum(F.when(~is_same_bucket, F.col("total"))))
    neighbour_sum = (
        F.sum(F.when(is_same_bucket, F.col("total")))
        - F.col("mean_price")
        + other_buckets_sum
    )
    is_cheapest = F.col("cheapest_id") == F.col("id")
    min_excluding_self = F.when(is_cheapest, F.col("second_least")).otherwise(
        F.col("least")
    )
    return (
        neighbourhoods.reaches.join(means, "id")
        .join(block_stats, ["block", "month"])
        .groupBy(F.col("id").alias("station_id"), "month", "mean_price")
        .agg(
            n_neighbours.alias("n_neighbours"),
            F.try_divide(neighbour_sum, n_neighbours).alias("neighbour_mean"),
            F.min(min_excluding_self).alias("neighbour_min"),
        )
    )


def _block_summaries(member_means: DataFrame) -> DataFrame:
    """Return count, sum, two lowest means and cheapest id per block, month and magnitude bucket."""
    keys = ["block", "month", "class"]
    member_means = member_means.withColumn("class", magnitude_bucket("mean_price"))
    totals = member_means.groupBy(*keys).agg(
        F.count("*").alias("size"), F.sum("mean_price").alias("total")
    )
    cheapest = (
        top_per_key(member_means, keys, ["mean_price", "id"], 2)
        .groupBy(*keys)
        .agg(
            F.min_by("id", "rank").alias("cheapest_id"),
            F.min("mean_price").alias("least"),
            F.min(F.when(F.col("rank") == 2, F.col("mean_price"))).alias(
                "second_least"
            ),
        )
    )
    return totals.join(cheapest, keys)
