"""Cluster stations by pricing behaviour: change frequency, regularity and relative price."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import iso_weekday
from forecourt.functions.numbers import mean_as_double
from forecourt.models.history import with_previous_price
from forecourt.sources.scratch import materialize

BEHAVIOUR_FEATURES = ("change_rate", "weekday_share", "price_ratio")

# Variation below this threshold is rounding noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12
_MAX_ITERATIONS = 100
# K-means converges once no centroid moves more than this many standard deviations.
_TOLERANCE = 0.005


def build_behaviour_features(prices: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Compute :data:`BEHAVIOUR_FEATURES` for stations with at least ``min_pairs`` price pairs.

    A pair is two prices on consecutive days. ``change_rate`` is the fraction of pairs that differ,
    ``weekday_share`` is the fraction of those changes on the weekday with the most changes, and
    ``price_ratio`` is the mean ratio of the station's price to the daily market mean.
    """
    # One row per calendar day, so it is small enough to broadcast.
    daily_means = F.broadcast(
        prices.groupBy("date").agg(mean_as_double("price").alias("market"))
    )
    is_consecutive = F.datediff("date", "previous_date") == 1
    weekday_stats = (
        with_previous_price(prices, ["station_id"])
        .join(daily_means, "date")
        .groupBy("station_id", iso_weekday("date"))
        .agg(
            F.count("*").alias("prices"),
            F.sum(F.col("new_price").cast("double") / F.col("market")).alias("ratios"),
            F.count_if(is_consecutive).alias("pairs"),
            F.count_if(
                is_consecutive & (F.col("new_price") != F.col("old_price"))
            ).alias("changes"),
        )
    )
    top_weekday_share = F.try_divide(F.max("changes"), F.sum("changes"))
    return (
        weekday_stats.groupBy("station_id")
        .agg(
            F.sum("pairs").alias("n_pairs"),
            F.try_divide(F.sum("changes"), F.sum("pairs")).alias("change_rate"),
            F.coalesce(top_weekday_share, F.lit(0.0)).alias("weekday_share"),
            (F.sum("ratios") / F.sum("prices")).alias("price_ratio"),
        )
        .filter(F.col("n_pairs") >= min_pairs)
        .drop("n_pairs")
    )


def cluster_stations(features_df: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """Add ``cluster_id`` using k-means on standardised features, in ascending change rate order."""
    features_df = materialize(features_df)
    if features_df.isEmpty():
        return features_df.withColumn("cluster_id", F.lit(0).cast("bigint"))
    scaled_df = features_df.withColumn(
        "features", array_to_vector(_standardise_features(features_df))
    )
    model = KMeans(k=k, seed=seed, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE).fit(
        scaled_df
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    centroid_ranks = F.lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    cluster_id = F.get(centroid_ranks, "prediction").cast("bigint")
    return model.transform(scaled_df).select(
        *features_df.columns, cluster_id.alias("cluster_id")
    )


def _standardise_features(df: DataFrame) -> Column:
    """Return each row's features as an array of z-scores."""
    stats = df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in BEHAVIOUR_FEATURES)
    ).first()
    return F.array(
        [
            (F.col(name) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
            for name, (mean, stddev) in zip(BEHAVIOUR_FEATURES, stats, strict=True)
        ]
    )
