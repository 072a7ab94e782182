"""Estimate station price levels and predict expected prices from brand and location."""

from collections.abc import Callable

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.analytics.brands import brand_key
from forecourt.functions.numbers import clamp, mean_as_double
from forecourt.functions.text import label
from forecourt.models.prices import PLAUSIBLE_DIESEL_RANGE
from forecourt.models.staging import filter_valid_station_ids
from forecourt.models.stations import get_latest_place_ids, distinct_station_records
from forecourt.operators.dedupe import first_per_key
from forecourt.operators.fixed_effects import fit_unit_levels
from forecourt.schemas import PLACE_IDS
from forecourt.sources.scratch import materialize

PROFILE_FEATURES = ("brand", "sender", *PLACE_IDS)

# Shrink each coefficient towards zero, as if adding this many stations with a zero premium.
_SHRINKAGE_STATIONS = 2.0
_MAX_ITERATIONS = 30
_DECIMALS = 6


def estimate_station_levels(prices: DataFrame) -> DataFrame:
    """Estimate each station's price level, controlling for date fixed effects.

    Unlike a simple mean, this is not biased by whether the station reported during periods of
    high or low market prices.
    """
    return fit_unit_levels(prices, "station_id", "price").withColumnsRenamed(
        {"count": "n_prices", "mean": "mean_price", "level": "price_level"}
    )


def get_latest_station_profiles(raw_df: DataFrame) -> DataFrame:
    """Return each station's latest known :data:`PROFILE_FEATURES`, using no measure columns."""
    station_records = filter_valid_station_ids(
        distinct_station_records(raw_df, ["name", "sender"])
    ).withColumns({"name": label("name"), "sender": label("sender")})
    order_by = [F.isnull("name"), F.isnull("sender"), F.desc("date"), "name", "sender"]
    return (
        first_per_key(station_records, ["station_id"], order_by)
        .select("station_id", brand_key(F.col("name")).alias("brand"), "sender")
        .join(get_latest_place_ids(raw_df, *PLACE_IDS), "station_id")
    )


def predict_held_out_prices(
    prices: DataFrame, profiles: DataFrame, is_held_out: Callable[[Column], Column]
) -> DataFrame:
    """Return actual and expected prices for held-out stations, training on the other stations.

    The expected price is the daily mean plus a brand and location premium, fitted by ridge
    regression on one row per station. Null or unseen brands and locations add no premium.
    """
    prices = materialize(prices)
    held_out = is_held_out(F.col("station_id"))
    train_df = prices.filter(~held_out)
    # One row per calendar day, so it is small enough to broadcast.
    daily_means = F.broadcast(
        train_df.groupBy("date").agg(mean_as_double("price").alias("market"))
    )
    premiums = (
        train_df.join(daily_means, "date")
        .groupBy("station_id")
        .agg(F.avg(F.col("price").cast("double") - F.col("market")).alias("label"))
    )
    predictions = _predict_premiums(
        materialize(profiles.join(premiums, "station_id", "left"))
    )
    # Dates with no training prices fall back to the overall mean, then the plausible midpoint.
    fallbacks = train_df.agg(mean_as_double("price")).scalar(), F.lit(
        sum(PLAUSIBLE_DIESEL_RANGE) / 2
    )
    expected = F.coalesce("market", *fallbacks) + F.col("prediction")
    return (
        prices.filter(held_out)
        .join(daily_means, "date", "left")
        .join(predictions, "station_id")
        .select(
            "station_id",
            "date",
            F.col("price").alias("actual_price"),
            F.round(clamp(expected, *PLAUSIBLE_DIESEL_RANGE), _DECIMALS).alias(
                "expected_price"
            ),
        )
    )


def _predict_premiums(stations: DataFrame) -> DataFrame:
    """Return a premium ``prediction`` for every station, training on those with a ``label``."""
    # Feature hashing keeps the model size fixed regardless of brand and location cardinality.
    feature_cols = list(PROFILE_FEATURES)
    hasher = FeatureHasher(
        inputCols=feature_cols, categoricalCols=feature_cols, outputCol="features"
    )
    stations = hasher.transform(stations)
    train_df = stations.filter(F.isnotnull("label"))
    n_stations, label_stddev = train_df.agg(
        F.count("*"), F.stddev_samp("label")
    ).first()
    if not label_stddev:
        return stations.select("station_id", F.lit(0.0).alias("prediction"))
    # Rescale the penalty: Spark weighs it against the mean loss and divides it by the label stddev.
    ridge = LinearRegression(
        regParam=_SHRINKAGE_STATIONS * label_stddev / n_stations,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    return ridge.fit(train_df).transform(stations).select("station_id", "prediction")
