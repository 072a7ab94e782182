"""Queries that train the price models and run them on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.learning import behaviour, next_day, price_levels
from forecourt.models.prices import diesel_prices, is_plausible_diesel
from forecourt.operators.layout import estimate_partitions
from forecourt.sources.inputs import read_raw_prices

TRAINING_CUTOFF = date(2025, 3, 1)
HOLD_OUT_EVERY = 5


def forecast_next_day_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each diesel price from the training cutoff onwards with its day-ahead forecast."""
    n_partitions = estimate_partitions(read_raw_prices(spark, data_dir))
    return next_day.forecast_prices(
        _plausible_prices(spark, data_dir), TRAINING_CUTOFF, n_partitions
    )


def predict_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diesel price change labels and probabilities from the training cutoff onwards."""
    raw_df = read_raw_prices(spark, data_dir)
    return next_day.predict_changes(
        diesel_prices(raw_df), TRAINING_CUTOFF, estimate_partitions(raw_df)
    )


def expected_station_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out every fifth station id and return its actual and predicted diesel prices."""
    return price_levels.predict_held_out_prices(
        _plausible_prices(spark, data_dir),
        price_levels.get_latest_station_profiles(read_raw_prices(spark, data_dir)),
        is_held_out=lambda station_id: station_id % HOLD_OUT_EVERY == 0,
    )


def station_and_day_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's diesel price level, controlling for market-wide daily effects."""
    return price_levels.estimate_station_levels(_plausible_prices(spark, data_dir))


def cluster_pricing_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into five clusters by diesel pricing behaviour."""
    features_df = behaviour.build_behaviour_features(_plausible_prices(spark, data_dir))
    return behaviour.cluster_stations(features_df)


def _plausible_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return diesel_prices(read_raw_prices(spark, data_dir), is_plausible_diesel)
