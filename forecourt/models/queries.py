"""Queries that compute the models from the tables in a data directory without persisting them."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.models import history, prices, staging, stations, views
from forecourt.operators.daysets import unpack_days
from forecourt.operators.layout import small_shuffle_partitions
from forecourt.sources.inputs import read_lookups, read_raw_prices, read_snapshots
from forecourt.sources.landed import decode_prices


def stage_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and clean all raw price rows and publish them as the view ``stg_prices``."""
    views.publish_staged(
        {"prices": staging.stage_prices(read_raw_prices(spark, data_dir))}
    )
    return spark.table("stg_prices")


def stage_prices_timestamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged prices with dates as midnight UTC timestamps. Surrogate keys are unchanged."""
    return staging.with_timestamps(
        staging.stage_prices(read_raw_prices(spark, data_dir))
    )


def stage_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and clean the three geography lookups and publish each as a view ``stg_<list>``."""
    staged = staging.stage_lookups(read_lookups(spark, data_dir))
    views.publish_staged(staged)
    return staging.stack_lookups(staged)


def distinct_price_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each station's distinct price vectors as the view ``prices_deduped``."""
    fact = prices.price_fact(read_raw_prices(spark, data_dir))
    views.publish_views(prices_deduped=prices.distinct_price_vectors(fact))
    return spark.table("prices_deduped")


def island_group_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row's global and per-price-vector row numbers, and their difference."""
    fact = prices.price_fact(read_raw_prices(spark, data_dir), by_station=True)
    # With more than 200 shuffle partitions, each map task buffers its entire input split.
    with small_shuffle_partitions(spark, n_tasks=1):
        return prices.island_group_ids(fact)


def prices_long_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices in long format, with one row per station, day and fuel sold."""
    fuel_sets = prices.unpivot_fuels(
        prices.price_sets(read_raw_prices(spark, data_dir))
    )
    return unpack_days(fuel_sets).select("date", "station_id", "fuel", "price")


def forward_fill_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward fill the change-only history to get each station's prices for every calendar day."""
    price_sets = prices.price_sets(read_raw_prices(spark, data_dir))
    return history.forward_fill(history.price_runs(price_sets))


def price_as_of(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Return the latest loaded prices as of each station and day in the landed documents."""
    requests = staging.filter_valid_station_ids(
        decode_prices(read_snapshots(spark, landing_dir or data_dir))
    )
    return history.prices_as_of(
        requests, prices.price_sets(read_raw_prices(spark, data_dir))
    )


def station_dimension_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current station dimension from each station's latest row."""
    raw = read_raw_prices(spark, data_dir)
    return stations.current_stations(raw, read_lookups(spark, data_dir))


def station_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each station's attributes with its validity period."""
    return stations.attribute_history(read_raw_prices(spark, data_dir))
