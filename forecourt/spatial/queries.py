"""Spatial report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.models.prices import diesel_prices
from forecourt.models.stations import get_latest_positions
from forecourt.sources.inputs import read_raw_prices
from forecourt.spatial import competition, followers, sites


def nearest_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's three nearest neighbours within 5 km."""
    return competition.nearest_competitors(
        get_latest_positions(read_raw_prices(spark, data_dir))
    )


def local_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's monthly diesel price with those of stations within 2 km."""
    raw = read_raw_prices(spark, data_dir)
    return competition.local_price_comparison(
        diesel_prices(raw), get_latest_positions(raw)
    )


def local_market_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return local markets as connected components, linking stations at most 1 km apart."""
    return competition.local_markets(
        get_latest_positions(read_raw_prices(spark, data_dir))
    )


def price_follower_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs within 1 km where one station follows the other's diesel moves a day later."""
    raw = read_raw_prices(spark, data_dir)
    return followers.follower_pairs(diesel_prices(raw), get_latest_positions(raw))


def link_reregistered_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link station ids that refer to the same physical site."""
    return sites.link_sites(read_raw_prices(spark, data_dir))
