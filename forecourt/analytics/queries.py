"""Market report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.analytics import brands, distributions, levels, movements, network
from forecourt.models.prices import (
    DIESEL,
    PETROL,
    diesel_prices,
    fuel_prices,
    fuel_sets,
    fuel_price_segments,
    lowest_prices,
    price_sets,
)
from forecourt.models.stations import get_latest_place_ids
from forecourt.operators.daysets import unpack_days
from forecourt.operators.layout import estimate_partitions
from forecourt.schemas import PLACE_IDS
from forecourt.sources.inputs import read_lookup, read_raw_prices
from forecourt.sources.scratch import materialize


def daily_province_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily price level and range per province and fuel."""
    raw = read_raw_prices(spark, data_dir)
    provinces = read_lookup(spark, data_dir, "provinces")
    places = get_latest_place_ids(raw, "province_id")
    return levels.daily_province_prices(fuel_prices(raw), places, provinces)


def monthly_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly mean prices per fuel at municipality, province, region and country level."""
    raw = read_raw_prices(spark, data_dir)
    return levels.monthly_geography_rollup(
        fuel_prices(raw), get_latest_place_ids(raw, *PLACE_IDS)
    )


def cheapest_stations_per_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three cheapest stations per day, municipality and fuel."""
    raw = read_raw_prices(spark, data_dir)
    places = get_latest_place_ids(raw, "municipality_id")
    return levels.cheapest_stations(
        fuel_sets(raw), places, n_tasks=estimate_partitions(raw)
    )


def monthly_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact monthly price percentiles for each fuel."""
    return distributions.monthly_percentiles(
        fuel_prices(read_raw_prices(spark, data_dir))
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outliers against the daily median price, such as a misplaced decimal comma."""
    segments = materialize(fuel_price_segments(read_raw_prices(spark, data_dir)))
    return distributions.price_outliers(unpack_days(segments))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price quantiles per province and fuel over the full history. The results are exact."""
    raw = read_raw_prices(spark, data_dir)
    places = get_latest_place_ids(raw, "province_id")
    return distributions.province_quantiles(fuel_prices(raw), places)


def frequent_price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent price points for each fuel."""
    return distributions.frequent_price_points(
        fuel_prices(read_raw_prices(spark, data_dir))
    )


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price change per station and fuel."""
    return movements.price_changes(
        fuel_price_segments(read_raw_prices(spark, data_dir))
    )


def weekday_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean size of price rises and cuts per fuel and weekday."""
    return movements.weekday_changes(
        fuel_price_segments(read_raw_prices(spark, data_dir))
    )


def stale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices that a station reported unchanged for 30 days or more."""
    return movements.stale_prices(fuel_price_segments(read_raw_prices(spark, data_dir)))


def time_weighted_monthly_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly mean prices per station and fuel, weighted by days in effect."""
    return movements.time_weighted_monthly_prices(
        fuel_price_segments(read_raw_prices(spark, data_dir))
    )


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily price index per fuel that is not distorted by stations joining or leaving."""
    return movements.chained_index(
        fuel_price_segments(read_raw_prices(spark, data_dir))
    )


def rolling_station_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 7-day and 28-day diesel statistics for every station and day."""
    return movements.rolling_statistics(diesel_prices(read_raw_prices(spark, data_dir)))


def petrol_diesel_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between each station's petrol and diesel prices."""
    daily_prices = lowest_prices(read_raw_prices(spark, data_dir), [PETROL, DIESEL])
    return movements.petrol_diesel_correlation(daily_prices)


def run_compression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly run-length encoding savings and the changes full deduplication would lose."""
    return movements.run_compression(price_sets(read_raw_prices(spark, data_dir)))


def canonical_brand_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw station name to its canonical brand, and flag brands that are chains."""
    return brands.canonical_brands(read_raw_prices(spark, data_dir))


def brand_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's diesel price premium or discount relative to the rest of the province."""
    return brands.price_premium(read_raw_prices(spark, data_dir))


def municipality_brand_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand concentration of stations per municipality and month."""
    return brands.municipality_concentration(read_raw_prices(spark, data_dir))


def station_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, opened and closed stations per province and month."""
    return network.station_turnover(read_raw_prices(spark, data_dir))


def fuel_availability_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations selling each fuel, per region and month."""
    return network.fuel_availability(read_raw_prices(spark, data_dir))


def weekly_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each station's free-text schedule into opening minutes per week."""
    return network.opening_hours(read_raw_prices(spark, data_dir))
