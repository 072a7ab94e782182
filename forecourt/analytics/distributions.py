"""Price distribution reports. ``prices`` are rows of ``models.prices.fuel_prices``.

Prices have low cardinality, so all exact statistics are computed from value counts, which each
task partially aggregates before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import month_start
from forecourt.functions.numbers import abs_price_difference
from forecourt.operators.ranks import exact_percentiles, magnitude_band, value_counts
from forecourt.sources.scratch import materialize

OUTLIER_MAD_THRESHOLD = 6
MIN_PRICES_FOR_OUTLIERS = 10


def monthly_percentiles(prices: DataFrame) -> DataFrame:
    """Compute five exact price percentiles per month and fuel, without interpolation."""
    monthly = prices.withColumn("month", month_start())
    return _percentiles(monthly, ["month", "fuel"], (5, 25, 50, 75, 95))


def price_outliers(prices: DataFrame) -> DataFrame:
    """Return prices more than six median absolute deviations (MAD) from the fuel's daily median.

    ``prices`` is scanned twice, so it should be materialized first.
    """
    keys = ["date", "fuel"]

    def compute_median(counts: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Compute daily medians: at most 14 rows per day, like every DataFrame broadcast below."""
        return exact_percentiles(
            counts, keys, value_col, magnitude_band(value_col), {output_col: 50}
        )

    counts = value_counts(prices, keys, "price")
    medians = compute_median(counts, "price", "median_price").drop("group_count")
    abs_deviation = abs_price_difference("price", "median_price")
    deviations = materialize(
        counts.join(F.broadcast(medians), keys).withColumn("gap", abs_deviation)
    )
    daily_mad = compute_median(deviations, "gap", "spread").filter(
        (F.col("group_count") >= MIN_PRICES_FOR_OUTLIERS) & (F.col("spread") > 0)
    )
    outliers = deviations.join(F.broadcast(daily_mad), keys).filter(
        F.col("gap") > F.try_multiply("spread", F.lit(OUTLIER_MAD_THRESHOLD))
    )
    # Use the least extreme outlier on each side as a threshold, so each price only needs comparing.
    price = F.col("price")
    is_high = F.col("price") > F.col("median_price")
    thresholds = outliers.groupBy(*keys, "median_price").agg(
        F.max(F.when(~is_high, price)).alias("low"),
        F.min(F.when(is_high, price)).alias("high"),
    )
    return (
        prices.join(F.broadcast(thresholds), keys)
        .filter((price <= F.col("low")) | (price >= F.col("high")))
        .withColumn("side", F.when(is_high, "high").otherwise("low"))
        .select("date", "station_id", "fuel", "price", "median_price", "side")
    )


def province_quantiles(prices: DataFrame, places: DataFrame) -> DataFrame:
    """Compute the 10th, 50th and 90th price percentiles per province and fuel.

    An approximation would suffice, but value counts are cheaper than adding each price to a sketch.
    """
    return _percentiles(
        prices.join(places, "station_id"), ["province_id", "fuel"], (10, 50, 90)
    )


def frequent_price_points(prices: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the price points that account for at least ``min_percent`` of a fuel's prices.

    Counting every value costs no more than a sketch here, so ``approx_count`` is exact.
    """
    counts = value_counts(prices, ["fuel"], "price")
    # Small enough to broadcast: one row for each of the 14 fuels.
    totals = F.broadcast(counts.groupBy("fuel").agg(F.sum("count").alias("n_prices")))
    return (
        counts.join(totals, "fuel")
        .filter(F.col("count") * 100 >= F.col("n_prices") * min_percent)
        .select("fuel", "price", F.col("count").alias("approx_count"), "n_prices")
    )


def _percentiles(
    prices: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    counts = value_counts(prices, keys, "price")
    percent_by_col = {f"p{percent:02d}": percent for percent in percents}
    percentiles = exact_percentiles(
        counts, keys, "price", magnitude_band("price"), percent_by_col
    )
    return percentiles.withColumnRenamed("group_count", "n_prices")
