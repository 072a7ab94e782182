from decimal import Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.catalog import QUERIES
from forecourt.functions.numbers import mean_as_double
from forecourt.learning.price_levels import (
    predict_held_out_prices,
    estimate_station_levels,
    get_latest_station_profiles,
)
from forecourt.models.prices import diesel_prices, is_plausible_diesel
from forecourt.sources.inputs import read_raw_prices
from tests.building import daily_rows, collect_sorted, raw_frame


def is_held_out(station_id: Column) -> Column:
    return station_id % 5 == 0


def test_brand_and_location_model_beats_market_mean_on_held_out_stations(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    prices_df = diesel_prices(read_raw_prices(spark, data_dir), is_plausible_diesel)
    train_df = prices_df.where(~is_held_out(F.col("station_id")))
    market_df = train_df.groupBy("date").agg(mean_as_double("price").alias("market"))
    result = (
        QUERIES["expected_station_price"](spark, data_dir)
        .join(market_df, "date")
        .toPandas()
    )
    actual = result.actual_price.astype(float)
    assert (
        abs(actual - result.expected_price).mean()
        <= 0.75 * abs(actual - result.market).mean()
    )


def test_predicts_every_held_out_price_without_target_leakage(spark, dirty_folder):
    raw_df = read_raw_prices(spark, dirty_folder)
    prices_df = diesel_prices(raw_df, is_plausible_diesel)
    profiles_df = get_latest_station_profiles(raw_df)
    held_out = is_held_out(F.col("station_id"))
    perturbed_price = F.when(held_out, Decimal("2.5")).otherwise(F.col("price"))
    original, perturbed = (
        collect_sorted(
            predict_held_out_prices(df, profiles_df, is_held_out).drop("actual_price")
        )
        for df in (prices_df, prices_df.withColumn("price", perturbed_price))
    )
    assert original == perturbed
    assert [row[:2] for row in original] == collect_sorted(
        prices_df.where(held_out), "station_id", "date"
    )
    assert all(0.5 <= price <= 3 for *_, price in original)


def test_station_level_is_not_biased_by_reporting_only_on_high_price_days(spark):
    rows = [
        *daily_rows("1", "2025-01-01", "1", "2", "2"),
        *daily_rows("2", "2025-01-03", "2"),
    ]
    levels = collect_sorted(
        estimate_station_levels(diesel_prices(raw_frame(spark, rows))), "price_level"
    )
    assert levels == pytest.approx([1.75, 1.75])
