from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal
from random import Random

from pyspark.sql import DataFrame

from forecourt.analytics.distributions import price_outliers, province_quantiles
from tests.building import frame, collect_sorted

SCHEMA = "date date, station_id bigint, fuel string, price decimal(38,9)"


def price_frame(spark, values: list[Decimal]) -> DataFrame:
    rows = [
        (date(2025, 1, 1), station, "lpg", price)
        for station, price in enumerate(values)
    ]
    return frame(spark, rows, SCHEMA)


def test_quantiles_are_observed_prices_within_one_percent_rank_error(spark):
    rng = Random(6)
    province_prices = {
        1: [Decimal(f"{rng.lognormvariate(0, 2):.9f}") for _ in range(20_000)],
        2: [Decimal("12345678901234567890.123456789")],
        None: [Decimal("1.459")] * 9 + [Decimal("1.000000001")],
    }
    province_ids = [
        province for province, values in province_prices.items() for _ in values
    ]
    stations = frame(
        spark, enumerate(province_ids), "station_id bigint, province_id bigint"
    )
    prices = price_frame(spark, sum(province_prices.values(), []))
    actual = province_quantiles(prices, stations).collect()
    assert len(actual) == len(province_prices)
    for province, _, n_prices, *estimates in actual:
        values = sorted(province_prices[province])
        assert n_prices == len(values)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates, strict=True):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.01) * n_prices + 1
            assert bisect_right(values, estimate) >= (quantile - 0.01) * n_prices - 1


def test_outlier_thresholds_are_exclusive(spark):
    values = ["3.999999999", "4", *["9", "10", "11"] * 3, "16", "16.000000001"]
    outliers = price_outliers(price_frame(spark, list(map(Decimal, values))))
    assert collect_sorted(outliers, "price", "side") == [
        (3.999999999, "low"),
        (16.000000001, "high"),
    ]
