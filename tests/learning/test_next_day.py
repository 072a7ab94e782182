from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.catalog import QUERIES
from forecourt.learning.next_day import forecast_prices, predict_changes
from forecourt.models.history import day_over_day_prices
from forecourt.models.prices import diesel_prices, is_plausible_diesel
from forecourt.sources.inputs import read_raw_prices
from tests.building import daily_rows, collect_sorted, raw_frame

CUTOFF = date(2025, 3, 1)


def test_forecast_beats_previous_price_baseline_on_held_out_days(spark, data_root):
    result = QUERIES["forecast_next_day_price"](
        spark, str(data_root / "sf0.01")
    ).toPandas()
    actual = result.actual_price.astype(float)
    previous = result.previous_price.astype(float)
    assert len(result) >= 5000
    error = np.linalg.norm(actual - result.predicted_price)
    assert error <= 0.95 * np.linalg.norm(actual - previous)


def test_change_probabilities_meet_auc_and_calibration_thresholds(spark, data_root):
    result = QUERIES["predict_price_change"](
        spark, str(data_root / "sf0.01")
    ).toPandas()
    n_changed = result.changed.sum()
    mean_rank = result.probability.rank()[result.changed].mean()
    roc_auc = (mean_rank - (n_changed + 1) / 2) / (len(result) - n_changed)
    assert roc_auc >= 0.8
    assert result.probability.mean() == pytest.approx(result.changed.mean(), abs=0.05)


@pytest.mark.parametrize(
    ("model", "output"),
    [(forecast_prices, "predicted_price"), (predict_changes, "probability")],
)
def test_no_leakage_from_same_day_or_future_prices(spark, dirty_folder, model, output):
    prices_df = diesel_prices(read_raw_prices(spark, dirty_folder), is_plausible_diesel)
    day = date(2025, 3, 10)
    perturbed_price = F.when(F.col("date") >= day, Decimal("2.5")).otherwise(
        F.col("price")
    )
    original, perturbed = (
        collect_sorted(
            model(df, CUTOFF).where(F.col("date") <= day), "station_id", "date", output
        )
        for df in (prices_df, prices_df.withColumn("price", perturbed_price))
    )
    assert original == perturbed
    test_df = day_over_day_prices(prices_df, ["station_id"]).where(
        F.col("date").between(CUTOFF, day)
    )
    assert [row[:2] for row in original] == collect_sorted(
        test_df, "station_id", "date"
    )
    assert all(0 <= value <= 3 for *_, value in original)


@pytest.mark.parametrize("first_day", ["2025-02-20", "2025-03-01"])
def test_predicts_with_constant_prices_or_empty_training_set(spark, first_day):
    prices_df = diesel_prices(
        raw_frame(spark, daily_rows("1", first_day, *["1,5"] * 14))
    )
    assert set(
        collect_sorted(forecast_prices(prices_df, CUTOFF), "predicted_price")
    ) == {1.5}
    assert max(collect_sorted(predict_changes(prices_df, CUTOFF), "probability")) <= 0.2
