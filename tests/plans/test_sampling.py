from collections import Counter

import pytest

from forecourt.plans.sampling import sample_stations, write_station_sample
from tests.building import collect_sorted, raw_frame, raw_row

PROVINCE_SIZES = {"1": 400, "2": 30, "3": 1, None: 11}


@pytest.fixture
def rows():
    provinces = [
        province for province, size in PROVINCE_SIZES.items() for _ in range(size)
    ]
    return [
        raw_row(f"{station:0{width}}", "2025-01-01", province_id=province)
        for station, province in enumerate(provinces)
        for width in (1, 5)
    ] + [raw_row(None, "2025-01-01"), raw_row("x", "2025-01-01")]


def test_sample_is_stratified_by_province_and_writes_all_rows_per_station(
    spark, warehouse, rows
):
    sample_df = write_station_sample(
        raw_frame(spark, rows), warehouse.raw_prices, 0.1, seed=1
    )
    actual = Counter(
        collect_sorted(sample_df, "province_id", "n_province_stations", "n_rows")
    )
    assert actual == {(1, 400, 2): 40, (2, 30, 2): 3, (3, 1, 2): 1, (None, 11, 2): 2}
    assert warehouse.raw_prices.scan(full=True).count() == 2 * 46


def test_sample_depends_on_seed_but_not_on_row_or_id_order(spark, rows):
    def sample_station_ids(input_rows: list[dict], seed: int) -> list[int]:
        return collect_sorted(
            sample_stations(raw_frame(spark, input_rows), 0.5, seed), "station_id"
        )

    sampled_ids = sample_station_ids(rows, 1)
    assert (
        sampled_ids
        == sample_station_ids(rows[::-1] + rows[:50], 1)
        != sample_station_ids(rows, 2)
    )
    assert 80 < sum(station < 200 for station in sampled_ids) < 120


@pytest.mark.parametrize("share", [0, 1.5])
def test_out_of_range_sample_fraction_raises(spark, share):
    with pytest.raises(ValueError, match="share"):
        sample_stations(raw_frame(spark, []), share, seed=1)
