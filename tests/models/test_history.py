import pytest
from pyspark.sql import functions as F

from forecourt.models.history import (
    RUN_COLUMNS,
    forward_fill,
    build_contiguous_runs,
    price_runs,
    prices_as_of,
    runs_to_price_sets,
)
from forecourt.models.prices import price_sets, build_station_days
from forecourt.operators.daysets import unpack_days
from forecourt.periods import as_date
from forecourt.sources.inputs import read_raw_prices
from tests.building import daily_rows, frame, collect_sorted, raw_frame


@pytest.fixture
def sets(spark):
    rows = [
        *daily_rows("1", "2025-01-30", "10", "10,0", "10", "11", "10"),
        *daily_rows("2", "2025-01-30", None, "-", None, "-", "5", "-", None),
    ]
    return price_sets(raw_frame(spark, rows))


def test_runs_span_gaps_and_month_ends_and_restart_when_price_reverts(sets):
    assert collect_sorted(price_runs(sets), *RUN_COLUMNS[:4], "diesel_a") == [
        (1, "2025-01-30", "2025-02-01", 3, 10),
        (1, "2025-02-02", "2025-02-02", 1, 11),
        (1, "2025-02-03", "2025-02-03", 1, 10),
        (2, "2025-01-30", "2025-02-01", 2, None),
        (2, "2025-02-03", "2025-02-03", 1, 5),
        (2, "2025-02-05", "2025-02-05", 1, None),
    ]


def test_forward_fill_propagates_whole_rows_until_last_report(sets):
    filled_df = forward_fill(price_runs(sets)).filter("station_id = 2")
    assert [price for _, price in collect_sorted(filled_df, "date", "diesel_a")] == [
        *[None] * 4,
        5,
        5,
        None,
    ]


def test_runs_preserve_all_station_days(spark, dirty_folder):
    raw_df = read_raw_prices(spark, dirty_folder)
    days_df = build_station_days(raw_df)
    runs_df = price_runs(price_sets(raw_df))
    expected = collect_sorted(days_df)
    assert (
        collect_sorted(unpack_days(runs_to_price_sets(runs_df)), *days_df.columns)
        == expected
    )
    assert set(expected) < set(collect_sorted(forward_fill(runs_df), *days_df.columns))


def test_exploded_contiguous_runs_match_station_days(spark, dirty_folder):
    raw_df = read_raw_prices(spark, dirty_folder)
    days_df = build_station_days(raw_df)
    runs_df = build_contiguous_runs(price_sets(raw_df))
    exploded_df = runs_df.withColumn(
        "date", F.explode(F.sequence("first_date", "last_date"))
    )
    assert collect_sorted(exploded_df, *days_df.columns) == collect_sorted(days_df)


def test_prices_as_of_uses_latest_report_on_or_before_date(spark, sets):
    lookup_keys = [
        (2, "2025-01-29"),
        (2, "2025-01-31"),
        (2, "2025-02-04"),
        (3, "2025-02-04"),
    ]
    lookup_keys += [(1, "2025-01-31"), (1, "2026-01-01"), (1, "2026-01-01")]
    lookup_keys = [(station_id, as_date(day)) for station_id, day in lookup_keys]
    requests_df = frame(spark, lookup_keys, "station_id bigint, date date")
    assert collect_sorted(
        prices_as_of(requests_df, sets), "station_id", "date", "price_date", "diesel_a"
    ) == [
        (1, "2025-01-31", "2025-01-31", 10),
        (1, "2026-01-01", "2025-02-03", 10),
        (2, "2025-01-29", None, None),
        (2, "2025-01-31", "2025-01-30", None),
        (2, "2025-02-04", "2025-02-03", 5),
        (3, "2025-02-04", None, None),
    ]
