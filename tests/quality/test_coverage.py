from forecourt.quality.coverage import (
    find_duplicate_loads,
    find_missing_days,
    find_reporting_gaps,
)
from tests.building import daily_rows, collect_sorted, raw_frame, raw_row


def test_completeness_is_measured_against_previous_loaded_day(spark):
    station_counts = {
        "2025-01-01": 6,
        "2025-01-02": 3,
        "2025-01-04": 1,
        "2025-01-05": 1,
    }
    rows = [
        raw_row(str(station), day)
        for day, count in station_counts.items()
        for station in range(count)
    ]
    actual = collect_sorted(find_missing_days(raw_frame(spark, rows)), "date", "status")
    assert [status for _, status in actual] == [
        "ok",
        "ok",
        "missing",
        "incomplete",
        "ok",
    ]


def test_gap_is_reported_only_if_it_includes_a_loaded_day(spark):
    rows = daily_rows("1", "2025-01-01", "1", "-", "1", "-", "-", "1")
    rows.append(raw_row("x", "2025-01-05"))
    assert collect_sorted(find_reporting_gaps(raw_frame(spark, rows))) == [
        (1, "2025-01-04", "2025-01-05", 2, 1)
    ]


def test_duplicates_conflict_only_if_prices_differ_numerically(spark):
    station_prices = [
        ("1", "1,5"),
        ("1", "1.50"),
        ("01", "2"),
        (None, "1"),
        (None, "1"),
        (None, None),
    ]
    raw_df = raw_frame(
        spark,
        [raw_row(station, "2025-01-01", price) for station, price in station_prices],
    )
    assert collect_sorted(find_duplicate_loads(raw_df)) == [
        ("2025-01-01", 6, 3, 2, 1, 1)
    ]
