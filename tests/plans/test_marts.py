from datetime import date
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException

from forecourt.models.history import RUN_COLUMNS, price_runs
from forecourt.models.prices import price_sets
from forecourt.periods import DayRange, as_date
from forecourt.plans import marts
from tests import dirty
from tests.building import daily_rows, collect_sorted, raw_frame, raw_row


@pytest.fixture
def add_raw(spark, warehouse):
    return lambda *rows: warehouse.raw_prices.append(raw_frame(spark, rows))


def test_incremental_refresh_reads_and_overwrites_only_months_in_window(
    warehouse, add_raw
):
    add_raw(*daily_rows("1", "2025-01-31", "5", "5"))
    marts.refresh_prices(warehouse)
    add_raw(
        *daily_rows("1", "2025-01-31", "4", "4"), raw_row("malformed", "2025-01-31")
    )
    for _ in range(2):
        marts.refresh_prices(warehouse, "2025-01-15", "2025-02-01")
    expected = [("2025-01-31", 5), ("2025-02-01", 4)]
    assert (
        collect_sorted(warehouse.prices.scan(full=True), "date", "diesel_a") == expected
    )

    with pytest.raises(SparkRuntimeException, match="Malformed"):
        marts.refresh_prices(warehouse, full_refresh=True)
    assert (
        collect_sorted(warehouse.prices.scan(full=True), "date", "diesel_a") == expected
    )


def test_refresh_defaults_to_current_month(warehouse, add_raw):
    add_raw(raw_row("1", "2025-01-31"))
    marts.refresh_prices(warehouse)
    add_raw(raw_row("2", "2025-01-31"), raw_row("3", as_date(None)))
    marts.refresh_prices(warehouse)
    assert collect_sorted(warehouse.prices.scan(full=True), "station_id") == [1, 3]


def test_month_deleted_from_source_is_cleared_and_full_refresh_overwrites_all(
    spark, warehouse, add_raw
):
    add_raw(*(raw_row("1", f"2025-0{month}-20") for month in (1, 2, 3)))
    marts.refresh_prices(warehouse)
    warehouse.raw_prices.overwrite(raw_frame(spark, [raw_row("1", "2025-03-31")]))
    marts.refresh_prices(warehouse, "2025-01-15", "2025-03-10")
    assert collect_sorted(warehouse.prices.scan(full=True), "date") == [
        "2025-01-20",
        "2025-03-31",
    ]
    marts.refresh_prices(warehouse, full_refresh=True)
    assert collect_sorted(warehouse.prices.scan(full=True), "date") == ["2025-03-31"]


def test_completed_intervals_are_rebuilt_only_when_restated(warehouse, add_raw):
    def read_stored_prices() -> list[float]:
        rows = collect_sorted(
            warehouse.timestamped_prices.scan(full=True), "date", "diesel_a"
        )
        return [price for _, price in rows]

    add_raw(*daily_rows("1", "2025-01-29", "5", "5", "5", "5"))
    marts.backfill_timestamped_prices(warehouse, end="2025-01-30")
    add_raw(*daily_rows("1", "2025-01-29", "4", "4", "4", "4"))
    built_intervals = marts.backfill_timestamped_prices(warehouse, end="2025-02-28")
    assert built_intervals == [DayRange.of("2025-01-31", "2025-02-28")]
    assert read_stored_prices() == [5, 5, 4, 4]
    marts.restate_timestamped_prices(warehouse, DayRange.of("2025-01-29", "2025-01-29"))
    assert read_stored_prices() == [4, 5, 4, 4]


def test_upsert_yields_newer_attributes_than_full_refresh(warehouse, add_raw):
    add_raw(
        *(raw_row(station, "2025-01-05", name="old") for station in ("1", "2", None))
    )
    add_raw(*(raw_row(station, "2025-02-05") for station in ("2", "3", None)))
    marts.refresh_stations(warehouse, full_refresh=True)
    assert collect_sorted(warehouse.stations.read(), "name") == [
        None,
        "old",
        "old",
        "old",
    ]
    for _ in range(2):
        marts.refresh_stations(warehouse, "2025-02-01", "2025-02-01")
    actual = collect_sorted(warehouse.stations.read(), "station_id", "name")
    assert actual == [(None, None), (1, "old"), (2, None), (3, None)]


def test_replay_resumes_at_first_unprocessed_month(warehouse, add_raw):
    add_raw(
        *(raw_row("1", f"2025-0{month}-05", name=str(month)) for month in (1, 2, 4))
    )
    assert marts.replay_stations(warehouse, max_months=2) == [
        date(2025, 1, 1),
        date(2025, 2, 1),
    ]
    assert collect_sorted(warehouse.stations.read(), "name") == ["2"]
    assert marts.replay_stations(warehouse) == [date(2025, 4, 1)]
    assert marts.replay_stations(warehouse) == []
    assert collect_sorted(warehouse.stations.read(), "name") == ["4"]


def test_replaying_late_arriving_month_preserves_newer_station_attributes(
    warehouse, add_raw
):
    add_raw(raw_row("1", "2025-02-05", name="new"))
    marts.replay_stations(warehouse)
    add_raw(
        raw_row("1", "2025-01-05", name="old"), raw_row("2", "2025-01-05", name="old")
    )
    marts.replay_stations(warehouse, max_months=1)
    marts.replay_stations(warehouse)
    assert collect_sorted(warehouse.stations.read(), "station_id", "name") == [
        (1, "new"),
        (2, "old"),
    ]


def test_incremental_price_runs_match_full_rebuild(spark, warehouse, add_raw):
    rows = dirty.raw_prices(Random(5), dirty.HISTORY_DAYS)
    late_rows = [row for row in rows[:900] if row["date"] >= date(2025, 2, 10)]
    add_raw(*rows[900:])
    marts.refresh_price_runs(warehouse)
    closed_period = DayRange.of("2024-11-01", "2025-01-31")
    closed_period_files = set(warehouse.price_runs.scan(closed_period).inputFiles())
    for batch in (late_rows, [], late_rows):
        marts.extend_price_runs(warehouse, raw_frame(spark, batch))
    expected = collect_sorted(
        price_runs(price_sets(raw_frame(spark, rows[900:] + late_rows))), *RUN_COLUMNS
    )
    assert (
        collect_sorted(warehouse.price_runs.scan(full=True), *RUN_COLUMNS) == expected
    )
    assert (
        set(warehouse.price_runs.scan(closed_period).inputFiles())
        == closed_period_files
    )


def test_revision_on_first_day_of_month_merges_adjacent_runs(spark, warehouse, add_raw):
    add_raw(*daily_rows("1", "2025-01-30", "3", "1", "2", "1"))
    marts.refresh_price_runs(warehouse)
    marts.extend_price_runs(
        warehouse, raw_frame(spark, [raw_row("1", "2025-02-01", "1")])
    )
    actual = collect_sorted(
        warehouse.price_runs.scan(full=True), "first_date", "n_days"
    )
    assert actual == [("2025-01-30", 1), ("2025-01-31", 3)]


def test_late_arriving_row_does_not_rewrite_runs_of_other_stations(
    spark, warehouse, add_raw
):
    add_raw(*(raw_row("1", f"2025-0{month}-05", str(month)) for month in range(1, 6)))
    marts.refresh_price_runs(warehouse)
    marts.extend_price_runs(
        warehouse, raw_frame(spark, [raw_row("2", "2024-11-17", "1")])
    )
    assert warehouse.price_runs.unused_folders() == []
    marts.extend_price_runs(
        warehouse, raw_frame(spark, [raw_row("1", "2025-02-06", "2")])
    )
    (replaced_partition,) = warehouse.price_runs.unused_folders()
    assert "month=2025-03-01" in replaced_partition
    assert collect_sorted(warehouse.price_runs.scan(full=True), "n_days") == [
        1,
        1,
        1,
        1,
        1,
        2,
    ]


def test_replay_reprocesses_month_with_new_rows(warehouse, add_raw):
    add_raw(raw_row("1", "2025-02-05"), raw_row("1", "2025-03-05"))
    marts.replay_stations(warehouse)
    add_raw(raw_row("2", "2025-03-20"))
    assert marts.replay_stations(warehouse) == [date(2025, 3, 1)]
    assert collect_sorted(warehouse.stations.read(), "station_id") == [1, 2]
