import pytest
from pyspark.errors import SparkRuntimeException

from forecourt.models.prices import (
    distinct_price_vectors,
    fuel_prices,
    fuel_price_segments,
    island_group_ids,
    price_fact,
    build_station_days,
)
from forecourt.models.stations import build_station_dimension
from forecourt.models.views import stations_export
from forecourt.operators.daysets import unpack_days
from forecourt.schemas import RAW_PRICES_SCHEMA, make_measure_field
from forecourt.sources.inputs import read_raw_prices
from tests.building import (
    daily_rows,
    frame,
    collect_sorted,
    lookup_frames,
    raw_frame,
    raw_row,
)

DAY = "2025-01-03"


def test_fact_keeps_one_whole_row_per_date_and_raw_station_id(spark):
    rows = [
        raw_row("7", DAY, "10,0", lpg="0,5"),
        raw_row("7", DAY, "9,0", lpg="0,9"),
        raw_row("7", DAY, "n/d", lpg="0,1"),
        raw_row("007", DAY, "11"),
        raw_row(None, DAY, "2"),
        raw_row(None, DAY, "-1"),
    ]
    for input_rows in (rows, rows[::-1] * 2):
        actual = collect_sorted(
            price_fact(raw_frame(spark, input_rows)), "station_id", "diesel_a", "lpg"
        )
        assert actual == [(None, -1, None), (7, 9, 0.9), (7, 11, None)]


def test_malformed_id_raises_in_fact_but_is_skipped_in_station_days(spark):
    rows = [raw_row("7a", DAY, "1"), raw_row("7", DAY, "3"), raw_row("07", DAY, "2")]
    raw_df = raw_frame(spark, rows)
    with pytest.raises(SparkRuntimeException, match="Malformed station_id"):
        price_fact(raw_df).collect()
    assert collect_sorted(build_station_days(raw_df), "station_id", "diesel_a") == [
        (7, 2)
    ]


@pytest.fixture
def odd_rows():
    # The malformed prices are synthetic test data.
    return [
        *daily_rows("7", "2025-01-30", "10,0", "9", "10", None, "n/d") * 2,
        *daily_rows("007", "2025-01-30", "10", None, " 9,5 ", "", "1;2"),
        *daily_rows(None, "2025-01-30", "2", "2", "-1"),
        raw_row(None, "2025-01-30", "1e0", lpg="1" * 29),
    ]


def test_fact_by_station_matches_default_fact(spark, odd_rows):
    schema = RAW_PRICES_SCHEMA.toNullable().add(make_measure_field("days", "Nuevo"))
    new_measure_rows = [raw_row("1", DAY, "1", days=text) for text in ("10", "9", None)]
    null_date_row = {**raw_row("7", DAY, "1"), "date": None}
    for rows in (
        [],
        [*odd_rows, *new_measure_rows],
        [*odd_rows, null_date_row, null_date_row],
    ):
        raw_df = frame(spark, rows, schema)
        actual_df = price_fact(raw_df, by_station=True)
        expected_df = price_fact(raw_df)
        assert actual_df.dtypes == expected_df.dtypes
        assert collect_sorted(actual_df) == collect_sorted(expected_df)


def test_malformed_id_raises_in_fact_by_station(spark):
    raw_df = raw_frame(spark, [raw_row("7a", DAY, "1"), raw_row("7", DAY, "3")])
    with pytest.raises(SparkRuntimeException, match="Malformed station_id"):
        price_fact(raw_df, by_station=True).collect()


def test_islands_sort_nulls_first_and_number_ties_consecutively(spark):
    rows = [
        *daily_rows("7", "2025-01-01", "10", "10", "9") * 2,
        *daily_rows("007", "2025-01-01", "10,0", None, "10"),
        *daily_rows(None, "2025-01-02", None, None),
    ]
    for by_station in False, True:
        islands_df = island_group_ids(
            price_fact(raw_frame(spark, rows), by_station=by_station)
        )
        assert collect_sorted(islands_df) == [
            (1, "2025-01-01", 7, 1, 0),
            (2, "2025-01-01", 7, 2, 0),
            (3, "2025-01-02", None, 1, 2),
            (4, "2025-01-02", 7, 1, 3),
            (5, "2025-01-02", 7, 3, 2),
            (6, "2025-01-03", None, 2, 4),
            (7, "2025-01-03", 7, 1, 6),
            (8, "2025-01-03", 7, 4, 4),
        ]


def test_recurring_price_vectors_are_deduplicated(spark):
    fact_df = price_fact(
        raw_frame(spark, daily_rows("1", "2025-01-01", "10", "11", "10,0"))
    )
    actual = collect_sorted(distinct_price_vectors(fact_df), "diesel_a", "date")
    assert actual == [(10, "2025-01-01"), (11, "2025-01-02")]


def test_last_new_price_date_differs_from_last_seen_date(spark):
    raw_df = raw_frame(spark, daily_rows("1", "2025-01-01", "10", "10", "10"))
    fact_df = price_fact(raw_df)
    stations_df = build_station_dimension(raw_df, lookup_frames(spark))
    vectors_df = distinct_price_vectors(fact_df)
    assert collect_sorted(stations_export(stations_df, vectors_df), "max_date") == [
        "2025-01-01"
    ]
    assert collect_sorted(stations_export(stations_df, fact_df), "max_date") == [
        "2025-01-03"
    ]


def test_unpacked_segments_match_daily_fuel_prices(spark, dirty_folder):
    raw_df = read_raw_prices(spark, dirty_folder)
    daily_df = fuel_prices(raw_df)
    assert collect_sorted(
        unpack_days(fuel_price_segments(raw_df)), *daily_df.columns
    ) == collect_sorted(daily_df)
