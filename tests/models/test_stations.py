import pytest
from pyspark.errors import SparkRuntimeException

from forecourt.models.stations import (
    attribute_history,
    current_stations,
    build_station_dimension,
)
from tests.building import collect_sorted, lookup_frames, raw_frame, raw_row


def test_dimension_uses_earliest_row_and_current_stations_uses_latest(spark):
    rows = [
        raw_row("1", "2025-01-01", name="B", town="A"),
        raw_row("01", "2025-01-01", name="A", town="B"),
        raw_row("1", "2025-01-02", name="\xa0C "),
    ]
    raw_df = raw_frame(spark, rows)
    lookups = lookup_frames(spark)
    assert collect_sorted(build_station_dimension(raw_df, lookups), "name", "town") == [
        ("B", "A")
    ]
    assert collect_sorted(current_stations(raw_df, lookups), "name", "town") == [
        ("C", None)
    ]


def test_duplicate_lookup_ids_do_not_fan_out_and_unmatched_ids_get_null_names(spark):
    regions = [
        {"id": "1", "name": "Sur"},
        {"id": "01", "name": "Norte"},
        {"id": None, "name": "X"},
    ]
    rows = [
        raw_row(station, "2025-01-01", region_id=station)
        for station in ("1", "2", None)
    ]
    stations_df = build_station_dimension(
        raw_frame(spark, rows), lookup_frames(spark, regions=regions)
    )
    assert collect_sorted(stations_df, "station_id", "region_name") == [
        (None, None),
        (1, "Norte"),
        (2, None),
    ]


def test_dimension_raises_on_malformed_province_id_even_in_later_row(spark):
    rows = [raw_row("1", "2025-01-01"), raw_row("1", "2025-01-02", province_id="2x")]
    with pytest.raises(SparkRuntimeException, match="Malformed province_id"):
        build_station_dimension(raw_frame(spark, rows), lookup_frames(spark)).collect()


def test_reverted_attributes_start_new_version_but_gaps_and_month_boundaries_do_not(
    spark,
):
    names = {
        "2025-01-30": "A",
        "2025-03-02": "A ",
        "2025-03-03": "a",
        "2025-03-09": "A",
    }
    raw_df = raw_frame(
        spark, [raw_row("1", day, name=name) for day, name in names.items()]
    )
    assert collect_sorted(
        attribute_history(raw_df), "version", "valid_from", "valid_to", "name"
    ) == [
        (1, "2025-01-30", "2025-03-03", "A"),
        (2, "2025-03-03", "2025-03-09", "a"),
        (3, "2025-03-09", None, "A"),
    ]
