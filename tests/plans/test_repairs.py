import json
from datetime import date

import pytest

from forecourt.plans import load, marts
from forecourt.plans.repairs import add_measure, repair_missing_days
from forecourt.schemas import ENTRIES_FIELD
from tests.building import (
    json_body,
    document,
    document_frame,
    entry,
    collect_sorted,
    raw_frame,
    raw_row,
)

JANUARY = date(2025, 1, 1)


@pytest.fixture
def built(spark, warehouse):
    rows = [raw_row("1", "2025-01-31", "1"), raw_row("1", "2025-02-01", "1")]
    warehouse.raw_prices.append(raw_frame(spark, rows))
    marts.refresh_prices(warehouse)
    return warehouse


def january_files(warehouse) -> list[list[str]]:
    tables = warehouse.raw_prices, warehouse.prices
    return [table.read_months([JANUARY]).inputFiles() for table in tables]


@pytest.mark.parametrize("stopped_at", ["raw_prices", "prices"])
def test_retried_repair_matches_uninterrupted_repair(
    spark, built, monkeypatch, stopped_at
):
    body = json_body(*(raw_row(station, JANUARY) for station in ("2", "2", None, "2x")))
    bodies = {"2025-01-31": body, "2025-02-02": body, "2025-02-03": body[:-9]}
    documents_df = document_frame(
        spark, [document(i, *item) for i, item in enumerate(bodies.items())]
    )
    original_files = january_files(built)

    def repair():
        return repair_missing_days(built, documents_df, "2025-01-31", "2025-02-04")

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(getattr(built, stopped_at), "_publish", None)
        repair()
    repair()
    still_missing = [("2025-02-03", "unusable"), ("2025-02-04", "not_fetched")]
    assert collect_sorted(repair(), "date", "status") == still_missing
    assert collect_sorted(built.raw_prices.scan(full=True), "station_id") == [
        None,
        "1",
        "1",
        "2",
        "2",
    ]
    assert collect_sorted(built.prices.scan(full=True), "station_id") == [None, 1, 1, 2]
    assert collect_sorted(built.set_aside.scan(full=True), "station_id") == ["2x"]
    assert january_files(built) == original_files


def test_added_measure_persists_across_later_loads_and_refreshes(spark, built):
    def make_load_args(day: str, *values: str):
        entries = [
            entry(raw_row("1", day, "1")) | {"Precio `Z`": value} for value in values
        ]
        body = json.dumps({ENTRIES_FIELD: entries})
        return document_frame(spark, [document(1, day, body)]), day, day

    original_files = january_files(built)
    documents_df, *date_bounds = make_load_args("2025-02-02", " 0,9", "0,7", "n/d", " ")
    add_measure(built, documents_df, "Precio `Z`", "additive", *date_bounds)
    assert january_files(built) == original_files
    assert collect_sorted(built.prices.scan(full=True), "additive") == [None, None, 0.7]
    assert set(collect_sorted(built.raw_prices.scan(full=True), "additive")) == {
        None,
        " 0,9",
        "0,7",
        "n/d",
    }

    load.load_prices(built, *make_load_args("2025-03-01", "2"))
    load.load_with_quarantine(built, make_load_args("2025-03-02", "3", "-3")[0])
    for full_refresh in (False, True):
        marts.refresh_prices(
            built, "2025-01-01", "2025-03-31", full_refresh=full_refresh
        )
        assert collect_sorted(built.prices.scan(full=True), "additive") == [
            None,
            None,
            0.7,
            2,
            3,
        ]
    with pytest.raises(ValueError, match="another column"):
        add_measure(built, documents_df, "Precio Y", "additive", *date_bounds)
