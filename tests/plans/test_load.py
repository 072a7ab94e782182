import json
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from forecourt.periods import DayRange, as_date
from forecourt.plans.load import (
    EmptyLoadError,
    backfill_prices,
    load_prices,
    load_with_quarantine,
    reload_lookup,
)
from forecourt.schemas import LOOKUP_PAYLOADS_SCHEMA
from tests.building import (
    json_body,
    daily_rows,
    document,
    document_frame,
    documents_of,
    entry,
    frame,
    collect_sorted,
    payload,
    raw_row,
)


@pytest.fixture
def documents(spark):
    rows = daily_rows("1", "2025-01-30", "1", "2", "3", "-", "-", "-", "7")
    return document_frame(
        spark, [*documents_of(*rows), document(99, "2025-02-03", "{}")]
    )


def stored_prices(warehouse) -> list[str]:
    return collect_sorted(warehouse.raw_prices.scan(full=True), "diesel_a")


def test_overlapping_load_appends_duplicates_and_returns_only_appended_rows(
    warehouse, documents
):
    load_prices(warehouse, documents, "2025-01-30", "2025-01-31")
    appended_df = load_prices(warehouse, documents, "2025-01-31", "2025-02-04")
    assert collect_sorted(appended_df, "diesel_a") == ["2", "3"]
    assert stored_prices(warehouse) == ["1", "2", "2", "3"]
    assert warehouse.raw_prices.months() == [date(2025, 1, 1), date(2025, 2, 1)]


def test_load_defaults_to_today(spark, warehouse):
    rows = daily_rows("1", as_date(None) - timedelta(days=1), "1", "2")
    load_prices(warehouse, document_frame(spark, documents_of(*rows)))
    assert stored_prices(warehouse) == ["2"]


def test_empty_load_raises_before_writing(warehouse, documents):
    with pytest.raises(EmptyLoadError):
        load_prices(warehouse, documents, "2025-02-02", "2025-02-04")
    assert not Path(warehouse.raw_prices.path).exists()


def test_failed_write_raises(warehouse, documents):
    Path(warehouse.raw_prices.path).write_text("a file in the place of the folder")
    with pytest.raises(Py4JJavaError):
        load_prices(warehouse, documents, "2025-01-30", "2025-01-31")


def test_backfill_resumes_after_completed_batches(warehouse, documents):
    backfill = partial(
        backfill_prices, warehouse, documents, "2025-01-30", "2025-02-05"
    )
    assert backfill(batch_days=4, max_batches=1) == [
        DayRange.of("2025-01-30", "2025-02-02")
    ]
    assert backfill(batch_days=4) == [DayRange.of("2025-02-03", "2025-02-05")]
    assert backfill(batch_days=3) == []
    assert stored_prices(warehouse) == ["1", "2", "3", "7"]


def test_backfill_raises_on_empty_batch_and_preserves_earlier_batches(
    warehouse, documents
):
    with pytest.raises(EmptyLoadError, match="2025-02-03 to 2025-02-04"):
        backfill_prices(warehouse, documents, "2025-01-30", "2025-02-05", batch_days=2)
    assert stored_prices(warehouse) == ["1", "2", "3"]


def test_each_entry_is_loaded_or_quarantined_with_first_validation_error(
    spark, warehouse
):
    # Synthetic entries and documents, deliberately corrupted for this test.
    day = "2025-01-30"
    rows = [
        raw_row("1", day, "1,5"),
        raw_row("x", day, "-1", sender=" "),
        raw_row("x", day, "-1", sender="?"),
        raw_row("1", day, "-1", road_side="?"),
        raw_row("1", day, "n/d"),
    ]
    bodies = [json_body(*rows), "{}", '{"cut']
    documents = [
        document(document_id, day, body) for document_id, body in enumerate(bodies)
    ]
    rejected = collect_sorted(
        load_with_quarantine(warehouse, document_frame(spark, documents))
    )
    expected_reasons = [
        "missing_value",
        "malformed_id",
        "bad_code",
        "bad_measure",
        "bad_document",
    ]
    assert [reason for *_, reason, _ in rejected] == expected_reasons
    assert [json.loads(row[-1]) for row in rejected[:-1]] == list(map(entry, rows[1:]))
    assert rejected[-1] == (2, None, day, "bad_document", '{"cut')
    assert stored_prices(warehouse) == ["1,5"]


def test_lookup_is_overwritten_only_by_valid_payload(spark, warehouse):
    payload_rows = [
        payload(1, "regions", '[{"IDCCAA": "07", "CCAA": " "}]'),
        payload(2, "regions", '[{"IDCCAA": "08"}', hour=1),
        payload(3, "provinces", "[]"),
    ]
    payloads_df = frame(spark, payload_rows, LOOKUP_PAYLOADS_SCHEMA)
    assert reload_lookup(warehouse, payloads_df, "regions")
    assert not reload_lookup(warehouse, payloads_df, "provinces")
    assert collect_sorted(warehouse.lookups["regions"].read()) == [("07", None)]
    assert collect_sorted(warehouse.lookups["provinces"].read()) == [
        ("02", "01", " Ribera ")
    ]
    with pytest.raises(ValueError, match="Unknown list"):
        reload_lookup(warehouse, payloads_df, "countries")
