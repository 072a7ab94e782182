from functools import partial

import pytest

from forecourt.plans import build
from forecourt.plans.marts import refresh_prices, refresh_stations
from tests.building import (
    daily_rows,
    document_frame,
    documents_of,
    collect_sorted,
    raw_frame,
)


@pytest.fixture(autouse=True)
def history(spark, warehouse):
    rows = daily_rows("1", "2025-01-30", "1", "1", "-2")
    warehouse.raw_prices.append(raw_frame(spark, [*rows, rows[0]]))


def test_resumed_build_skips_completed_models_and_reports_failed_checks(
    spark, warehouse
):
    assert build.build_models(warehouse, "first", stop_after="prices") is None
    assert not warehouse.stations.exists()
    report = build.build_models(warehouse, "first")
    assert warehouse.prices.unused_folders() == []
    assert not report.checks.passed
    row_counts = dict(collect_sorted(report.models, "model", "n_rows"))
    assert (
        row_counts["stg_prices"],
        row_counts["prices"],
        row_counts["prices_deduped"],
    ) == (4, 3, 2)
    assert all(map(spark.catalog.tableExists, row_counts))

    build.build_models(warehouse, "second", stop_after="prices")
    assert warehouse.prices.unused_folders() != []


@pytest.mark.parametrize("step", ["refresh_prices", "refresh_stations", "export_query"])
def test_interrupted_daily_run_can_be_retried(spark, warehouse, monkeypatch, step):
    def interrupt(*_):
        raise InterruptedError

    refresh_prices(warehouse)
    refresh_stations(warehouse)
    documents_df = document_frame(
        spark, documents_of(*daily_rows("2", "2025-02-28", "3", "4"))
    )
    run = partial(build.run_daily, warehouse, documents_df, "2025-02-28", "2025-03-01")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(build, step, interrupt)
        run()
    actual = collect_sorted(spark.read.parquet(run()), "diesel_a", "province_name")
    assert actual == [(price, "Ribera") for price in (-2, 1, 1, 3, 4)]
