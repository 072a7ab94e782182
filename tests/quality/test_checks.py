import pytest
from pyspark.errors import SparkRuntimeException

from forecourt.models.staging import stage_all, stage_prices
from forecourt.quality.checks import CheckReport, run_checks, unique
from tests.building import (
    LOOKUP_ROWS,
    collect_sorted,
    lookup_frames,
    raw_frame,
    raw_row,
)

DAY = "2025-01-01"


def run_checks_on_rows(spark, *rows: dict, **lookups: list[dict]) -> CheckReport:
    return run_checks(
        stage_all(raw_frame(spark, rows), lookup_frames(spark, **lookups))
    )


def test_valid_tables_pass_all_checks(spark):
    report = run_checks_on_rows(spark, raw_row("1", DAY, "0"))
    assert report.passed
    assert collect_sorted(report.results, "failures") == [0] * 40


def test_accepted_values_and_unique_count_distinct_values_while_other_checks_count_rows(
    spark,
):
    invalid_row = raw_row(
        None, DAY, "-1", road_side=" x", region_id="9", province_id=None
    )
    report = run_checks_on_rows(
        spark, invalid_row, invalid_row, regions=LOOKUP_ROWS["regions"] * 3
    )
    assert not report.passed
    assert collect_sorted(report.results.filter("NOT passed").drop("passed")) == [
        ("prices", "diesel_a", "non_negative", 2),
        ("prices", "province_id", "not_null", 2),
        ("prices", "region_id", "relationships", 2),
        ("prices", "road_side", "accepted_values", 1),
        ("prices", "station_id", "not_null", 2),
        ("regions", "id", "unique", 1),
    ]


def test_malformed_id_raises(spark):
    with pytest.raises(SparkRuntimeException, match="Malformed station_id"):
        run_checks_on_rows(spark, raw_row("1x", DAY))


def test_custom_checks_run_on_any_model(spark):
    prices_df = stage_prices(
        raw_frame(spark, [raw_row(id_, DAY) for id_ in ("7", "7", "007")])
    )
    report = run_checks({"prices": prices_df}, [unique("prices", "price_id")])
    assert collect_sorted(report.results, "failures") == [1]
