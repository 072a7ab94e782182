import pytest

from forecourt.catalog import QUERIES
from forecourt.crosscheck import with_shared_ctes
from forecourt.periods import DayRange
from forecourt.plans.housekeeping import compact_raw_prices, refresh_distinct_sketches
from forecourt.quality.profile import distinct_estimates
from tests.building import daily_rows, collect_sorted, raw_frame, raw_row
from tests.comparing import run_sql


def test_compaction_drops_exact_duplicates_within_window_and_preserves_progress(
    spark, warehouse
):
    rows = daily_rows("1", "2025-01-31", "1", "1") * 2 + [
        raw_row("1", "2025-02-01", "1 ")
    ]
    warehouse.raw_prices.append(raw_frame(spark, rows), {"note": 1})
    compact_raw_prices(warehouse, DayRange.of("2025-02-01", "2025-02-28"))
    assert warehouse.raw_prices.scan(full=True).count() == 4
    compact_raw_prices(warehouse)
    assert collect_sorted(warehouse.raw_prices.scan(full=True), "diesel_a") == [
        "1",
        "1",
        "1 ",
    ]
    assert warehouse.raw_prices.progress("note") == 1


def test_sketches_distinguish_null_positions_and_merge_across_months(spark, warehouse):
    rows = [
        *daily_rows("1", "2025-01-31", "1", "1,0"),
        raw_row("01", "2025-01-31", diesel_b="1"),
    ]
    warehouse.raw_prices.append(raw_frame(spark, rows))
    refresh_distinct_sketches(warehouse)
    warehouse.raw_prices.append(
        raw_frame(spark, [raw_row(id_, "2025-02-02") for id_ in "2x"])
    )
    refresh_distinct_sketches(warehouse, DayRange.of("2025-02-01", "2025-02-28"))
    actual = collect_sorted(
        distinct_estimates(warehouse.distinct_sketches.scan(full=True))
    )
    assert actual == [(None, 4, 2, 3), ("2025-01-01", 2, 1, 2), ("2025-02-01", 2, 2, 2)]


def test_approx_distinct_counts_are_within_five_percent(spark, data_root):
    folder = str(data_root / "sf0.1")
    expected = run_sql(
        with_shared_ctes(
            "SELECT month, count(*), count(DISTINCT station_id), count(DISTINCT (station_id,"
            " measures)) FROM identified GROUP BY ROLLUP (month) ORDER BY month NULLS FIRST"
        ),
        folder,
    )
    actual = collect_sorted(QUERIES["approx_distinct_counts"](spark, folder))
    for (_, n_rows, *estimates), expected_row in zip(
        actual, expected.to_pylist(), strict=True
    ):
        _, expected_n_rows, *exact_counts = expected_row.values()
        assert n_rows == expected_n_rows
        assert estimates == pytest.approx(exact_counts, rel=0.05)
