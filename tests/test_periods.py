from datetime import UTC, date, datetime
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.periods import DayRange

date_strategy = st.dates(date(2024, 12, 20), date(2025, 2, 10))
day_range_strategy = st.lists(date_strategy, min_size=2, max_size=2).map(
    lambda bounds: DayRange(*sorted(bounds))
)


def test_bounds_default_to_today():
    today = datetime.now(UTC).date()
    assert DayRange.of() == DayRange(today, today)
    assert DayRange.of("2025-01-01") == DayRange(date(2025, 1, 1), today)


def test_rejects_end_before_start():
    with pytest.raises(ValueError, match="ends before"):
        DayRange.of("2025-01-02", "2025-01-01")


def test_month_granularity_returns_month_starts_within_range():
    date_range = DayRange.of("2025-01-15", "2025-03-01")
    assert date_range.dates("month") == [date(2025, 2, 1), date(2025, 3, 1)]
    assert len(date_range.dates()) == 46
    with pytest.raises(ValueError, match="granularity"):
        date_range.dates("week")


def test_whole_months_expands_to_month_boundaries():
    date_range = DayRange.of("2024-01-31", "2024-02-02")
    assert date_range.whole_months() == DayRange.of("2024-01-01", "2024-02-29")


def test_batches_align_to_range_start():
    assert DayRange.of("2024-11-01", "2025-04-05").batches(100) == [
        DayRange.of("2024-11-01", "2025-02-08"),
        DayRange.of("2025-02-09", "2025-04-05"),
    ]


@settings(max_examples=300)
@given(day_range_strategy, st.lists(day_range_strategy, max_size=4))
def test_without_returns_maximal_uncovered_ranges(date_range, excluded):
    gaps = date_range.without(excluded)
    uncovered = [
        day for day in date_range.dates() if not any(day in other for other in excluded)
    ]
    assert [day for gap in gaps for day in gap.dates()] == uncovered
    assert all(
        (later.start - earlier.end).days > 1 for earlier, later in pairwise(gaps)
    )
