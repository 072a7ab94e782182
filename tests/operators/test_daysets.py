from collections import Counter
from datetime import date
from itertools import groupby

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from forecourt.operators.daysets import (
    day_count,
    keep_min_per_day,
    last_day,
    pack_days,
    split_into_runs,
    unpack_days,
)
from forecourt.periods import DayRange
from tests.building import frame, collect_sorted

SCHEMA = "key bigint, date date, value bigint"

reports = st.lists(
    st.tuples(
        st.sampled_from([None, 1, 2]),
        st.dates(date(2023, 12, 20), date(2024, 3, 2)),
        st.sampled_from([None, -1, 0, 7]),
    ),
    min_size=60,
)
EVERY_DAY = [(1, day, 0) for day in DayRange.of("2024-01-01", "2024-03-31").dates()]
ONE_DAY_PER_KEY = [(day, date(2024, 1, day), 0) for day in range(1, 32)]


def expected_min_values(rows: list[tuple]) -> dict[tuple, int | None]:
    min_values = {}
    for key, day, value in sorted(rows, key=lambda row: (row[2] is None, row[2])):
        min_values.setdefault((key, day), value)
    return min_values


def min_value_daysets(spark, rows: list[tuple]) -> DataFrame:
    return keep_min_per_day(
        pack_days(frame(spark, rows, SCHEMA), ["key", "value"]), ["key"], ["value"]
    )


@given(reports)
@example(EVERY_DAY + ONE_DAY_PER_KEY)
def test_unpacking_returns_min_value_per_key_and_day(spark, rows):
    actual = (
        unpack_days(min_value_daysets(spark, rows))
        .select("key", "date", "value")
        .collect()
    )
    assert Counter(actual) == Counter(
        (*key_day, value) for key_day, value in expected_min_values(rows).items()
    )


@given(reports)
@example(EVERY_DAY + ONE_DAY_PER_KEY)
def test_runs_split_on_value_changes_and_month_boundaries(spark, rows):
    series = [
        (key, day, value) for (key, day), value in expected_min_values(rows).items()
    ]
    series.sort(key=lambda row: (str(row[0]), row[1]))
    expected = Counter()
    for (key, _, value), run in groupby(
        series, lambda row: (row[0], row[1].month, row[2])
    ):
        days = [day for _, day, _ in run]
        expected[key, value, days[0], days[-1], len(days)] += 1
    runs_df = split_into_runs(min_value_daysets(spark, rows), ["key"])
    actual = runs_df.select("key", "value", "date", last_day(), day_count()).collect()
    assert Counter(actual) == expected


def test_keeps_min_per_day_when_key_has_more_values_than_salts(spark):
    rows = [(1, date(2024, 1, 1 + value % 3), value) for value in range(3000)]
    assert collect_sorted(unpack_days(min_value_daysets(spark, rows)), "value") == [
        0,
        1,
        2,
    ]
