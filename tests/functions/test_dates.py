from datetime import date

import pytest
from pyspark.sql import functions as F

from forecourt.functions.dates import in_month_window, utc_date, utc_hour, utc_midnight
from forecourt.periods import DayRange
from forecourt.session import settings_changed
from tests.building import evaluate


@pytest.mark.parametrize(
    ("start", "end", "selected"),
    [
        ("2025-01-15", "2025-02-10", ["2025-02-01", "2025-02-28"]),
        ("2025-01-01", "2025-01-01", ["2025-01-15", "2025-01-31"]),
        ("2025-01-15", "2025-01-15", []),
    ],
)
def test_month_window_selects_months_starting_in_range(spark, start, end, selected):
    days = [
        "2024-12-31",
        "2025-01-15",
        "2025-01-31",
        "2025-02-01",
        "2025-02-28",
        "2025-03-01",
    ]
    actual = evaluate(
        spark, in_month_window(F.to_date("text"), DayRange.of(start, end)), days
    )
    assert [day for day in days if actual[day]] == selected


def test_utc_functions_ignore_session_time_zone(spark):
    timestamp = F.to_timestamp("text")
    utc_fields = F.struct(
        utc_date(timestamp),
        F.unix_seconds(utc_hour(timestamp)),
        F.unix_seconds(utc_midnight(utc_date(timestamp))),
    )
    with settings_changed(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        (actual,) = evaluate(spark, utc_fields, ["1970-01-02T23:45:00Z"]).values()
    assert actual == (date(1970, 1, 2), 47 * 3600, 24 * 3600)
