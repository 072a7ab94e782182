from pyspark.sql import functions as F

from forecourt.functions.schedules import weekly_open_minutes
from tests.building import evaluate


def test_open_minutes(spark):
    expected = {
        "L-D: 24H": 10080,
        "L-V: 07:00-22:00; S-D: 24H": 5 * 900 + 2 * 1440,
        "L: 08:00-14:00 Y 13:00-15:00; L: 09:00-10:00": 420,
        "D: 22:00-06:00; L: 05:00-09:00": 660,
        "X: 09:00-09:00": 1440,
        "L-D: 06:00-06:00": 10080,
    }
    assert evaluate(spark, weekly_open_minutes(F.col("text")), expected) == expected


def test_open_minutes_is_null_if_any_schedule_segment_is_invalid(spark):
    texts = [
        "V-L: 24H",
        "L-L: 24H",
        "L: 24:00-06:00",
        "L: 24H;M: 24H",
        "L: 24H; CERRADO",
        "",
        None,
    ]
    assert evaluate(spark, weekly_open_minutes(F.col("text")), texts) == dict.fromkeys(
        texts
    )
