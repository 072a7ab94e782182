from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from forecourt.functions.numbers import (
    coordinate,
    measure,
    abs_price_difference,
    readable_id,
    strict_id,
)
from forecourt.schemas import MEASURE_TYPE
from forecourt.session import settings_changed
from tests.building import evaluate

# Synthetic numbers, deliberately malformed for the tests.
UNPARSEABLE_NUMBERS = (
    *(
        "",
        " ",
        "n/d",
        "1,2,3",
        "1.459,00",
        "1,459 €",
        "1f",
        "1.0d",
        "0x1p3",
        "NaN",
        "Infinity",
    ),
    *("١٢", "1 2", ",", "-", "e5", "1e", "--1", "1\x00", "\x1f1", None),
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"], autouse=True)
def ansi_mode(spark, request):
    with settings_changed(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_measure_accepts_comma_or_dot_and_rounds_half_away_from_zero(spark):
    expected = {
        "1,459": "1.459",
        " 1.459\xa0": "1.459",
        "　-0,5\n": "-0.5",
        "+,5": "0.5",
        "2,": "2",
        "15E-1": "1.5",
        "1,0000000005": "1.000000001",
        "-1,0000000005": "-1.000000001",
        "1,00000000049": "1",
        "0" * 40 + "1": "1",
        "9" * 29: "9" * 29,
    }
    actual = evaluate(spark, measure("text"), expected)
    assert actual == {text: Decimal(value) for text, value in expected.items()}


@pytest.mark.parametrize("read", [measure, coordinate])
def test_parses_exponents_of_any_length(spark, read):
    zeros = ["1e-10000", "0e10000", "0e50", " 0,0E+999999999999 ", "5e-" + "9" * 30]
    expected = dict.fromkeys(zeros, 0) | {
        "1" + "0" * 10_000 + "e-10000": 1,
        "25e-000001": 2.5,
    }
    assert evaluate(spark, read("text"), expected) == expected


def test_measure_returns_null_on_overflow(spark):
    texts = ["9" * 30, "1e29", "9" * 29 + ",9999999995", "1e999999999", "-1e2147483647"]
    assert set(evaluate(spark, measure("text"), texts).values()) == {None}


@pytest.mark.parametrize("read", [measure, coordinate, readable_id])
def test_unparseable_text_returns_null(spark, read):
    assert evaluate(spark, read("text"), UNPARSEABLE_NUMBERS) == dict.fromkeys(
        UNPARSEABLE_NUMBERS
    )


def test_coordinate_preserves_out_of_range_values(spark):
    expected = {"-3,70379": -3.70379, "\t400.5 ": 400.5, "1e30": 1e30}
    expected |= dict.fromkeys(["1e999", "1e999999999"], float("inf"))
    assert evaluate(spark, coordinate("text"), expected) == expected


def test_ids_are_64_bit_integers(spark):
    expected = {"007": 7, "\xa0+7 ": 7, "-7": -7, str(2**63 - 1): 2**63 - 1, None: None}
    assert evaluate(spark, strict_id("text"), expected) == expected
    malformed = [str(2**63), "7.0", "7e0", "1e999999999", "12a"]
    assert evaluate(spark, readable_id("text"), malformed) == dict.fromkeys(malformed)


@pytest.mark.parametrize("text", ["12a", "", str(2**63)])
def test_strict_id_raises_and_reports_malformed_value(spark, text):
    with pytest.raises(SparkRuntimeException, match=f"Malformed text: '{text}'"):
        evaluate(spark, strict_id("text"), [text])


def test_price_difference_preserves_precision_at_max_price(spark):
    expected = {
        "1,000000003": 2,
        "0,999999999": 2,
        "9" * 29 + ",999999999": 10**38 - 10**9 - 2,
    }
    difference = abs_price_difference(
        measure("text"), F.lit("1.000000001").cast(MEASURE_TYPE)
    )
    assert evaluate(spark, difference, expected) == expected
