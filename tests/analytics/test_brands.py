import pytest
from pyspark.sql import functions as F

from forecourt.analytics.brands import canonical_brands, price_premium
from tests.building import collect_sorted, raw_frame, raw_row


def test_maps_name_variants_to_chain_and_keeps_similar_names_separate(spark):
    # The station names are fictional.
    variants = ["Álamo Oil", "\xa0ALAMO OIL", "ÁLAMO OIL, S.A.", 'ÁLAMO OIL "EL CRUCE"']
    variants += ["E.S. ÁLAMO OIL 24H", "ÁLAMO OIL NORTE"]
    independents = ["ÁLAMO", "ÁLAMO OILS", "COOP. VEGA", "COOP. VIGA", "24H", "???"]
    names = [*["ÁLAMO OIL"] * 3, *variants, *independents, " ", None]
    rows = [
        raw_row(str(station), "2025-01-01", name=name)
        for station, name in enumerate(names)
    ]
    brands = canonical_brands(raw_frame(spark, rows * 2))
    actual = collect_sorted(brands, "name", "brand", "is_chain", "n_brand_stations")
    assert actual == sorted(
        [(name, "ÁLAMO OIL", True, 9) for name in ["ÁLAMO OIL", *variants]]
        + [(name, name, False, 1) for name in independents]
    )


def test_detects_single_chain_among_many_independents(spark):
    # The station names are fictional.
    names = ["ALAMO OIL"] * 9 + ["ALAMO OIL NORTE"]
    chain = [
        raw_row(str(-1 - n), "2025-01-01", name=name) for n, name in enumerate(names)
    ]
    independents = spark.range(100_000).select(
        F.col("id").cast("string").alias("station_id"),
        F.concat(F.lit("COOP "), "id").alias("name"),
        F.lit(chain[0]["date"]).alias("date"),
    )
    raw = raw_frame(spark, chain).unionByName(independents, allowMissingColumns=True)
    actual = collect_sorted(canonical_brands(raw).filter("is_chain"), "name", "brand")
    assert actual == [("ALAMO OIL", "ALAMO OIL"), ("ALAMO OIL NORTE", "ALAMO OIL")]


def test_price_premium_handles_extreme_prices(spark):
    prices = {"A": "1", "B": "3", "C": "2e25"}
    rows = [
        raw_row(str(ord(name)), "2025-01-01", prices[name], name=name)
        for name in prices
    ]
    actual = dict(
        collect_sorted(price_premium(raw_frame(spark, rows)), "brand", "mean_ratio")
    )
    assert actual == pytest.approx({"A": 1e-25, "B": 3e-25, "C": 1e25}, rel=1e-9, abs=0)
