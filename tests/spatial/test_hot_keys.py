"""Tests for hot keys (markets and sites containing most stations) with skew mitigation disabled."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.session import settings_changed
from forecourt.spatial.competition import local_markets
from forecourt.spatial.sites import link_sites
from tests.building import frame, raw_frame, raw_row
from tests.operators.test_skew import SHUFFLE_JOIN_CONF


@pytest.fixture(autouse=True)
def plain_shuffles(spark):
    with settings_changed(spark, SHUFFLE_JOIN_CONF):
        yield


def assert_not_skewed(df: DataFrame, expected_count: int) -> None:
    partition_sizes = [
        n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == expected_count
    assert max(partition_sizes) < expected_count / 2


def test_citywide_market_does_not_skew_partitions(spark):
    points = [(n, 40 + (n * 1e-6 if n < 400 else n / 20), -3.0) for n in range(500)]
    markets_df = local_markets(
        frame(spark, points, "id bigint, latitude double, longitude double")
    )
    assert_not_skewed(markets_df.filter("n_stations = 400"), 400)


def test_placeholder_address_does_not_skew_partitions(spark):
    addresses = ["s/n"] * 400 + [f"Calle {n}" for n in range(100)]
    rows = [
        raw_row(str(n), "2025-01-01", address=address, zip_code="00000")
        for n, address in enumerate(addresses)
    ]
    assert_not_skewed(link_sites(raw_frame(spark, rows)).filter("n_ids = 400"), 400)
