import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.catalog import QUERIES
from forecourt.learning.behaviour import (
    BEHAVIOUR_FEATURES,
    build_behaviour_features,
    cluster_stations,
)
from forecourt.models.prices import diesel_prices
from tests.building import daily_rows, collect_sorted, raw_frame


def test_features_count_only_consecutive_day_pairs(spark):
    prices = ["1"] * 7 + ["2"] * 7 + ["1", "-", "2", "3"]
    rows = [
        *daily_rows("1", "2025-01-06", *prices),
        *daily_rows("2", "2025-01-06", "3"),
    ]
    features_df = build_behaviour_features(
        diesel_prices(raw_frame(spark, rows)), min_pairs=15
    )
    assert collect_sorted(features_df) == [pytest.approx((1, 3 / 15, 2 / 3, 16.5 / 17))]


def test_finds_five_compact_clusters(spark, data_root):
    result = QUERIES["cluster_pricing_behaviour"](
        spark, str(data_root / "sf0.01")
    ).toPandas()
    points = result[list(BEHAVIOUR_FEATURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(result.cluster_id) == set(range(5))
    centroids = np.array(
        [points[result.cluster_id == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result.cluster_id).mean() >= 0.95
    assert ((points - centroids[result.cluster_id]) ** 2).sum() <= (points**2).sum() / 2


def test_stations_with_identical_features_form_one_cluster(spark):
    features_df = spark.range(3).withColumns(
        dict.fromkeys(BEHAVIOUR_FEATURES, F.lit(0.5))
    )
    assert collect_sorted(cluster_stations(features_df), "cluster_id") == [0, 0, 0]
