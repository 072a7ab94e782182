from collections import defaultdict
from random import Random

import pytest

from forecourt.operators.proximity import (
    single_linkage_clusters,
    find_nearest_neighbours,
    build_neighbourhoods,
)
from tests.building import frame, collect_sorted
from tests.operators.brute_force import pairs_within_radius, connected_components


def generate_points() -> list[tuple]:
    """Generate points covering varied densities, duplicate coordinates, a pole and the antimeridian."""
    rng = Random(3)
    clusters = [
        (40, -3, 0.002, 120),
        (40, -3, 0.03, 120),
        (40, -3, 0.2, 60),
        (40.01, -3, 0, 70),
    ]
    clusters += [(89.99, 0, 0.009, 8), (10, 179.99, 0.009, 8), (10, -179.99, 0.009, 8)]
    positions = [
        (
            latitude + rng.uniform(-spread, spread),
            longitude + rng.uniform(-spread, spread),
        )
        for latitude, longitude, spread, count in clusters
        for _ in range(count)
    ]
    positions += [(89.999, 170.0), (-45.0, 60.0)]
    rng.shuffle(positions)
    return [(point_id, *position) for point_id, position in enumerate(positions)]


POINTS = generate_points()


@pytest.fixture
def points(spark):
    return frame(spark, POINTS, "id bigint, latitude double, longitude double")


def test_nearest_neighbours_match_brute_force(points):
    neighbours = defaultdict(list)
    for (point_id, neighbour_id), distance in pairs_within_radius(POINTS, 5).items():
        if neighbour_id != point_id:
            neighbours[point_id].append((distance, neighbour_id))
    assert collect_sorted(
        find_nearest_neighbours(points, 3, 5), "id", "rank", "neighbour_id"
    ) == [
        (point_id, rank, neighbour_id)
        for point_id in sorted(neighbours)
        for rank, (_, neighbour_id) in enumerate(
            sorted(neighbours[point_id])[:3], start=1
        )
    ]


def test_blocks_cover_each_neighbour_once_with_far_fewer_rows_than_pairs(points):
    neighbourhoods = build_neighbourhoods(points, 2)
    pairs_df = neighbourhoods.reaches.join(
        neighbourhoods.members.withColumnRenamed("id", "other"), "block"
    )
    expected = sorted(pairs_within_radius(POINTS, 2))
    assert collect_sorted(pairs_df, "id", "other") == expected
    assert neighbourhoods.reaches.count() < len(expected) / 3


@pytest.mark.parametrize("radius_km", [0.3, 1])
def test_single_linkage_clusters_match_brute_force(points, radius_km):
    expected = connected_components(
        range(len(POINTS)), pairs_within_radius(POINTS, radius_km)
    )
    assert dict(single_linkage_clusters(points, radius_km).collect()) == expected
