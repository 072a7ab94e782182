"""Brute-force reference implementations of the operators."""

import math
from collections.abc import Iterable


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def pairs_within_radius(
    points: list[tuple], radius_km: float
) -> dict[tuple[int, int], float]:
    """Return the distance in km for each ordered pair within the radius, including self-pairs."""
    distances = {
        (a, b): _haversine_km(*coords_a, *coords_b)
        for a, *coords_a in points
        for b, *coords_b in points
    }
    return {
        pair: distance for pair, distance in distances.items() if distance <= radius_km
    }


def _haversine_km(
    latitude: float, longitude: float, other_latitude: float, other_longitude: float
) -> float:
    sin_half_dlat = math.sin(math.radians(other_latitude - latitude) / 2)
    sin_half_dlon = math.sin(math.radians(other_longitude - longitude) / 2)
    cos_lat_product = math.cos(math.radians(latitude)) * math.cos(
        math.radians(other_latitude)
    )
    return (
        2
        * 6371
        * math.asin(
            min(1, math.sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2))
        )
    )
