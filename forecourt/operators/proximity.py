"""Exact neighbour searches that avoid all-pairs comparison, even in dense areas.

Points have the columns ``id``, ``latitude`` and ``longitude``. All searches traverse the same
hierarchical 3D grid. A query point (``seeker``) visits the cells that intersect its radius. In a
sparse cell, the distance to each candidate (``target``) is computed directly. A dense cell is
subdivided and its children are visited, unless the search can already resolve or prune it using
the bounding box of its targets.

A visit therefore never fans out to more than ``MAX_OPENED`` targets or 64 child cells. Hot cells
appear only on the probe side of a join, where adaptive query execution splits them. If no cell is
dense, the traversal is a single grid join.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.geo import arc_km, cartesian_km, great_circle_km
from forecourt.operators.components import with_component
from forecourt.operators.dedupe import top_per_key
from forecourt.operators.sets import union_all
from forecourt.operators.skew import salted_join
from forecourt.sources.scratch import materialize

MAX_OPENED = 48

_AXES = ("x", "y", "z")
_SPLITS_PER_AXIS = 4
# A 1 mm tolerance for all bounding box checks. Floating-point errors are far smaller.
_TOLERANCE_KM = 1e-6


def _cell_side(radius_km: float, depth: int) -> float:
    return 2 * (radius_km + _TOLERANCE_KM) / _SPLITS_PER_AXIS**depth


def grid_cell(position: Column, radius_km: float, depth: int = 0) -> Column:
    """Return the cell containing a Cartesian position. At depth 0 its side is twice the radius."""
    side = _cell_side(radius_km, depth)
    indices = (F.floor(position[axis] / side).alias(axis) for axis in _AXES)
    return F.struct(*indices, F.lit(depth).alias("depth"))


def grid_cells_around(position: Column, radius_km: float) -> Column:
    """Return the eight depth-0 cells that cover all points within the radius of a position."""
    side = _cell_side(radius_km, 0)
    lower = {axis: F.floor(position[axis] / side - 0.5) for axis in _AXES}
    axis_indices = (
        [lower[axis].alias(axis), (lower[axis] + 1).alias(axis)] for axis in _AXES
    )
    return F.array(
        *(F.struct(*cell, F.lit(0).alias("depth")) for cell in product(*axis_indices))
    )


def find_nearest_neighbours(points: DataFrame, k: int, radius_km: float) -> DataFrame:
    """Find each point's ``k`` nearest neighbours within the radius, breaking ties by lowest id.

    The output columns are ``id``, ``neighbour_id``, ``distance_km`` and ``rank``. A point is not
    its own neighbour.
    """

    def prune_distant_cells(visits: DataFrame) -> DataFrame:
        """Prune cells that lie entirely beyond a cell with more than k targets."""
        upper_bound_km = F.when(F.col("size") > k, F.col("farthest_km"))
        return (
            visits.withColumn(
                "reach_km", F.min(upper_bound_km).over(Window.partitionBy("seeker.id"))
            )
            .filter(F.isnull("reach_km") | (F.col("nearest_km") <= F.col("reach_km")))
            .withColumn("settled", F.lit(False))
        )

    points = materialize(points)
    # Among points at the same position, only the k + 1 lowest ids can be k-nearest neighbours.
    targets = top_per_key(points, ["latitude", "longitude"], ["id"], k + 1).drop("rank")
    pairs = _traverse_grid(
        points, targets, radius_km, prune_distant_cells
    ).pairs.select("seeker.id", F.col("target.id").alias("neighbour_id"), "distance_km")
    neighbours = pairs.filter(F.col("id") != F.col("neighbour_id"))
    return top_per_key(neighbours, ["id"], ["distance_km", "neighbour_id"], k)


@dataclass(frozen=True)
class Neighbourhoods:
    """Radius search results, with dense groups of points stored as blocks instead of pairs.

    Both tables have the columns ``id`` and ``block``. A point's blocks in ``reaches`` are disjoint,
    and their ``members`` are exactly the points within its radius, including itself.
    Aggregate the members by block first, then combine the blocks of each point.
    """

    reaches: DataFrame
    members: DataFrame


def build_neighbourhoods(points: DataFrame, radius_km: float) -> Neighbourhoods:
    """Build the fixed-radius neighbourhood of every point."""

    def resolve_enclosed_cells(visits: DataFrame) -> DataFrame:
        return visits.withColumn("settled", F.col("farthest_km") <= radius_km)

    def select_cell_blocks(df: DataFrame, point_column: str) -> DataFrame:
        block = F.array(*(F.col("cell")[field] for field in (*_AXES, "depth")))
        return df.select(f"{point_column}.id", block.alias("block"))

    points = materialize(points)
    traversal = _traverse_grid(points, points, radius_km, resolve_enclosed_cells)
    singleton_reaches = traversal.pairs.select(
        "seeker.id", F.array("target.id").alias("block")
    )
    singleton_members = points.select("id", F.array("id").alias("block"))
    return Neighbourhoods(
        reaches=select_cell_blocks(traversal.settled, "seeker").unionByName(
            singleton_reaches
        ),
        members=select_cell_blocks(traversal.members, "target").unionByName(
            singleton_members
        ),
    )


def single_linkage_clusters(points: DataFrame, radius_km: float) -> DataFrame:
    """Assign each ``id`` a ``cluster_id``: the minimum id reachable in hops of at most the radius.

    A depth-1 cell's diagonal is shorter than the radius, so its points form a clique. The search
    then only needs one pair within the radius to connect two adjacent cliques.
    """

    def resolve_adjacent_cliques(visits: DataFrame) -> DataFrame:
        """Resolve visits that connect two cliques and prune the other visits between them."""
        is_single_clique = F.col("cell.depth") > 0
        is_adjacent = is_single_clique & (
            great_circle_km(F.col("seeker"), F.col("sample")) <= radius_km
        )
        link = F.sort_array(F.array("seeker.clique", "sample.clique"))
        visits = materialize(visits.withColumns({"settled": is_adjacent, "link": link}))
        known_links = (
            visits.filter("settled")
            .select("link", F.lit(True).alias("known"))
            .distinct()
        )
        visits = salted_join(
            visits, known_links, "link", spread_by="seeker", how="left"
        )
        return visits.filter(F.col("settled") | F.isnull("known"))

    position = cartesian_km(F.struct("latitude", "longitude"))
    points = materialize(
        points.withColumn("cell", grid_cell(position, radius_km, depth=1))
    )
    cliques = points.groupBy("cell").agg(F.min("id").alias("clique"))
    points = materialize(
        salted_join(points, cliques, "cell", spread_by="id").drop("cell")
    )
    traversal = _traverse_grid(points, points, radius_km, resolve_adjacent_cliques)
    links = traversal.pairs.select("seeker.clique", "target.clique").union(
        traversal.settled.select("seeker.clique", "sample.clique")
    )
    clusters = with_component(
        points.groupBy("clique").count(), "clique", links, "cluster_id"
    )
    return salted_join(points, clusters, "clique", "id", size="count").select(
        "id", "cluster_id"
    )


@dataclass(frozen=True)
class _TraversalResult:
    pairs: DataFrame
    """``seeker``, ``target`` and ``distance_km`` for in-radius targets of scanned cells."""
    settled: DataFrame
    """``seeker``, ``cell`` and a ``sample`` target for visits resolved without a scan."""
    members: DataFrame
    """``cell`` and ``target`` for every visited cell."""


def _traverse_grid(
    query_points: DataFrame,
    targets: DataFrame,
    radius_km: float,
    resolve_visits: Callable[[DataFrame], DataFrame],
) -> _TraversalResult:
    """Traverse the grid by level. ``resolve_visits`` flags ``settled`` visits and may prune some."""
    visits = _with_cartesian_position(query_points, "seeker").withColumn(
        "cell", F.explode(grid_cells_around(F.col("position"), radius_km))
    )
    members = _with_cartesian_position(targets, "target")
    members = members.withColumn("cell", grid_cell(F.col("position"), radius_km))
    levels: list[_TraversalResult] = []
    while True:
        depth = len(levels)
        members = members.withColumns(
            {
                "parent": F.col("cell"),
                "cell": grid_cell(F.col("position"), radius_km, depth),
            }
        )
        visits = materialize(
            resolve_visits(_expand_to_child_cells(visits, members, radius_km))
        )
        can_split = _cell_side(radius_km, depth) > _TOLERANCE_KM
        should_split = (F.col("size") > MAX_OPENED) & can_split
        unresolved = visits.filter(~F.col("settled"))
        levels.append(
            _TraversalResult(
                pairs=_find_pairs_within_radius(
                    unresolved.filter(~should_split), members, radius_km
                ),
                settled=visits.filter("settled").select("seeker", "cell", "sample"),
                members=members.select("cell", "target"),
            )
        )
        visits = unresolved.filter(should_split)
        if visits.isEmpty():
            break
        members = materialize(
            members.join(visits.select("cell").distinct(), "cell", "left_semi")
        )
    return _TraversalResult(
        pairs=union_all(level.pairs for level in levels),
        settled=union_all(level.settled for level in levels),
        members=union_all(level.members for level in levels),
    )


def _with_cartesian_position(points: DataFrame, point_column: str) -> DataFrame:
    point = F.struct(*points.columns)
    return points.select(
        point.alias(point_column), cartesian_km(point).alias("position")
    )


def _expand_to_child_cells(
    visits: DataFrame, members: DataFrame, radius_km: float
) -> DataFrame:
    """Expand each visit to the child cells within the radius, adding their distance bounds."""
    child_cells = members.groupBy("parent", "cell").agg(
        F.count("*").alias("size"),
        F.min("target").alias("sample"),
        F.struct(*(F.min(f"position.{axis}").alias(axis) for axis in _AXES)).alias(
            "low"
        ),
        F.struct(*(F.max(f"position.{axis}").alias(axis) for axis in _AXES)).alias(
            "high"
        ),
    )
    min_distances, max_distances = [], []
    for axis in _AXES:
        gap_below = F.col("low")[axis] - F.col("position")[axis]
        gap_above = F.col("position")[axis] - F.col("high")[axis]
        min_distances.append(F.greatest(gap_below, gap_above, F.lit(0.0)))
        max_distances.append(-F.least(gap_below, gap_above))
    return (
        visits.select("seeker", "position", F.col("cell").alias("parent"))
        .join(child_cells, "parent")
        .withColumn(
            "nearest_km", arc_km(reduce(F.hypot, min_distances)) - _TOLERANCE_KM
        )
        .withColumn(
            "farthest_km", arc_km(reduce(F.hypot, max_distances)) + _TOLERANCE_KM
        )
        .filter(F.col("nearest_km") <= radius_km)
        .drop("parent", "low", "high")
    )


def _find_pairs_within_radius(
    leaf_visits: DataFrame, members: DataFrame, radius_km: float
) -> DataFrame:
    return (
        leaf_visits.select("seeker", "cell")
        .join(members.select("cell", "target"), "cell")
        .withColumn("distance_km", great_circle_km(F.col("seeker"), F.col("target")))
        .filter(F.col("distance_km") <= radius_km)
        .drop("cell")
    )
