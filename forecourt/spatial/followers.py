"""Detect nearby stations that follow each other's price moves with a one-day lag.

A move is a (date, direction) pair. A follower's moves must contain a large share of its leader's,
shifted by one day, which makes this a set-overlap join. It uses the prefix and positional filters
of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008): two stations are
a candidate pair only if they match on a grid cell and one of their rarest moves. There are no false
negatives, and a dense cell is split into one join key per move, which limits skew.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.geo import cartesian_km, great_circle_km
from forecourt.models.history import day_over_day_prices
from forecourt.operators.layout import spread_for_fan_out
from forecourt.operators.proximity import grid_cell, grid_cells_around
from forecourt.sources.scratch import materialize

# A move is encoded as 2 * epoch day, plus 1 for an increase, so adding 2 shifts it by one day.
_NEXT_DAY = 2


def follower_pairs(
    prices: DataFrame,
    positions: DataFrame,
    radius_km: float = 1,
    min_followed: int = 5,
    min_share: float = 0.5,
) -> DataFrame:
    """Return leader-follower pairs whose matching moves meet the count and share thresholds."""
    is_increase = F.col("new_price") > F.col("old_price")
    station_moves = materialize(
        day_over_day_prices(prices, ["station_id"])
        .filter(F.col("new_price") != F.col("old_price"))
        .groupBy(F.col("station_id").alias("id"))
        .agg(
            F.collect_list(
                F.unix_date("date") * _NEXT_DAY + is_increase.cast("int")
            ).alias("moves")
        )
        .filter(F.size("moves") >= min_followed)
        .join(positions, "id")
        .select("id", "moves", F.struct("latitude", "longitude").alias("place"))
    )
    min_overlap_by_share = F.ceil(F.size("moves") * Decimal(str(min_share))).cast("int")
    leaders = station_moves.withColumns(
        {
            "moves": F.transform("moves", lambda move: move + _NEXT_DAY),
            "needed": F.greatest(min_overlap_by_share, F.lit(min_followed)),
        }
    )
    followers = station_moves.withColumn("needed", F.lit(min_followed))
    n_followed = F.size(F.array_intersect("leader.moves", "follower.moves"))
    return (
        _candidates(leaders, followers, radius_km)
        .join(leaders.alias("leader"), F.col("leader_id") == F.col("leader.id"))
        .join(followers.alias("follower"), F.col("follower_id") == F.col("follower.id"))
        .filter(n_followed >= F.col("leader.needed"))
        .select(
            "leader_id",
            "follower_id",
            F.size("leader.moves").cast("bigint").alias("n_moves"),
            n_followed.cast("bigint").alias("n_followed"),
        )
        .withColumn("follow_share", F.col("n_followed") / F.col("n_moves"))
    )


def _candidates(
    leaders: DataFrame, followers: DataFrame, radius_km: float
) -> DataFrame:
    """Return candidate pairs within the radius that pass the prefix and positional filters."""
    # Small enough to broadcast: at most two rows per calendar day.
    move_counts = F.broadcast(
        followers.select(F.explode("moves").alias("move")).groupBy("move").count()
    )

    def get_prefix_moves(stations: DataFrame) -> DataFrame:
        frequency_window = Window.partitionBy("id").orderBy(F.desc("count"), "move")
        return (
            stations.select("id", "place", "needed", F.explode("moves").alias("move"))
            .join(move_counts, "move")
            .transform(spread_for_fan_out, "id")
            .withColumn("left", F.row_number().over(frequency_window))
            .filter(F.col("left") >= F.col("needed"))
            .withColumn("position", cartesian_km(F.col("place")))
        )

    position = F.col("position")
    neighbour_cells = F.explode(grid_cells_around(position, radius_km))
    leader_prefixes = get_prefix_moves(leaders).withColumn("cell", neighbour_cells)
    follower_prefixes = get_prefix_moves(followers).withColumn(
        "cell", grid_cell(position, radius_km)
    )
    return (
        leader_prefixes.alias("leader")
        .join(follower_prefixes.alias("follower"), ["move", "cell"])
        .filter(F.col("follower.left") >= F.col("leader.needed"))
        .filter(F.col("leader.id") != F.col("follower.id"))
        .filter(
            great_circle_km(F.col("leader.place"), F.col("follower.place")) <= radius_km
        )
        .select(
            F.col("leader.id").alias("leader_id"),
            F.col("follower.id").alias("follower_id"),
        )
        .distinct()
    )
