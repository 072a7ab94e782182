"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size, not with its diameter, and the number of edges
never grows. A node's neighbours are only aggregated and joined, never collected into a list,
and the edges of a high-degree node are spread over many tasks.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.skew import salted_join
from forecourt.sources.scratch import ScratchSpace, materialize


def with_component(
    nodes: DataFrame, node_column: str, links: DataFrame, output_column: str
) -> DataFrame:
    """Add ``output_column`` with the minimum node id in each node's connected component.

    ``links`` is an edge list with two columns of node ids. Edge direction, duplicates and
    self-loops are ignored.
    """
    roots = _converge_to_stars(links).toDF(node_column, "_root")
    return (
        nodes.join(roots, node_column, "left")
        .withColumn(output_column, F.coalesce("_root", node_column))
        .drop("_root")
    )


def _converge_to_stars(links: DataFrame) -> DataFrame:
    """Iterate until every ``high`` node has a single edge, to its component's minimum node."""
    steps = cycle([_large_star, _small_star])
    with ScratchSpace(links.sparkSession) as scratch:
        links = scratch.store(_orient_edges(links))
        while not _is_star_forest(links):
            previous_links, links = links, scratch.store(next(steps)(links))
            scratch.release(previous_links)
        return materialize(links)


def _orient_edges(links: DataFrame) -> DataFrame:
    edges = links.toDF("a", "b").filter(F.col("a") != F.col("b"))
    oriented = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    return oriented.distinct()


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("high", "low")
    joined = salted_join(links, min_neighbours, "low", spread_by="high", how="left")
    return _orient_edges(joined.select("high", F.coalesce("least", "low")))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = salted_join(links, _min_neighbours(links), "high", spread_by="low")
    return _orient_edges(joined.select(source_node, "least"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = links.unpivot([], ["high", "low"], "side", "node")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"),
        F.bool_or(F.col("side") == "high").alias("is_high"),
    )
    return degrees.filter(F.col("is_high") & (F.col("degree") > 1)).isEmpty()
