"""Group near-duplicate documents using similarity sketches, LSH banding and exact verification.

Documents with identical shingle sets are collapsed into one *node*. Nodes whose sketches match in
a band share a *bucket*. Every pair in a bucket is resolved without enumerating all pairs:

1. Compare each node with the smallest node (the *pivot*) of each of its buckets. This connects most
   duplicate groups, and nodes that are already connected need no further comparison.
2. In buckets that still contain multiple components, prune nodes whose component shares too few
   shingles with all other components combined. This eliminates buckets caused by boilerplate.
3. Compare the remaining nodes exhaustively across components, in tiles of bounded size.

Buckets are never capped or sampled, and every edge is verified against both full shingle sets.
"""

from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import from_list_array, parent_indices, to_list_array
from forecourt.llm.documents import to_keyed_rows, row_key, document_text
from forecourt.llm.links import contract_edges
from forecourt.llm.sketches import band_buckets, shingle_sets, similarity_sketches
from forecourt.llm.tasks import make_text_udf, to_struct
from forecourt.llm.words import WHITESPACE_SPLITTER
from forecourt.operators.components import with_component
from forecourt.operators.dedupe import first_per_key
from forecourt.operators.skew import salted_join
from forecourt.sources.scratch import ScratchSpace, materialize

# Per-node overhead added to the shingle count, so that tiles of tiny sets are also bounded.
_NODE_WEIGHT = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """When two documents are linked, and how they are looked for.

    With the defaults, a pair right at the threshold shares no bucket about 3 times in a million.
    """

    min_percent: int = 75
    shingle_words: int = 5
    bands: int = 48
    band_size: int = 5
    tile_shingles: int = 250_000

    def holds(
        self, n_common: Column | np.ndarray, size_sum: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check the Jaccard threshold, given the intersection size and the sum of the set sizes."""
        return (100 + self.min_percent) * n_common >= self.min_percent * size_sum


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``key``, ``n_shingles`` and the group representative's key (``keeper``) for each row.

    A group is a connected component of the similarity graph. Its representative has the smallest
    id, with nulls last and ties broken by text hash. Shingles are word n-grams, split on ASCII
    whitespace with A-Z lowercased, and are compared by 64-bit fingerprint.

    Text shorter than a shingle forms a single shingle, long text is never truncated, and null or
    wordless text matches nothing. Duplicate rows are all returned, and sharing an id alone does not
    make rows match. Empty input returns no rows, and extra columns are ignored regardless of their
    names.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        sketches = scratch.store(_compute_sketches(docs, config))
        nodes = scratch.store(_build_nodes(sketches))
        non_pivots = scratch.store(_non_pivot_members(nodes))
        pairs = scratch.store(non_pivots.select("node", "pivot").distinct())
        node_shingles = scratch.store(_load_shingle_sets(docs, nodes, pairs, config))

        edges = contract_edges(
            scratch.store(_verify_candidate_pairs(pairs, node_shingles, config))
        )
        labelled_nodes = scratch.store(
            with_component(nodes.drop("buckets"), "node", edges, "component")
        )
        cross_edges = _find_cross_component_edges(
            non_pivots, labelled_nodes, node_shingles, config, scratch
        )
        grouped_nodes = scratch.store(
            _merge_components(labelled_nodes, contract_edges(cross_edges))
        )
        return materialize(_with_representatives(sketches, grouped_nodes))


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`group_near_duplicates`.

    Exact duplicates of a representative are removed. Rows without words never match, so all are kept.
    """
    has_words = document_text().rlike(WHITESPACE_SPLITTER.pattern)
    representatives = (
        groups.filter(F.col("key") == F.col("keeper")).select("key").distinct()
    )
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    deduplicated = first_per_key(
        to_keyed_rows(docs.filter(has_words)), ["key"], [tiebreaker]
    )
    return (
        deduplicated.join(representatives, "key", "left_semi")
        .select("row.*")
        .union(docs.filter(~has_words))
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, config.shingle_words)
        sketches = similarity_sketches(
            shingles, offsets, config.bands * config.band_size
        )
        buckets = band_buckets(sketches, config.bands)
        digests = [
            blake2b(shingles[start:stop], digest_size=16).digest()
            for start, stop in pairwise(offsets)
        ]
        return to_struct(
            n_shingles=np.diff(offsets),
            digest=digests,
            buckets=to_list_array(
                buckets.ravel(), config.bands * np.arange(len(offsets))
            ),
        )

    return_type = "n_shingles bigint, digest binary, buckets array<bigint>"
    sketch = make_text_udf(docs.sparkSession, sketch_batch, return_type)(
        document_text()
    )
    return docs.select(row_key(), sketch.alias("sketch")).select(
        "key", "sketch.*", F.monotonically_increasing_id().alias("row")
    )


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Build one node per distinct shingle set, numbered by size, with its ``first`` row."""
    nulls_last_key = F.struct(F.col("key.doc_id").isNull().alias("lacks_id"), "key")
    return (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("n_shingles", "digest", "buckets")
        .agg(F.min(nulls_last_key).alias("first"))
        .orderBy("n_shingles", "digest")
        .withColumn("node", F.monotonically_increasing_id())
    )


def _non_pivot_members(nodes: DataFrame) -> DataFrame:
    """Pair the smallest node in each ``bucket``, its ``pivot``, with every other ``node`` in it."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n")
    )
    with_pivots = salted_join(
        members, buckets.filter(F.col("n") > 1), "bucket", "node", size="n"
    )
    return with_pivots.filter(F.col("node") != F.col("pivot")).drop("n")


def _load_shingle_sets(
    docs: DataFrame, nodes: DataFrame, pairs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Re-read the documents to compute ``shingles`` for the nodes that share a bucket."""

    def shingle_batch(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, config.shingle_words)
        return to_list_array(shingles.view(np.int64), offsets)

    candidate_nodes = pairs.select(
        F.explode(F.array("node", "pivot")).alias("node")
    ).distinct()
    candidate_keys = nodes.join(candidate_nodes, "node").select("node", "first.key")
    texts = docs.select(row_key(), document_text().alias("text"))
    candidate_texts = first_per_key(texts, ["key"], ["key"]).join(candidate_keys, "key")
    shingles = make_text_udf(docs.sparkSession, shingle_batch, "array<bigint>")(
        F.col("text")
    )
    return candidate_texts.select("node", shingles.alias("shingles"))


def _verify_candidate_pairs(
    pairs: DataFrame, node_shingles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    pair_shingles = salted_join(
        pairs, node_shingles.toDF("pivot", "others"), "pivot", "node"
    ).join(node_shingles, "node")
    n_common = F.size(F.array_intersect("shingles", "others")).cast("bigint")
    size_sum = F.size("shingles").cast("bigint") + F.size("others")
    return pair_shingles.filter(config.holds(n_common, size_sum)).select(
        "node", "pivot"
    )


def _find_cross_component_edges(
    non_pivots: DataFrame,
    labelled_nodes: DataFrame,
    node_shingles: DataFrame,
    config: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find the edges between components that the pivot comparisons missed."""
    members = non_pivots.join(
        labelled_nodes.select("node", "n_shingles", "component"), "node"
    )
    members = scratch.store(members.drop("pivot"))
    unresolved = scratch.store(
        _filter_multi_component_buckets(members).select(*members.columns)
    )
    candidate_nodes = unresolved.drop("bucket").distinct()
    shared_counts = scratch.store(
        _count_shared_shingles(candidate_nodes.join(node_shingles, "node"))
    )
    can_match = 100 * F.col("n_shared") >= config.min_percent * F.col("n_shingles")
    remaining = salted_join(unresolved, shared_counts, "component", "node").filter(
        can_match
    )
    task_assignments = scratch.store(
        _tile_pairs(scratch.store(remaining), config.tile_shingles)
    )
    tasks = salted_join(task_assignments, node_shingles, "node", "task").groupBy("task")
    return scratch.store(
        tasks.applyInArrow(lambda task: _compare_tiles(config, task), "a long, b long")
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that contain more than one component.

    Each row gains its bucket's heaviest component (``major``), that component's weight
    (``major_weight``) and the total weight of the other components (``minor_weight``).
    """
    weight = F.sum(F.col("n_shingles") + _NODE_WEIGHT).alias("weight")
    component_weights = members.groupBy("bucket", "component").agg(
        weight, F.count("*").alias("n")
    )
    buckets = component_weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "component"))["component"].alias("major"),
        F.max("weight").alias("major_weight"),
        (F.sum("weight") - F.max("weight")).alias("minor_weight"),
        F.sum("n").alias("n"),
    )
    return salted_join(
        members, buckets.filter("minor_weight > 0"), "bucket", "node", size="n"
    )


def _count_shared_shingles(nodes: DataFrame) -> DataFrame:
    """Count the shingles of each ``component`` that also occur in another, as ``n_shared``."""
    component_shingles = nodes.select(
        "component", F.explode("shingles").alias("shingle")
    ).distinct()
    shingle_counts = component_shingles.groupBy("shingle").agg(
        F.min("component").alias("component"), F.count("*")
    )
    unshared = shingle_counts.filter(shingle_counts[2] == 1).select(
        "component", F.lit(-1).alias("n")
    )
    signed_counts = component_shingles.select("component", F.lit(1).alias("n")).union(
        unshared
    )
    return signed_counts.groupBy("component").agg(F.sum("n").alias("n_shared"))


def _tile_pairs(members: DataFrame, tile_weight: int) -> DataFrame:
    """Assign nodes to comparison tasks, returning one row per ``node`` and ``task``.

    A task is a pair of tiles from one bucket, at most one of which is from its heaviest component.
    """
    minor_tiles = F.ceil(F.col("minor_weight") / tile_weight)
    major_tiles = F.ceil(F.col("major_weight") / tile_weight)
    is_major = F.col("component") == F.col("major")
    node_hash = F.xxhash64("node")
    tile = F.when(is_major, minor_tiles + F.pmod(node_hash, major_tiles))
    n_partners = minor_tiles + F.when(is_major, 0).otherwise(major_tiles)
    tile_pairs = _filter_multi_component_buckets(members).select(
        "bucket",
        "node",
        "component",
        tile.otherwise(F.pmod(node_hash, minor_tiles)).alias("tile"),
        F.explode(F.sequence(F.lit(0), n_partners - 1)).alias("partner"),
    )
    task_id = F.xxhash64(
        "bucket", F.least("tile", "partner"), F.greatest("tile", "partner")
    )
    return tile_pairs.select("node", "component", task_id.alias("task"))


def _compare_tiles(config: SimilarityConfig, task: pa.Table) -> pa.Table:
    """Return spanning forest edges connecting the task's components that contain similar sets."""
    shingles, offsets = from_list_array(task["shingles"])
    components = task["component"].to_numpy().copy()
    sizes = np.diff(offsets)
    bitsets = _build_bitsets(shingles, offsets, components)
    edges = []
    for node in range(1, len(sizes)):
        candidates = np.flatnonzero(components[:node] != components[node])
        n_common = np.bitwise_count(bitsets[candidates] & bitsets[node]).sum(
            axis=1, dtype=np.int64
        )
        matches = candidates[config.holds(n_common, sizes[candidates] + sizes[node])]
        for component in set(components[matches].tolist()):
            edges.append((component, components[node]))
            components[components == component] = components[node]
    return pa.table(
        [*np.array(edges, np.int64).reshape(-1, 2).T.copy()], names=["a", "b"]
    )


def _build_bitsets(
    shingles: np.ndarray, offsets: np.ndarray, components: np.ndarray
) -> np.ndarray:
    """Encode each set as a bitset over the shingles that occur in more than one component."""
    set_indices = parent_indices(offsets)
    unique_shingles, inverse = np.unique(shingles, return_inverse=True)
    reference_component = np.empty(len(unique_shingles), np.int64)
    is_shared = np.zeros(len(unique_shingles), bool)
    reference_component[inverse] = components[set_indices]
    is_shared[inverse[reference_component[inverse] != components[set_indices]]] = True
    shared_mask = is_shared[inverse]
    bit_indices = (np.cumsum(is_shared) - 1)[inverse[shared_mask]]
    bitsets = np.zeros((len(components), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets,
        (set_indices[shared_mask], bit_indices >> 6),
        1 << (bit_indices & 63).astype(np.uint64),
    )
    return bitsets


def _merge_components(labelled_nodes: DataFrame, cross_edges: DataFrame) -> DataFrame:
    """Add ``group``, the smallest component id reachable via the edges, including the node's own."""
    sizes = labelled_nodes.groupBy("component").count()
    groups = with_component(sizes, "component", cross_edges, "group")
    return salted_join(labelled_nodes, groups, "component", "node", size="count")


def _with_representatives(sketches: DataFrame, nodes: DataFrame) -> DataFrame:
    representative = F.min("first")["key"].alias("keeper")
    representatives = nodes.groupBy("group").agg(
        representative, F.count("*").alias("n")
    )
    by_node = salted_join(nodes, representatives, "group", "node", size="n")
    by_digest = by_node.select("digest", "keeper")
    joined = salted_join(sketches.drop("buckets"), by_digest, "digest", "row", "left")
    return joined.select(
        "key", "n_shingles", F.coalesce("keeper", "key").alias("keeper")
    )
