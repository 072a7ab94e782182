from itertools import pairwise
from random import Random

from forecourt.operators.components import with_component
from tests.building import frame
from tests.operators.brute_force import connected_components


def collect_components(
    spark, nodes: range, edges: list[tuple[int, int]]
) -> dict[int, int]:
    edges = frame(spark, edges, "a bigint, b bigint")
    return dict(
        with_component(
            spark.range(nodes.start, nodes.stop), "id", edges, "root"
        ).collect()
    )


def test_long_shuffled_chain_forms_single_component(spark):
    chain = Random(1).sample(range(-5, 400), 405)
    assert set(
        collect_components(spark, range(-5, 400), list(pairwise(chain))).values()
    ) == {-5}


def test_matches_brute_force_on_random_graph_with_hub_self_loops_and_duplicate_edges(
    spark,
):
    rng = Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(120)]
    edges += [(299, node) for node in range(200, 300)] + edges[:10]
    assert collect_components(spark, range(320), edges) == connected_components(
        range(320), edges
    )
