import random

from cartilha.llm.components import connected_components
from cartilha.sources.scratch import create_local_df
from tests.llm.corpus import brute_force_components
from tests.support import rows


def test_labels_path_star_and_random_graphs_with_min_node_id(
    spark, no_automatic_broadcast
):
    rng = random.Random(1)
    path = rng.sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *[(900, leaf) for leaf in range(100, 400)],
        *[(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)],
        (2000, 2000),
    ]
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        create_local_df(spark, [*edges, *edges, (None, 5)], "a bigint, b bigint")
    )
    assert dict(rows(result_df)) == {
        node: component for node, component in expected.items() if node != component
    }


def test_empty_edge_list_returns_no_components(spark):
    assert connected_components(
        create_local_df(spark, [], "a bigint, b bigint")
    ).isEmpty()
