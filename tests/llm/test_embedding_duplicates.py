import math
from collections import Counter

import numpy as np
import pytest

from cartilha.llm.embedding_duplicates import HyperplaneHash, find_embedding_duplicates
from cartilha.sources.scratch import create_local_df
from tests.llm.corpus import (
    brute_force_edges,
    brute_force_components,
    with_colliding_columns,
)
from tests.support import executed_plan, rows


def make_embeddings_df(spark, records, dtype="double"):
    return create_local_df(
        spark, records, f"vec_id bigint, embedding array<{dtype}>, label int"
    ).repartition(3)


def brute_force_duplicates(records):
    points = {
        vec_id: (np.array(vector) / np.linalg.norm(vector), label)
        for vec_id, vector, label in records
    }
    edges = brute_force_edges(points, lambda a, b: a[1] == b[1] and a[0] @ b[0] >= 0.93)
    degrees = Counter(node for edge in edges for node in edge)
    components = brute_force_components(points, edges)
    return rows(
        [
            (vec_id, degrees[vec_id], component, vec_id == component)
            for vec_id, component in components.items()
        ]
    )


def test_degrees_and_components_match_brute_force(spark, no_automatic_broadcast):
    rng = np.random.default_rng(1)
    centroid = rng.normal(size=16)
    angles = np.radians(np.arange(0, 180, 15))
    vectors = [
        *(centroid + rng.normal(scale=0.27, size=(90, 16))),
        *[centroid] * 60,
        *np.pad(np.stack([np.cos(angles), np.sin(angles)], axis=1), ((0, 0), (0, 14))),
        *rng.normal(size=(60, 16)),
    ]
    labels = [n % 5 == 0 and n < 150 for n in range(len(vectors))]
    records = list(
        zip(
            rng.permutation(len(vectors)).tolist(),
            np.array(vectors).tolist(),
            map(int, labels),
        )
    )
    lsh = HyperplaneHash(tables=40, bits=8)
    result_df = find_embedding_duplicates(
        make_embeddings_df(spark, records), hashing=lsh, block_rows=16
    )
    assert rows(result_df) == brute_force_duplicates(records)


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng, records = np.random.default_rng(2), []
    for pair, cosine in enumerate([0.9301] * 500 + [0.9299] * 100):
        (base, orthogonal), _ = (
            factor.T for factor in np.linalg.qr(rng.normal(size=(64, 2)))
        )
        rotated = cosine * base + math.sqrt(1 - cosine**2) * orthogonal
        records += [
            (2 * pair, base.tolist(), 0),
            (2 * pair + 1, (3 * rotated).tolist(), 0),
        ]
    dropped = rows(
        find_embedding_duplicates(make_embeddings_df(spark, records, "float")).filter(
            "NOT kept"
        ),
        "vec_id",
    )
    assert len(dropped) >= 495 and max(dropped) < (1000,)


def test_handles_edge_case_rows(spark):
    unmatchable_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2 + [[1.0, 2.0, 0.0]]
    records = [
        *[(10 + n, vector, 1) for n, vector in enumerate(unmatchable_vectors)],
        *[
            (1, [1.0, 2.0], 1),
            (2, [1e-300, 2e-300], 1),
            (3, [1e300, 2e300], 1),
            (3, [1e300, 2e300], 1),
        ],
        *[
            (4, [1.0, 2.0], 2),
            (5, [1.0, 2.0], None),
            (6, [1.0, 2.0], None),
            (None, [1.0, 2.0], 1),
        ],
    ]
    duplicates = [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), (3, 2, 1, False)]
    singletons = [
        (vec_id, 0, vec_id, True)
        for vec_id in (4, 5, 6, None, *range(10, 10 + len(unmatchable_vectors)))
    ]
    result_df = find_embedding_duplicates(
        with_colliding_columns(make_embeddings_df(spark, records))
    )
    assert rows(result_df) == rows(duplicates + singletons)
    assert find_embedding_duplicates(make_embeddings_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "block_size",
    [1000, 100, 60, 30],
    ids=["one block", "two blocks", "four blocks", "by code"],
)
def test_counts_each_candidate_pair_once_regardless_of_tile_size(spark, block_size):
    rng = np.random.default_rng(3)
    lsh = HyperplaneHash(tables=4, bits=6)
    centroids = np.repeat(rng.normal(size=(21, 8)), [120, *[4] * 20], axis=0)
    vectors = centroids + rng.normal(scale=0.2, size=centroids.shape)
    points = dict(
        enumerate(
            zip(
                vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
                lsh.codes(vectors),
            )
        )
    )
    edges = brute_force_edges(
        points, lambda a, b: (a[1] == b[1]).any() and a[0] @ b[0] >= 0.93
    )
    degrees = Counter(node for edge in edges for node in edge)
    components = brute_force_components(points, edges)
    embeddings_df = make_embeddings_df(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    result_df = find_embedding_duplicates(
        embeddings_df, hashing=lsh, block_rows=16, tile_bytes=2 * block_size * 80
    )
    assert rows(result_df) == rows(
        [
            (n, degrees[n], component, n == component)
            for n, component in components.items()
        ]
    )


def test_does_not_broadcast_based_on_file_size(spark, written_plans):
    records = [(n, [math.cos(n / 4), math.sin(n / 4)], 0) for n in range(8)]
    assert "Broadcast" not in executed_plan(
        find_embedding_duplicates(make_embeddings_df(spark, records))
    )
    [broadcast_plan] = [plan for plan in written_plans if "Broadcast" in plan]
    assert (
        broadcast_plan.count("BroadcastExchange") == 2
        and "posexplode" not in broadcast_plan
    )
