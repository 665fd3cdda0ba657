import math

import numpy as np
import pytest

from cartilha.llm.top_k import quantize, top_k_inner_product
from cartilha.sources.scratch import create_local_df
from tests.llm.corpus import with_colliding_columns
from tests.support import rows


def make_quantized_vectors(spark, records):
    return quantize(
        with_colliding_columns(
            create_local_df(spark, records, "vec_id bigint, embedding array<double>")
        )
    )


def brute_force_top_k(records, query_ids, k):
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in records
    }
    results = []
    for query_id in query_ids:
        scores = [
            (
                -sum(a * b for a, b in zip(quantized[query_id], quantized[vec_id])),
                vec_id,
            )
            for vec_id in quantized
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows(results)


@pytest.mark.parametrize("lists, block_rows", [(2, 32_768), (5, 40)])
def test_top_k_matches_brute_force(spark, lists, block_rows):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(600, 12))
    matrix[400:] = matrix[7]
    matrix[:100] = np.rint(matrix[:100])
    records = list(zip(rng.permutation(600).tolist(), matrix.tolist()))
    vectors = make_quantized_vectors(spark, records)
    actual_df = top_k_inner_product(
        vectors.filter("vec_id % 6 = 0"), vectors, lists=lists, block_rows=block_rows
    )
    assert rows(actual_df) == brute_force_top_k(records, range(0, 600, 6), 10)


def test_top_k_handles_edge_case_vectors(spark):
    valid = [
        (0, [1.0, -2.0]),
        (1, [-1.0, 0.5]),
        (2, []),
        (3, [0.3]),
        (4, [9e5 + 0.1, 1, 2]),
        (5, [9e5 + 0.3, -0.001]),
    ]
    invalid = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (10, [1e300]),
        (None, [1.0]),
    ]
    vectors = make_quantized_vectors(
        spark, [*valid, *invalid, valid[0], (1, [5.0, 5.0])]
    )
    assert rows(top_k_inner_product(vectors, vectors)) == brute_force_top_k(
        valid, range(6), 10
    )


def test_empty_or_single_vector_input_returns_no_matches(spark):
    for records in ([], [(0, [1.0])]):
        vectors = make_quantized_vectors(spark, records)
        assert rows(top_k_inner_product(vectors, vectors)) == []
