import math

import numpy as np
import pytest

from bidloom.llm import bit_slices
from bidloom.llm.top_k import BitSlicedIndex, quantise


def embeddings(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    return vectors.selectExpr("*", "1 AS score", "2 AS vector", "3 AS rank")


def brute_force_top_k(vectors, query_ids, k):
    ranked = []
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        ranked += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return sorted(ranked)


@pytest.mark.parametrize(
    "n_attributes, top", [(1, 1), (3, 2), (8, 256), (21, 1000), (64, 2**20)]
)
def test_bitmap_sums_equal_integer_sums_up_to_a_constant(n_attributes, top):
    rng = np.random.default_rng(top)
    values = rng.integers(0, top + 1, (n_attributes, 130))
    weights = rng.integers(-top, top + 1, (9, n_attributes))
    values[:, 0], weights[0], weights[1], weights[2] = top, top, -top, -1
    sums = bit_slices.weighted_sums(bit_slices.to_bit_slices(values), weights)
    decoded_sums = sum(
        bits.astype(object) << bit_pos
        for bit_pos, bits in enumerate(bit_slices.unpack_bits(sums))
    )
    offsets = decoded_sums[:, :130] - weights @ values
    assert (offsets == offsets[:, :1]).all()


@pytest.mark.parametrize("k", [1, 5, 200])
def test_top_k_breaks_ties_by_row_order(k):
    rng = np.random.default_rng(k)
    scores = rng.integers(0, 40, (20, 150))
    mask = rng.random((20, 150)) < 0.8
    queries, rows = bit_slices.select_top_k_rows(
        bit_slices.to_bit_slices(scores), bit_slices.pack_bits(mask), k
    )
    for query in range(20):
        expected = sorted(
            np.flatnonzero(mask[query]), key=lambda row: -scores[query, row]
        )[:k]
        assert list(rows[queries == query]) == sorted(expected)


def test_multi_block_search_matches_brute_force(spark):
    matrix = np.random.default_rng(0).normal(0, 0.2, (400, 11)).astype(np.float32)
    matrix[::3] = matrix[0]
    rows = [(7 * i - 100, vector) for i, vector in enumerate(matrix.tolist())]
    vectors = quantise(embeddings(spark, rows))
    index = BitSlicedIndex.build(vectors, rows_per_block=70)
    result = index.search(vectors.filter("vec_id % 10 = 0"), k=5, queries_per_block=16)
    quantised = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows
    }
    assert sorted(result.collect()) == brute_force_top_k(
        quantised, [n for n in quantised if n % 10 == 0], 5
    )


def test_handles_edge_case_vectors(spark):
    valid = [
        (1, [1.0, -0.001]),
        (1, [1.0, -0.001]),
        (2, []),
        (3, [0.5]),
        (4, [-1.0, 2.0, 3.0]),
    ]
    invalid = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf],
        [1e30, 1.0],
    ]
    vectors = quantise(
        embeddings(spark, [*valid, *enumerate(invalid, 10), (None, [1.0])])
    )
    expected = {1: [256, -1], 2: [], 3: [128], 4: [-256, 512, 768]}
    assert dict(vectors.collect()) == expected
    index = BitSlicedIndex.build(vectors, rows_per_block=1)
    assert sorted(index.search(vectors, k=5).collect()) == brute_force_top_k(
        expected, expected, 5
    )
    self_match = index.search(vectors.filter("vec_id = 1"), k=1, skip_own_id=False)
    assert self_match.collect() == [(1, 1, 1, 256**2 + 1)]
