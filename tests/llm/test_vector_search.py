"""Tests comparing branch-and-bound vector search with brute-force scoring of all pairs."""

import math
import random

import pytest

from ordermart.llm.vector_search import quantize, find_top_k_inner_products
from tests.llm.corpus import with_conflicting_columns

INVALID_VECTORS = [
    (901, None),
    (902, [1.0, None]),
    (903, [math.nan]),
    (904, [-math.inf]),
    (None, [9.0]),
]


def run_vector_search(spark, rows, **options):
    vectors = quantize(
        with_conflicting_columns(
            spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        )
    )
    return sorted(
        map(
            tuple,
            find_top_k_inner_products(
                vectors.filter("vec_id % 50 = 0"), vectors, **options
            ).collect(),
        )
    )


def search_brute_force(rows):
    vectors = {vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows}
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % 50 == 0):
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], v)), i)
            for i, v in vectors.items()
            if i != query_id
        ]
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:5], 1)
        )


@pytest.mark.parametrize(
    "spread, block_components", [(0.2, 1 << 21), (0.2, 2000), (200_000.0, 1 << 21)]
)
def test_search_matches_brute_force(spark, spread, block_components):
    rng = random.Random(0)
    centroids = [[rng.gauss(0, spread) for _ in range(70)] for _ in range(15)]
    rows = [
        (i, [x + rng.gauss(0, spread * (i % 3) / 4) for x in rng.choice(centroids)])
        for i in range(-2500, 700)
    ]
    rows += [(800, []), (850, [0.0] * 70), (900, [-1.0, 2.0]), rows[0]]
    assert run_vector_search(
        spark, rows + INVALID_VECTORS, block_components=block_components
    ) == list(search_brute_force(rows))


def test_handles_fewer_than_k_candidates(spark):
    assert run_vector_search(spark, [(0, [1.0]), (1, [-0.5]), *INVALID_VECTORS]) == [
        (0, 1, 1, -32768)
    ]
    assert run_vector_search(spark, [(0, [1.0])]) == run_vector_search(spark, []) == []
