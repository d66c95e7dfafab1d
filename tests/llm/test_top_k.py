"""Test threshold-based top-k search against brute-force scoring."""

import math
from random import Random

import pytest
from pyspark.sql.functions import lit

from barloom.llm import queries, queries_sql
from barloom.llm.top_k import HIGHEST, LOWEST, TileLayout, quantise, top_k
from tests.comparing import assert_same_rows, run_sql

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    rows = []
    for query_id, query_vector in sorted(vectors.items()):
        scores = {
            i: sum(a * b for a, b in zip(query_vector, v))
            for i, v in vectors.items()
            if i != query_id
        }
        top_matches = sorted(
            (-min(max(score, LOWEST), HIGHEST), i) for i, score in scores.items()
        )[:k]
        rows += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(top_matches, 1)
        ]
    return rows


@pytest.mark.parametrize(
    ("layout", "k"),
    [(TileLayout(), 5), (TileLayout(50, 7, 3), 5), (TileLayout(200, 60, 9), 500)],
)
def test_top_k_matches_brute_force(spark, layout, k):
    rng = Random(1)
    vectors = {i: [rng.randint(-4, 4) for _ in range(7)] for i in range(-10, 70)}
    vectors |= dict.fromkeys(range(100, 140), [3] * 7)
    vectors |= dict(
        enumerate([[0] * 7, [], [5], [1] * 9, [2**55 + 1], [-(2**62)] * 7], 200)
    )
    invalid_rows = [
        (None, [9] * 7),
        (300, None),
        (301, [9, None]),
        (0, vectors[0]),
        (1, [99]),
    ]
    vectors_df = spark.createDataFrame([*vectors.items(), *invalid_rows], SCHEMA)
    vectors_df = vectors_df.withColumn("cutoff", lit("mine"))
    assert sorted(
        top_k(vectors_df, vectors_df, k, layout).collect()
    ) == brute_force_top_k(vectors, k)


def test_nearest_embeddings_query_matches_sql(spark, supplied):
    data_dir = str(supplied / "sf0.1")
    expected = run_sql(queries_sql.NEAREST_EMBEDDINGS_SQL, data_dir)
    assert_same_rows(queries.nearest_embeddings(spark, data_dir), expected)


def test_only_finite_vectors_are_quantised(spark):
    vectors = [[0.5, -0.01], [], None, [1.0, None], [math.nan], [-math.inf]]
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "x array<float>"
    )
    assert vectors_df.select(quantise("x", 64)).collect() == [
        ([32, -1],),
        ([],),
        *[(None,)] * 4,
    ]


def test_top_k_returns_no_rows_without_candidates(spark):
    df = spark.createDataFrame([(1, [1])], SCHEMA)
    for inputs in ((df, df), (df, df.limit(0)), (df.limit(0), df)):
        assert top_k(*inputs, 3).count() == 0
