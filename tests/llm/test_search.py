"""Top-k vector search, checked against a brute-force reference."""

import math
from itertools import zip_longest

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthgrid.llm.mtree import MTree
from hearthgrid.llm.queries import nearest_embeddings
from hearthgrid.llm.search import top_k
from hearthgrid.sources.tables import create_local_df
from tests.compare import assert_rows, assert_same_table
from tests.llm.support import run_reference_sql


def vectors(spark, rows, element_type="long"):
    return create_local_df(spark, rows, f"vec_id long, embedding array<{element_type}>")


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip_longest(query, vector, fillvalue=0)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -s)
            for rank, (s, vec_id) in enumerate(scored[:k], 1)
        )


def make_clustered_vectors(rng, n):
    return (
        rng.normal(size=(40, 12))[rng.integers(40, size=n)] * 200
        + rng.normal(size=(n, 12)) * 5
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda rng: rng.integers(-2, 3, (3000, 3)),
        lambda rng: rng.integers(-50, 50, (3000, 64)) * rng.integers(0, 9, (3000, 1)),
        lambda rng: np.where(
            rng.random((3000, 1)) < 0.6, 7, rng.integers(-9, 9, (3000, 8))
        ),
        lambda rng: np.zeros((700, 4), np.int64),
        lambda rng: make_clustered_vectors(rng, 5000).astype(np.int64),
    ],
    ids=["ties", "unequal lengths", "copies", "zeros", "clusters"],
)
def test_mtree_returns_exact_top_k(make):
    points = make(np.random.default_rng(0))
    ids = np.arange(len(points))
    scores = (points[::37] @ points.T).astype(float)
    scores[ids[::37, None] == ids] = -np.inf
    result = MTree(points).search(points[::37], 9, ids[::37], ids)
    np.testing.assert_array_equal(
        result.rows, np.argsort(-scores, kind="stable")[:, :9]
    )


def test_mtree_prunes_most_candidates_on_clustered_data():
    points = make_clustered_vectors(np.random.default_rng(1), 16_000)
    points = points / np.linalg.norm(points, axis=1, keepdims=True)
    ids = np.arange(16_000)
    tree = MTree(points)
    tree.search(points[:400], 10, ids[:400], ids)
    assert tree.n_scored < 0.25 * 400 * 16_000


def test_top_k_matches_brute_force_across_shards_and_blocks(spark):
    rng = np.random.default_rng(2)
    rows = list(enumerate(rng.integers(-3, 4, (400, 5)).tolist()))
    rows += [
        rows[0],
        rows[5],
        (400, []),
        (401, [1, 2]),
        (420, [2**30 + 1] * 5),
        (421, [2**30 + 3] * 5),
    ]
    df = vectors(spark, [*rows, (None, [9] * 5), (440, None), (460, [9, None])])
    df = df.withColumns({name: F.lit(1) for name in ("id", "score", "tile")})
    result_df = top_k(df.where("vec_id % 20 = 0"), df, 6, shard_rows=90, block_rows=8)
    queries = dict(row for row in rows if row[0] % 20 == 0).items()
    assert sorted(map(tuple, result_df.collect())) == sorted(
        brute_force_top_k(queries, rows, 6)
    )


def test_skips_non_finite_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [0.5, 1.0]),
        (1, [math.nan, 1.0]),
        (2, [-math.inf, 1.0]),
        (3, [-2.0, 0.25]),
    ]
    df = vectors(spark, rows, "double")
    assert_rows(top_k(df, df, 5), [(0, 1, 3, -0.75), (3, 1, 0, -0.75)])


def test_empty_queries_or_candidates_return_no_rows(spark):
    non_empty_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    assert (
        top_k(non_empty_df, empty_df, 3)
        .union(top_k(empty_df, non_empty_df, 3))
        .isEmpty()
    )


def test_query_matches_reference_sql(spark, folder):
    expected = run_reference_sql("nearest_embeddings", folder)
    assert_same_table(nearest_embeddings(spark, folder).toArrow(), expected)
