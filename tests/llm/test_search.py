"""Tests for maximum inner product and approximate nearest neighbour search, compared against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from ballast.llm import queries
from ballast.llm.equivalent_sql import INNER_PRODUCT_MATCHES
from ballast.llm.search import partitioning, reranking
from ballast.llm.search.ball_tree import NO_SCORE, BallTree
from ballast.llm.search.inner_product import top_inner_products
from ballast.llm.search.learned_index import build_index, nearest_neighbours
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_embeddings,
    run_corpus_sql,
    read_table_rows,
    with_extra_columns,
)

INVALID_EMBEDDINGS = [
    (100, None),
    (101, []),
    (102, [1, None]),
    (103, [math.nan, 1]),
    (104, [math.inf, 1]),
    (105, [1, 1, 1]),
]


def make_clustered_vectors(count, dim=8):
    rng = np.random.default_rng(8)
    centroids = rng.normal(size=(25, dim))
    return (
        centroids[rng.integers(25, size=count)] + 0.1 * rng.normal(size=(count, dim))
    ).astype(np.float32)


def brute_force_top_k(vectors, query_ids, count, score_fn, sign):
    """Return the top `count` (query_id, rank, vec_id, score) rows per query, using vector positions as IDs."""
    rows = []
    for query_id in query_ids:
        scores = score_fn(vectors, vectors[query_id])
        top_ids = [
            int(vec_id)
            for vec_id in np.argsort(sign * scores, kind="stable")
            if vec_id != query_id
        ][:count]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def top_k_by_dot_product(vectors, query_ids, count):
    return brute_force_top_k(
        np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(int),
        query_ids,
        count,
        np.dot,
        -1,
    )


def top_k_by_distance(vectors, query_ids, count=10):
    def euclidean_distances(points, query):
        return np.sqrt(((points - query) ** 2).sum(axis=1))

    return brute_force_top_k(
        np.array(vectors, float), query_ids, count, euclidean_distances, 1
    )


def recall(actual, expected):
    return len(
        {(row[0], row[2], row[3]) for row in actual}
        & {(row[0], row[2], row[3]) for row in expected}
    ) / len(expected)


def test_inner_product_query_matches_sql(spark, large_data):
    expected = run_corpus_sql(INNER_PRODUCT_MATCHES, large_data)
    assert_same_rows(queries.inner_product_matches(spark, large_data), expected)


def test_sharded_search_matches_brute_force_with_tied_scores(spark):
    vectors = np.round(make_clustered_vectors(1_500))
    vectors[::3] = vectors[0]
    df = make_embeddings(spark, enumerate(vectors))
    actual = top_inner_products(
        df.filter(col("vec_id") % 20 == 0), df, 5, shard_rows=130, block_rows=40
    )
    assert sorted(actual.collect()) == top_k_by_dot_product(
        vectors, range(0, 1_500, 20), 5
    )


def test_ball_tree_bounds_and_score_threshold_prune_most_candidates():
    points = np.floor(256 * make_clustered_vectors(8_000).astype(float))
    tree = BallTree(np.arange(len(points)), points)
    query_ids = np.array([0])
    baseline = tree.search(query_ids, points[:1], np.array([NO_SCORE]), 5)
    with_threshold = tree.search(query_ids, points[:1], 2 * baseline.scores[:, 0], 5)
    assert with_threshold.scored < baseline.scored < 0.25 * len(points)
    assert (with_threshold.scores == NO_SCORE).all()


def test_inner_product_search_handles_edge_case_vectors(spark):
    vectors = [
        [-0.001, 1],
        [0, 0],
        [1, 1],
        [1, 1],
        [8_000_001, 0.004],
        [8_000_001, 0.008],
    ]
    rows = [
        *enumerate(vectors),
        (2, [1, 1]),
        (None, [9, 9]),
        (106, [1e30, 1]),
        *INVALID_EMBEDDINGS,
    ]
    df = with_extra_columns(make_embeddings(spark, rows), "vector", "score", "shard")
    assert sorted(top_inner_products(df, df, 9).collect()) == top_k_by_dot_product(
        vectors, range(6), 9
    )
    assert top_inner_products(df, df.limit(0), 5).isEmpty()


def test_approximate_neighbours_query_meets_recall_target(spark, large_data):
    vectors = [
        row["embedding"]
        for row in sorted(
            read_table_rows(large_data, "embeddings"), key=lambda row: row["vec_id"]
        )
    ]
    actual = sorted(queries.approximate_neighbours(spark, large_data).collect())
    expected = top_k_by_distance(vectors, range(0, len(vectors), 100))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    assert recall(actual, expected) >= 0.9


def test_clustered_vectors_meet_recall_target_with_few_probes(spark, monkeypatch):
    monkeypatch.setattr(reranking, "SHARD_ROWS", 500)
    monkeypatch.setattr(reranking, "BLOCK_ROWS", 300)
    vectors = make_clustered_vectors(3_000)
    vectors[::3] = vectors[0]
    df = make_embeddings(spark, enumerate(vectors))
    index = build_index(df, max_fit_rows=1_000)
    assert sum(index.sizes.values()) == len(vectors) and index.probes <= 3 < len(
        index.sizes
    )
    actual = nearest_neighbours(index, df.filter(col("vec_id") % 2 == 0)).collect()
    assert recall(actual, top_k_by_distance(vectors, range(0, 3_000, 2))) >= 0.9


def test_graph_partitions_are_balanced_with_small_edge_cut():
    vectors = make_clustered_vectors(1_000).astype(float)
    edges = np.array(
        [(row[0], row[2]) for row in top_k_by_distance(vectors, range(1_000))]
    )
    labels = partitioning.partition_graph(vectors, edges, 8, np.random.default_rng(0))
    assert np.bincount(labels).max() <= math.ceil(
        partitioning.MAX_IMBALANCE * 1_000 / 8
    )
    assert np.mean(labels[edges[:, 0]] != labels[edges[:, 1]]) < 0.1


def test_nearest_neighbour_search_handles_edge_case_vectors(spark):
    vectors = [[1, 1], [1, 1], [1, 2], [2, 1], [1, 0], [2.0**100, 1]]
    rows = [
        *enumerate(vectors),
        (1, [1, 1]),
        (None, [1, 1]),
        (106, [0, -0.0]),
        *INVALID_EMBEDDINGS,
    ]
    df = with_extra_columns(
        make_embeddings(spark, rows), "vector", "score", "partition"
    )
    assert sorted(
        nearest_neighbours(build_index(df), df).collect()
    ) == top_k_by_distance(vectors, range(6))


@pytest.mark.parametrize("rows", [[], [(0, [1, 2])]])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    df = make_embeddings(spark, rows)
    assert not nearest_neighbours(build_index(df), df).collect()
