"""Tests for nearest-neighbour search: kd-tree traversal order, early stopping and recall against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.building import collect_sorted_tuples
from tests.llm.corpora import make_documents_df, read_table_rows
from wayclock.llm import queries
from wayclock.llm.kd_tree import KdTree
from wayclock.llm.neighbours import (
    SearchConfig,
    chi_square_quantile,
    find_nearest_neighbours,
)

SCHEMA = "vec_id bigint, embedding array<float>"


def validate_and_compute_recall(
    results: list[tuple], vectors: np.ndarray, query_stride: int
) -> float:
    """Return recall@5, asserting that every query has five neighbours in rank order with exact scores."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    n_correct = 0
    for query_id in range(0, len(unit_vectors), query_stride):
        similarities, (_, ranks, ids, scores) = unit_vectors @ unit_vectors[
            query_id
        ], zip(*(row for row in results if row[0] == query_id))
        assert (
            ranks == (1, 2, 3, 4, 5)
            and query_id not in ids
            and list(scores) == sorted(scores, reverse=True)
        )
        assert scores == pytest.approx(similarities[list(ids)], abs=1e-12)
        n_correct += sum(
            similarities[list(ids)]
            >= np.sort(np.delete(similarities, query_id))[-5] - 1e-12
        )
    return n_correct / len(results)


@pytest.mark.parametrize("n_points", [1, 3, 700])
def test_kd_tree_yields_all_points_in_distance_order(n_points):
    points = np.random.default_rng(0).integers(0, 6, (n_points, 3)).astype(float)
    query = np.array([1.2, 3.0, 4.9])
    tree = KdTree(points, 6)
    distances = ((points - query) ** 2).sum(axis=1)
    order = np.concatenate(list(tree.nearest_first(query, reach=lambda: math.inf)))
    assert sorted(order) == list(range(n_points)) and distances[order] == pytest.approx(
        np.sort(distances)
    )
    within_radius = [
        point
        for batch in tree.nearest_first(query, reach=lambda: 5.0)
        for point in batch
    ]
    assert sorted(within_radius) == np.flatnonzero(distances <= 5).tolist()
    assert tree.leaf_distances(query)[tree.leaf_of(query[None])] == 0


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.8415, abs=1e-3)
    assert chi_square_quantile(0.99, 12) == pytest.approx(26.217, abs=1e-3)


def test_recall_on_corpus(spark, medium_dataset):
    rows = read_table_rows(medium_dataset, "embeddings", "vec_id", "embedding")
    vectors = np.array([vector for _, vector in sorted(rows)])
    assert (
        validate_and_compute_recall(
            collect_sorted_tuples(queries.embedding_neighbours(spark, medium_dataset)),
            vectors,
            50,
        )
        >= 0.95
    )


def test_recall_across_many_cells_with_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 24))[rng.integers(0, 30, 3000)] + rng.normal(
        0, 0.5, (3000, 24)
    )
    vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    embeddings_df = make_documents_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    config = SearchConfig(sample_rows=400, task_rows=100)
    results = collect_sorted_tuples(
        find_nearest_neighbours(embeddings_df, col("vec_id") % 10 == 0, config)
    )
    assert validate_and_compute_recall(results, vectors, 10) >= 0.97
    assert [row[2] for row in results if row[0] == 30] == [0, 3, 6, 9, 12]


def test_early_stopping_still_returns_five_neighbours(spark):
    vectors = (
        np.random.default_rng(1)
        .normal(size=(2000, 32))
        .astype(np.float32)
        .astype(float)
    )
    embeddings_df = make_documents_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    config = SearchConfig(confidence=0.3, task_rows=500)
    assert (
        0.3
        <= validate_and_compute_recall(
            collect_sorted_tuples(
                find_nearest_neighbours(embeddings_df, col("vec_id") % 10 == 0, config)
            ),
            vectors,
            10,
        )
        < 1
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [0.0, 2.0]),
        (1, [0.0, -1.0]),
        (5, [4.0]),
        (7, [-1.0, 0.0]),
    ]
    embeddings_df = make_documents_df(
        spark,
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)],
        SCHEMA,
    )
    results = collect_sorted_tuples(
        find_nearest_neighbours(embeddings_df, col("vec_id") % 2 == 0)
    )
    assert results == [(0, 1, 5, 1.0), (0, 2, 1, 0.0), (0, 3, 3, 0.0), (0, 4, 7, -1.0)]


def test_empty_input_returns_no_neighbours(spark):
    assert (
        find_nearest_neighbours(
            make_documents_df(spark, [], SCHEMA), lit(True)
        ).collect()
        == []
    )
