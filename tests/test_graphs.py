"""Tests for the graph algorithms against brute-force references."""

import itertools
import random

import numpy as np
import pytest

from tests.building import make_df, collect_sorted_tuples
from wayclock.operators import graphs
from wayclock.operators.components import connected_components


def test_page_rank_matches_linear_system_solution_on_large_graph(spark):
    # A ring graph with extra random edges. Every hundredth node is dangling (no outgoing edges).
    rng, n_nodes = np.random.default_rng(0), 2000
    weights = np.roll(np.eye(n_nodes, dtype=int), 1, axis=1)
    weights[tuple(rng.integers(n_nodes, size=(2, 3000)))] = rng.integers(1, 9, 3000)
    weights[::100] = 0
    edges = [(int(a), int(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())]
    weights[::100] = 1
    expected = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * (weights.T / weights.sum(axis=1)),
        np.full(n_nodes, 0.15 / n_nodes),
    )
    ranks = graphs.page_rank(
        make_df(spark, edges, "source bigint, target bigint, weight bigint"),
        tolerance=1e-9,
    )
    assert (
        np.abs([score for _, score in collect_sorted_tuples(ranks)] - expected).sum()
        < 2e-9
    )


def test_shortest_paths_match_floyd_warshall(spark):
    rng = random.Random(3)
    nodes = range(9)
    edges = []
    expected = []
    for scope in (1, 2):
        shortest = {
            pair: (rng.randint(1, 4), 1)
            for pair in rng.sample(list(itertools.permutations(nodes, 2)), 16)
        }
        edges += [(scope, *pair, cost) for pair, (cost, _) in shortest.items()]
        for via, start, end in itertools.permutations(nodes, 3):
            if (start, via) in shortest and (via, end) in shortest:
                candidate = tuple(
                    map(sum, zip(shortest[start, via], shortest[via, end]))
                )
                shortest[start, end] = min(
                    candidate, shortest.get((start, end), candidate)
                )
        expected += [(scope, *pair, *path) for pair, path in shortest.items()]
    graph = make_df(
        spark, edges, "scope int, source bigint, target bigint, cost bigint"
    )
    assert collect_sorted_tuples(graphs.shortest_paths(graph, "scope")) == sorted(
        expected
    )


def test_shortest_paths_scale_to_many_origins_and_enforce_size_limit(
    spark, monkeypatch
):
    path_graph = make_df(
        spark,
        [(1, n, n + 1, 2) for n in range(2000)],
        "scope int, source bigint, target bigint, cost bigint",
    )
    correct_paths = graphs.shortest_paths(path_graph, "scope").filter(
        "n_edges = destination - origin and cost = 2 * n_edges"
    )
    assert collect_sorted_tuples(correct_paths.groupBy("origin").count()) == [
        (origin, 2000 - origin) for origin in range(2000)
    ]

    monkeypatch.setattr(graphs, "MAX_PACKED_BYTES", 1000)
    with pytest.raises(ValueError, match="too large"):
        graphs.shortest_paths(path_graph, "scope")


def test_connected_components_handles_long_chains_and_large_stars_across_partitions(
    spark, tight_limits
):
    rng = random.Random(5)
    edges = [
        *itertools.pairwise(rng.sample(range(3000), 3000)),
        *((9000, leaf) for leaf in range(5000, 7000)),
    ]
    edges += [(3001, 3000), (3000, 3001), (4000, 4000), (4001, None)]
    rng.shuffle(edges)
    expected = [(node, 0) for node in range(3000)] + [(3000, 3000), (3001, 3000)]
    expected += [(node, 5000) for node in [*range(5000, 7000), 9000]]
    graph = make_df(spark, edges, "source bigint, target bigint").repartition(7)
    assert collect_sorted_tuples(connected_components(graph)) == expected
