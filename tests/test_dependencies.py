"""Tests for PageRank against a dense matrix solution, and for strongly connected components."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from spanmill.operators.dependencies import (
    DAMPING,
    find_strongly_connected_components,
    page_rank,
)
from spanmill.plans.traces import service_rank
from tests.support import query_rows, data_dir, collect_sorted

EDGE_SCHEMA = "caller string, callee string, calls bigint"


def weight_matrix(edges):
    nodes = sorted({node for caller, callee, _ in edges for node in (caller, callee)})
    weights = np.zeros((len(nodes), len(nodes)))
    for caller, callee, calls in edges:
        weights[nodes.index(caller), nodes.index(callee)] = calls
    return nodes, weights


def assert_is_fixed_point(ranked_df, edges):
    nodes, weights = weight_matrix(edges)
    out_weights = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transition = out_weights / out_weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - DAMPING * transition.T,
        np.full(len(nodes), (1 - DAMPING) / len(nodes)),
    )
    rows = collect_sorted(ranked_df)
    assert [row[:3] for row in rows] == list(
        zip(nodes, weights.sum(axis=0), weights.sum(axis=1), strict=True)
    )
    assert [row[3] for row in rows] == pytest.approx(scores, abs=1e-10)


def test_service_rank_converges_to_fixed_point(spark):
    folder = data_dir("sf0.01")
    edges = [
        tuple(edge.values())
        for edge in query_rows(
            folder, "-- uses: dependency_edges\nFROM dependency_edges"
        )
    ]
    assert_is_fixed_point(service_rank(spark, folder), edges)


def test_page_rank_handles_cycles_dangling_nodes_and_unusual_names(spark):
    edges = [("a", "A", 1), ("A", "a", 1), ("A", "", 98), ("a ", "ü", 2**40)]
    assert_is_fixed_point(page_rank(spark.createDataFrame(edges, EDGE_SCHEMA)), edges)


def test_assigns_components_and_layers_to_chained_cycles(spark):
    rng = Random(4)
    cycles = [
        ["a", "k"],
        ["b", "m", "n", "o", "p", "q"],
        ["x"],
        ["c", "l", ""],
        ["d", "e"],
    ]
    pairs = {
        (cycle[index - 1], node)
        for cycle in cycles
        for index, node in enumerate(cycle)
        if len(cycle) > 1
    }
    pairs |= {
        (rng.choice(cycles[index]), rng.choice(cycles[index + 1]))
        for index in range(len(cycles) - 1)
    }
    edges = [(caller, callee, 1) for caller, callee in [*pairs, ("a", "e")]]
    assert collect_sorted(
        find_strongly_connected_components(spark.createDataFrame(edges, EDGE_SCHEMA))
    ) == sorted(
        (node, min(cycle), len(cycle), layer)
        for layer, cycle in enumerate(reversed(cycles))
        for node in cycle
    )
