"""Tests that compare graph path lengths with brute-force reference implementations."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lockstep.operators import graphs
from lockstep.operators.graphs import compute_longest_paths, find_nearest_targets
from tests.support import assert_rows_equal


def _generate_random_graphs(seed):
    """Return the edges of many small disjoint graphs of varying density, with self-loops, cycles and duplicate edges."""
    rng, edges = random.Random(seed), []
    for offset in range(0, 6000, 30):
        size = rng.randrange(2, 30)
        acyclic = rng.random() < 0.5
        for _ in range(rng.randrange(1, 2 * size)):
            node = rng.randrange(size)
            successor = rng.randrange(size)
            if not acyclic:
                edges.append((offset + node, offset + successor))
            elif node != successor:
                edges.append(
                    (offset + max(node, successor), offset + min(node, successor))
                )
    return edges


def _reference_longest_paths(edges):
    successors, hops = defaultdict(set), {}
    for node, successor in edges:
        successors[node].add(successor)
    nodes = {node for edge in edges for node in edge}
    while ready := [
        node for node in nodes - hops.keys() if successors[node] <= hops.keys()
    ]:
        hops.update(
            {
                node: max(
                    (hops[successor] + 1 for successor in successors[node]), default=0
                )
                for node in ready
            }
        )
    return [(node, hops.get(node)) for node in nodes]


def _reference_nearest_targets(edges, targets):
    nearest = {target: (0, target) for target in targets}
    while frontier := [
        (node, nearest[successor])
        for node, successor in edges
        if successor in nearest and node not in nearest
    ]:
        for node, (hops, target) in sorted(frontier, reverse=True):
            nearest[node] = (hops + 1, target)
    return [(node, *hops_and_target) for node, hops_and_target in nearest.items()]


def _create_graph_dfs(spark, edges, targets=()):
    return spark.createDataFrame(edges, "node int, next int"), spark.createDataFrame(
        [(t,) for t in targets], "node int"
    )


@pytest.fixture
def passes(monkeypatch):
    """Record the paths of the tables written by graph contraction, one per pass."""
    written_paths = []
    original_write = graphs.write_table
    monkeypatch.setattr(
        graphs,
        "write_table",
        lambda df, path: written_paths.append(path) or original_write(df, path),
    )
    return written_paths


@pytest.fixture(params=[0, 25, 1_500, graphs.MAX_SMALL_GRAPH])
def graph(request, monkeypatch):
    """Return a graph ID column that groups nodes into one large graph and many small ones.

    The size threshold is parametrized to exercise contraction, search and combinations of both.
    """
    monkeypatch.setattr(graphs, "MAX_SMALL_GRAPH", request.param)
    return F.greatest(F.floor(F.col("node") / 30), F.lit(150))


def test_longest_paths_match_topological_traversal(spark, graph):
    edges = _generate_random_graphs(seed=1)
    assert_rows_equal(
        compute_longest_paths(_create_graph_dfs(spark, edges)[0], graph),
        _reference_longest_paths(edges),
    )


def test_nearest_targets_match_breadth_first_search(spark, graph):
    edges = _generate_random_graphs(seed=2)
    targets = random.Random(3).choices(range(6000), k=700)
    assert_rows_equal(
        find_nearest_targets(*_create_graph_dfs(spark, edges, targets), graph),
        _reference_nearest_targets(edges, targets),
    )


def test_long_chains_and_cycles_take_few_passes(spark, passes, monkeypatch):
    monkeypatch.setattr(graphs, "MAX_SMALL_GRAPH", 0)
    chain = [(node + 1, node) for node in range(500)]
    cycle = [(1000 + node, 1000 + (node + 1) % 301) for node in range(301)]
    edges_df, targets_df = _create_graph_dfs(spark, chain + cycle, [0, 1000])
    assert_rows_equal(
        compute_longest_paths(edges_df, F.lit(0)),
        _reference_longest_paths(chain + cycle),
    )
    assert_rows_equal(
        find_nearest_targets(edges_df, targets_df, F.lit(0)),
        _reference_nearest_targets(chain + cycle, [0, 1000]),
    )
    assert 0 < len(passes) <= 26


def test_small_graph_skips_contraction_regardless_of_depth(spark, passes):
    edges = [(node + step, node) for node in range(3000) for step in (1, 2)]
    edges_df, targets_df = _create_graph_dfs(spark, edges, [0])
    assert (
        compute_longest_paths(edges_df, F.lit(0)).filter("node = 3000").first().hops
        == 3000
    )
    assert (
        find_nearest_targets(edges_df, targets_df, F.lit(0))
        .filter("node = 3000")
        .first()
        .hops
        == 1500
    )
    assert not passes


def test_no_edges(spark, graph):
    edges_df, targets_df = _create_graph_dfs(spark, [], [4])
    assert_rows_equal(compute_longest_paths(edges_df, graph), [])
    assert_rows_equal(find_nearest_targets(edges_df, targets_df, graph), [(4, 0, 4)])
