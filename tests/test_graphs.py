"""Tests for the graph algorithms on random and deliberately deep graphs."""

import random

import numpy as np
import pytest

from pagemill.operators import graphs
from pagemill.operators.ranking import page_rank
from pagemill.queries.crawl_reports import host_link_rank
from tests.brute_force import dataset, results
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def passes(monkeypatch):
    """Return a list that tracks the scratch tables written by the algorithm under test."""
    scratch_tables = []

    class TrackedScratchTable(graphs.ScratchTable):
        def __init__(self, *args, **kwargs):
            super().__init__(*args, **kwargs)
            scratch_tables.append(self)

    monkeypatch.setattr(graphs, "ScratchTable", TrackedScratchTable)
    return scratch_tables


def compute_exact_ranks(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[nodes.index(source), nodes.index(target)] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores))


def test_resolves_long_chains_and_cycles_in_few_passes(spark, passes):
    chain = [(node, node + 1) for node in range(300)]
    cyclic = [(node, node + 1) for node in range(1000, 1050)] + [
        (1050, 1020),
        (2000, 2000),
    ]
    resolved_df = graphs.resolve_pointer_chains(
        spark.createDataFrame(chain + cyclic, "node long, target long")
    )
    assert_same_rows(
        resolved_df,
        [(node, 300, 300 - node) for node, _ in chain]
        + [(node, None, None) for node, _ in cyclic],
    )
    assert len(passes) <= 12


def test_connected_components_on_shuffled_path_star_and_random_edges(spark):
    rng = random.Random(5)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(100, 140))]
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(60)]
    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    assert_same_rows(
        components_df,
        [
            (node, min(component))
            for node, component in results.components(edges).items()
        ],
    )


@pytest.mark.parametrize("slice_links", [20, 1000])
def test_bfs_distances_on_random_graph(spark, slice_links):
    rng = random.Random(9)
    edges = [(rng.randrange(150), rng.randrange(160)) for _ in range(260)] + [
        (n, None) for n in (7, 70, 140)
    ]
    distances_df = graphs.multi_source_bfs(
        spark.createDataFrame(edges, "node long, parent long"), slice_links
    )
    assert_same_rows(distances_df, results.compute_depths(edges))


@pytest.mark.parametrize("naming", ["rising", "falling", "random"])
def test_bfs_traverses_crawler_trap_in_few_passes(spark, passes, naming):
    """Run BFS on an undated calendar of bidirectionally linked pages, reachable by a long path and a shortcut.

    The calendar spans all four slices or, with random node IDs, crosses the boundary between two.
    """
    node_ids = {
        "rising": range(501),
        "falling": range(500, -1, -1),
        "random": random.Random(1).sample(range(501), 501),
    }
    calendar = node_ids[naming]
    edges = [(calendar[0], None), (calendar[20], calendar[0])]
    edges += [*zip(calendar, calendar[1:]), *zip(calendar[1:], calendar)]
    if naming == "random":
        edges += [(page, page - 1) for page in (*range(-1700, 0), *range(1000, 2700))]
    distances_df = graphs.multi_source_bfs(
        spark.createDataFrame(edges, "node long, parent long"), len(edges) // 4 + 1
    )
    assert_same_rows(distances_df, results.compute_depths(edges))
    assert len(passes) <= 10


def test_page_rank_with_dangling_nodes_rank_sink_and_salted_sources(spark):
    edges = [
        ("a", "b", 3),
        ("a", "c", 1),
        ("b", "a", 1),
        ("d", "a", 2),
        ("b", "x", 1),
        ("x", "y", 1),
        ("y", "x", 5),
    ]
    edges_df = spark.createDataFrame(edges, "source string, target string, weight long")
    ranks_df = page_rank(edges_df, tolerance=1e-3, edges_per_task=1)
    assert dict(collect_rows(ranks_df)) == pytest.approx(
        compute_exact_ranks(edges), abs=1e-3
    )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_host_ranks_match_linear_system_solution(spark, datasets, data):
    edges = [
        (row[0], row[1], row[3])
        for row in results.host_link_graph(dataset.load(datasets[data]))
    ]
    assert dict(collect_rows(host_link_rank(spark, datasets[data]))) == pytest.approx(
        compute_exact_ranks(edges), rel=1e-7
    )
