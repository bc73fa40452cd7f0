"""Tests that connected components of large groups are computed exactly without an all-pairs comparison."""

import random
from itertools import combinations, pairwise

import numpy as np

from pagemill.llm.linking import SimilarityJoinResult
from tests.comparing import assert_same_rows
from tests.llm.corpus import expected_components


def make_single_group_search(spark, num_nodes, edges, block_nodes):
    """Return a similarity join with all nodes in one candidate group, and an accumulator counting compared pairs."""
    adjacency = np.zeros((num_nodes, num_nodes), bool)
    comparisons = spark.sparkContext.accumulator(0)
    adjacency[tuple(np.sort(edges).T)] = True

    def compare(tile, candidate_mask):
        nodes = tile["node"].to_numpy()
        comparisons.add(int(candidate_mask.sum()))
        left, right = np.nonzero(candidate_mask & adjacency[np.ix_(nodes, nodes)])
        return left, right, np.ones(len(left))

    nodes_df = spark.range(num_nodes).selectExpr(
        "id AS content", "id AS node", "1L AS copies"
    )
    members_df = nodes_df.selectExpr("*", "0L AS group", f"1D / {block_nodes} AS share")
    return (
        SimilarityJoinResult(
            nodes_df.selectExpr("node AS doc_id", "content"),
            nodes_df,
            members_df,
            compare,
        ),
        comparisons,
    )


def test_connects_clique_and_leaf_nodes_with_few_comparisons(spark):
    """Ten leaf nodes each attach to the clique by a single edge, and five nodes are isolated."""
    clique = range(1000)
    leaf_edges = [(7 * i, 1000 + i) for i in range(10)]
    result, comparisons = make_single_group_search(
        spark, 1015, [*combinations(clique, 2), *leaf_edges], block_nodes=20
    )
    assert_same_rows(
        result.components(),
        [(node, 0 if node < 1010 else node) for node in range(1015)],
    )
    assert comparisons.value < 0.15 * 1015 * 1014 / 2


def test_connects_bridged_cliques_and_chains(spark):
    nodes = random.Random(3).sample(range(200), 200)
    edges = [
        *combinations(nodes[:70], 2),
        *combinations(nodes[70:120], 2),
        (nodes[0], nodes[70]),
    ]
    edges += [*combinations(nodes[120:150], 2), *pairwise(nodes[150:190])]
    result, _ = make_single_group_search(spark, 200, edges, block_nodes=10)
    assert_same_rows(
        result.components(), [row[:2] for row in expected_components(range(200), edges)]
    )
