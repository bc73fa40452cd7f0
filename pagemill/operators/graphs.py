"""Graph traversal using iterative joins.

Each iteration is materialized to a scratch table, which truncates the lineage, survives executor loss and
gives Spark accurate sizes for join planning. Skew from high-degree nodes is handled in two ways: every
aggregation combines map-side, and joins are between plain materialized tables, the plan shape whose
skewed partitions adaptive query execution can split.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit, spark_partition_id

from pagemill.scratch import ScratchTable, materialize

_JUMPS_PER_PASS = 3


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve each chain of (node, target) pointers to its terminal node by pointer jumping.

    Returns node, last and hops; last and hops are null if the chain leads into a cycle.

    A node has at most one pointer. Each iteration follows several of the previous iteration's pointers,
    so the distance covered grows geometrically: a million hops take ten iterations. Acyclic chains
    resolve in order of length, so once an iteration resolves none, the rest lead into cycles.
    """
    state = ScratchTable(
        pointers.selectExpr("node", "target", "1L AS hops", "false AS done")
    )
    resolved_count = 0
    while resolved_count < state.count:
        advanced = state.rows.where("NOT done")
        next_hops = state.rows.toDF("target", "further", "more_hops", "ends")
        for _ in range(_JUMPS_PER_PASS):
            advanced = advanced.join(next_hops, "target", "left").selectExpr(
                "node",
                "coalesce(further, target) AS target",
                "hops + coalesce(more_hops, 0) AS hops",
                "coalesce(ends, true) AS done",
            )
        previous_state = state
        state = ScratchTable(
            advanced.unionByName(state.rows.where("done")), finished=count_if("done")
        )
        previous_state.drop()
        if state.totals["finished"] == resolved_count:
            break
        resolved_count = state.totals["finished"]
    return state.rows.selectExpr(
        "node", "if(done, target, NULL) AS last", "if(done, hops, NULL) AS hops"
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return node and root, the smallest node in its component, for a two-column undirected edge list.

    Each iteration links every node to its smallest neighbour, contracts the resulting trees into their
    roots and continues on the remaining edges. The node count halves at least every two iterations.
    """

    def deduplicate_edges(pairs: DataFrame) -> ScratchTable:
        normalized = pairs.toDF("a", "b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        )
        return ScratchTable(normalized.where("high != low").distinct())

    edges, levels = deduplicate_edges(edge_list), []
    while edges.count or not levels:
        parent_pointers = (
            edges.rows.groupBy("high").agg(F.min("low")).toDF("node", "target")
        )
        roots = resolve_pointer_chains(parent_pointers).select("node", "last")
        levels.append(roots)
        high_mapped = (
            edges.rows.join(roots.toDF("high", "high_root"), "high")
            .select("high_root", "low")
            .distinct()
        )
        contracted = high_mapped.join(roots.toDF("low", "low_root"), "low", "left")
        edges = deduplicate_edges(
            contracted.selectExpr("high_root", "coalesce(low_root, low)")
        )
    members = reduce(DataFrame.union, levels)
    if len(levels) > 1:
        members = resolve_pointer_chains(members.toDF("node", "target")).select(
            "node", "last"
        )
    return members.union(members.select("last", "last").distinct()).toDF("node", "root")


def _search_block(links: pa.Table, known: pa.Table) -> pa.Table:
    """Run a shortest-path search from the frontier within one block and return new or improved labels."""
    children = defaultdict(list)
    for parent, node in zip(links["parent"].to_pylist(), links["node"].to_pylist()):
        children[parent].append(node)
    visited = known.select(["depth", "start", "node"])
    labels = list(zip(*visited.to_pydict().values()))
    best_labels = {label[2]: label for label in labels}
    updates = {}
    heap = sorted(compress(labels, known["is_new"].to_pylist()))
    while heap:
        depth, start, parent = label = heapq.heappop(heap)
        for node in children[parent] if label == best_labels[parent] else ():
            candidate = depth + 1, start, node
            if node not in best_labels or candidate < best_labels[node]:
                best_labels[node] = updates[node] = candidate
                heapq.heappush(heap, candidate)
    return pa.Table.from_pylist(
        [dict(zip(visited.schema.names, row)) for row in updates.values()],
        visited.schema,
    )


def multi_source_bfs(edges: DataFrame, edges_per_slice: int = 250_000) -> DataFrame:
    """Return node, depth and start: each node's distance to its nearest start node, and that start node.

    `edges` has node and parent columns. A null parent marks a start node. Ties go to the smallest
    start node. Unreachable nodes have null depth and start.

    Standard breadth-first search takes one iteration per level, and a crawler trap is thousands of
    levels deep. Its addresses are similar, though, so the edges are range-partitioned into slices, and
    in each iteration a task searches a block of two slices to any depth. The iteration count then
    depends on how often a path crosses block boundaries. Blocks shift by one slice per iteration, so no
    trap stays split across a boundary, and only blocks that contain a frontier node are searched.
    """
    deduped = ScratchTable(edges.select("node", "parent").distinct())
    num_slices = math.ceil(deduped.count / edges_per_slice) or 1
    partitioned = deduped.rows.where("parent IS NOT NULL").repartitionByRange(
        num_slices, "parent", "node"
    )
    links = materialize(partitioned.withColumn("slice", spark_partition_id()))
    node_slices = materialize(links.selectExpr("parent AS node", "slice").distinct())

    starts = deduped.rows.where("parent IS NULL").selectExpr(
        "node", "struct(0L AS depth, node AS start) AS label"
    )
    frontiers = [ScratchTable(starts)]
    while frontiers[-1].count:
        block_expr = f"(slice + {len(frontiers) % 2}) DIV 2 AS block"
        node_blocks = node_slices.selectExpr("node", block_expr).distinct()
        active = materialize(
            node_blocks.join(frontiers[-1].rows, "node", "left_semi")
            .select("block")
            .distinct()
        )
        labels = _best_labels(frontiers)
        visited = (
            node_blocks.join(active, "block", "left_semi")
            .join(labels, "node")
            .select("*", "label.*")
        )
        block_links = (
            links.selectExpr("parent", "node", block_expr)
            .join(active, "block", "left_semi")
            .groupBy("block")
        )
        schema = visited.select("depth", "start", "node").schema
        candidates = block_links.cogroup(visited.groupBy("block")).applyInArrow(
            _search_block, schema
        )
        best = (
            candidates.groupBy("node")
            .agg(expr("min(struct(depth, start)) AS offer"))
            .join(labels, "node", "left")
        )
        frontiers.append(
            ScratchTable(
                best.where("label IS NULL OR offer < label").selectExpr(
                    "node", "offer AS label"
                )
            )
        )
    return (
        deduped.rows.select("node")
        .distinct()
        .join(_best_labels(frontiers), "node", "left")
        .select("node", "label.*")
    )


def _best_labels(frontiers: Sequence[ScratchTable]) -> DataFrame:
    """Return each visited node's minimum label across all iterations, with is_new set if the last one produced it."""
    flagged = (
        table.rows.withColumn("is_new", lit(table is frontiers[-1]))
        for table in frontiers
    )
    by_node = reduce(DataFrame.union, flagged).groupBy("node")
    return by_node.agg(F.min("label").alias("label"), F.max("is_new").alias("is_new"))
