"""Turn candidate groups into matching pairs and connected components, the last stage of every similarity join.

Rows with the same content are deduplicated into one node, so exact duplicates add no comparisons. Each
group of nodes is split into blocks of bounded size, and each pair of blocks (a tile) is compared
independently. This distributes a group of any size across the cluster without missing a match. For
connected components, a tile emits only a spanning forest and a match count per node, so the output is
never quadratic in the group size.

A large group is usually dominated by one cluster of near-duplicates, so most of its tiles are skipped:
nodes already known to be in the same clique or connected component are not compared.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, explode, expr, greatest, least, lit

from pagemill.llm.batches import changes
from pagemill.operators.graphs import connected_components
from pagemill.operators.grouping import salted_left_join
from pagemill.scratch import ScratchTable, materialize
from pagemill.sources.tables import column_names

# Takes a tile's rows and a square mask of pairs to compare. Returns the matching pairs' row indices and scores.
TileComparator = Callable[
    [pa.RecordBatch, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]

BLOCK_NODES = 512

# Up to this many blocks, an all-pairs comparison shuffles no more data than working out which tiles to skip.
_IS_LARGE_GROUP = "blocks > 6"

_TILE_KEYS = ("group", "low_block", "high_block")
_FOREST_COLUMNS = "node long, root long, links long"
_OUTPUT_BATCH_ROWS = 1 << 16


class _BlockedGroups:
    """Group members partitioned into blocks. Groups with nothing to compare are dropped.

    Members that satisfy `is_settled` need not be compared with each other. They go into separate blocks,
    numbered after the open (unsettled) ones. `members` is read more than once. Its rows are salted to
    spread a large group across tasks.
    """

    def __init__(self, members: DataFrame, is_settled: str = "false"):
        n_salts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._members = members.selectExpr(
            "*", f"pmod(hash(node), {n_salts}) AS salt", f"{is_settled} AS is_settled"
        )
        partial_sizes = self._members.groupBy("group", "salt").agg(
            expr("count(*) AS nodes"),
            expr("sum(if(is_settled, 0, share)) AS open"),
            expr("sum(if(is_settled, share, 0)) AS settled"),
        )
        n_nodes, open_blocks, settled_blocks = (
            ceil(F.sum(name).over(Window.partitionBy("group")))
            for name in ("nodes", "open", "settled")
        )
        sizes = partial_sizes.select(
            "group", "salt", n_nodes, open_blocks, open_blocks + settled_blocks
        )
        group_sizes = sizes.toDF(
            "group", "salt", "group_nodes", "open_blocks", "blocks"
        )
        self._sizes = ScratchTable(
            group_sizes.where("group_nodes > 1 AND open_blocks > 0"),
            large=F.max(expr(_IS_LARGE_GROUP)),
        )

    @property
    def has_large_groups(self) -> bool:
        return bool(self._sizes.totals["large"])

    def of_large_groups(self) -> DataFrame:
        """Return the members of large groups, with the group size in group_nodes."""
        return self._members.join(
            materialize(self._sizes.rows.where(_IS_LARGE_GROUP)), ["group", "salt"]
        )

    def tiles(self, neighbours_only: str = "false") -> DataFrame:
        """Replicate each member to every tile that includes its block.

        Where `neighbours_only` is true, a block is paired only with itself and its two adjacent blocks.
        """
        block_offset = (
            "pmod(xxhash64(node), if(is_settled, blocks - open_blocks, open_blocks))"
        )
        neighbours = "array_distinct(array(pmod(block - 1, blocks), block, pmod(block + 1, blocks)))"
        paired_blocks = f"if({neighbours_only}, {neighbours}, sequence(0, if(is_settled, open_blocks, blocks) - 1))"
        return (
            self._members.join(self._sizes.rows, ["group", "salt"])
            .withColumn(
                "block", expr(f"if(is_settled, open_blocks, 0) + {block_offset}")
            )
            .withColumn("other", explode(expr(paired_blocks)))
            .withColumns(
                {
                    "low_block": least("block", "other"),
                    "high_block": greatest("block", "other"),
                }
            )
            .drop(
                "share",
                "salt",
                "is_settled",
                "group_nodes",
                "open_blocks",
                "blocks",
                "other",
            )
        )


def _iter_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each tile of a sorted partition, with a mask of the pairs assigned exclusively to it."""

    def iter_tile_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in batches:
            keys = np.array([batch[name].to_numpy() for name in _TILE_KEYS])
            starts = np.flatnonzero(
                np.any([changes(key) for key in keys], axis=0)
            ).tolist()
            for start, stop in pairwise([*starts, len(batch)]):
                yield keys[:, start].tolist(), batch.slice(start, stop - start)

    for (_, low_block, high_block), parts in groupby(iter_tile_slices(), itemgetter(0)):
        tile = pa.concat_batches([part for _, part in parts])
        nodes = tile["node"].to_numpy()
        blocks = tile["block"].to_numpy()
        yield tile, (nodes[:, None] < nodes) & (
            (blocks[:, None] != blocks) | (low_block == high_block)
        )


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's connected component, given the edges (left, right)."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _to_pairs(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray, scores: np.ndarray
) -> list[np.ndarray]:
    nodes = tile["node"].to_numpy()
    return [nodes[left], nodes[right], scores.astype(np.float64)]


def _to_forest(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray, _scores: np.ndarray
) -> list[np.ndarray]:
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    matched = np.flatnonzero(degrees)
    return [
        nodes[matched],
        nodes[_find_component_roots(len(tile), left, right)[matched]],
        degrees[matched].astype(np.int64),
    ]


def _to_cross_component_forest(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray, scores: np.ndarray
) -> list[np.ndarray]:
    """Build a spanning forest of the edges between nodes that are currently in different components."""
    roots = tile["root"].to_numpy()
    roots_differ = roots[left] != roots[right]
    return _to_forest(
        tile, left[roots_differ], right[roots_differ], scores[roots_differ]
    )


def _build_clique_forest(central_members: DataFrame) -> DataFrame:
    """Build a spanning forest of each group's central members. A node counts only in its lowest-numbered such group."""
    assignments = materialize(
        central_members.groupBy("node", "copies").agg(F.min("group").alias("group"))
    )
    totals = assignments.groupBy("group").agg(
        expr("min(node) AS root"), expr("sum(copies) AS total")
    )
    joined = salted_left_join(assignments, totals, "group", spread_by="node")
    return joined.selectExpr("node", "root", "total - copies AS links").where(
        "links > 0"
    )


def _find_multi_component_groups(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return group, node, root and in_largest for groups that span several components.

    in_largest flags the nodes of the group's largest component.
    """
    with_roots = materialize(
        members.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
    )
    component_sizes = with_roots.groupBy("group", "root").count()
    groups = component_sizes.groupBy("group").agg(
        expr("count(*) AS classes"), expr("max(struct(count, root)) AS largest")
    )
    multi_component = salted_left_join(
        with_roots, groups, "group", spread_by="node"
    ).where("classes > 1")
    return multi_component.selectExpr(
        "group", "node", "root", "root = largest.root AS in_largest"
    )


@dataclass(frozen=True)
class SimilarityJoinResult:
    """The result of a similarity join, exposed as `classes`, as `components`, or as `pairs` and `membership`.

    `rows` has doc_id and content, which is null for rows known to have no match. `nodes` has one row
    per content, with node (its smallest doc_id) and copies. `members` has one row per node per candidate
    group: group, node, copies, `share` (the fraction of a block it occupies) and the columns `compare` needs.
    `central`, if the metric supports it, selects members that are guaranteed to form a clique in each group.
    """

    rows: DataFrame
    nodes: DataFrame
    members: DataFrame
    compare: TileComparator
    central: Callable[[DataFrame], DataFrame] | None = None

    @property
    def tiles(self) -> DataFrame:
        """The members, replicated so that each pair in a group is compared in exactly one tile."""
        return self._blocks.tiles()

    def pairs(self) -> DataFrame:
        """Return left_id, right_id and similarity once per match between distinct contents, with left_id < right_id."""
        return self._report(
            self.tiles, _to_pairs, "left_id long, right_id long, similarity double"
        )

    def membership(self) -> DataFrame:
        """Map each doc_id to the representative_id that identifies it in `pairs`."""
        joined = salted_left_join(self.rows, self.nodes, "content", spread_by="doc_id")
        return joined.selectExpr(
            "doc_id", "coalesce(node, doc_id) AS representative_id"
        )

    def classes(self) -> DataFrame:
        """Return the rows with component_id, the smallest doc_id in their connected component, and n_links.

        n_links is the number of matches, including exact duplicates. Matches among the central members
        of a large group are counted without comparing them.
        """
        if self.central and self._blocks.has_large_groups:
            cliques = materialize(
                _build_clique_forest(self.central(self._blocks.of_large_groups()))
            )
            forest = materialize(
                self._bridges(self.members, cliques.drop("links")).unionByName(cliques)
            )
        else:
            forest = materialize(self._report(self.tiles, _to_forest, _FOREST_COLUMNS))
        roots = connected_components(forest.drop("links"))
        degrees = forest.groupBy("node").agg(F.sum("links").alias("links"))
        result = self._rows_with(
            degrees.join(roots, "node"), "copies - 1 + coalesce(links, 0) AS n_links"
        )
        return result.withColumn("n_links", coalesce("n_links", lit(0)))

    def components(self) -> DataFrame:
        """Return `classes` without n_links, which allows skipping comparisons in sparse clusters as well as dense ones.

        The first pass compares each block of a large group only with itself and its neighbours, which connects
        most of a cluster. The second compares nodes outside the group's largest component with the whole group.
        Every skipped edge already has both endpoints in the same component, so the result is exact.
        """
        forest = self._report(
            self._blocks.tiles(neighbours_only=_IS_LARGE_GROUP),
            _to_forest,
            _FOREST_COLUMNS,
        )
        roots = connected_components(forest.drop("links"))
        if self._blocks.has_large_groups:
            cross_edges = ScratchTable(
                self._bridges(self._blocks.of_large_groups(), roots).drop("links")
            )
            if cross_edges.count:
                roots = connected_components(roots.union(cross_edges.rows))
        return self._rows_with(roots)

    @cached_property
    def _blocks(self) -> _BlockedGroups:
        return _BlockedGroups(self.members)

    def _bridges(self, group_members: DataFrame, roots: DataFrame) -> DataFrame:
        """Build a spanning forest of the cross-component edges in the given groups, using the known component roots."""
        multi_component = materialize(
            _find_multi_component_groups(group_members.select("group", "node"), roots)
        )
        blocks = _BlockedGroups(
            self.members.join(multi_component, ["group", "node"]),
            is_settled="in_largest",
        )
        return self._report(blocks.tiles(), _to_cross_component_forest, _FOREST_COLUMNS)

    def _rows_with(self, roots: DataFrame, *node_exprs: str) -> DataFrame:
        """Add component_id and per-node SQL expressions to the rows, given the roots of the matched nodes."""
        with_roots = self.nodes.join(roots, "node", "left")
        node_components = with_roots.selectExpr(
            "content", "coalesce(root, node) AS component_id", *node_exprs
        )
        joined = salted_left_join(
            self.rows, node_components, "content", spread_by="doc_id"
        ).drop("content")
        return joined.withColumn("component_id", coalesce("component_id", "doc_id"))

    def _report(
        self,
        tiles: DataFrame,
        format_matches: Callable[..., list[np.ndarray]],
        schema: str,
    ) -> DataFrame:
        compare = self.compare
        names = column_names(schema)

        def compare_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer, buffered_rows = [], 0
            for tile, pair_mask in _iter_tiles(batches):
                left, right, scores = compare(tile, pair_mask)
                if len(left):
                    buffer.append(
                        pa.record_batch(
                            format_matches(tile, left, right, scores), names
                        )
                    )
                    buffered_rows += len(buffer[-1])
                if buffered_rows >= _OUTPUT_BATCH_ROWS:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_rows = [], 0
            if buffer:
                yield pa.concat_batches(buffer)

        return (
            tiles.repartition(*_TILE_KEYS)
            .sortWithinPartitions(*_TILE_KEYS)
            .mapInArrow(compare_partition, schema)
        )
