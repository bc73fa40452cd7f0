"""An exact self-join of documents on the Jaccard similarity of their word shingles.

The join is size-aware, following Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical
Guarantees" (SIGMOD 2018). It uses prefix filtering: with shingles sorted by ascending frequency, the
prefixes of similar sets must overlap. Small sets are joined on fixed-size subsets of their prefixes,
which unrelated sets seldom share. Large sets have too many subsets and are joined through an inverted
index of single shingles. The size boundary between the two is chosen to minimize estimated cost.

Frequencies, ordering and the boundary affect only performance. Every match is verified on the full
sets, with shingles compared by 64-bit hashes.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pagemill.llm.batches import RaggedArray, make_chunked_udf, sanitize_text
from pagemill.llm.linking import BLOCK_NODES, SimilarityJoinResult
from pagemill.llm.words import shingles, tokenize_whitespace
from pagemill.operators.grouping import top_n_per_group, salted_left_join
from pagemill.scratch import ScratchTable, materialize, materialize_with_cleanup

# Cost of shuffling a key and of replicating it to one tile, in units of posting list entries scanned.
_KEY_COST, _CARRY_COST = 1000, 50

# Fraction of all shingles sampled for uniqueness, on top of the fraction allowed to differ (1 - threshold).
_PROBE_MARGIN = 0.25

_BLOCK_VALUES = 1 << 19
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class _JaccardConfig:
    """The shingle length in `words` and the inclusive similarity `threshold` for a match."""

    words: int
    threshold: Fraction

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles that a set of this size must share with any match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return call_function(
            "div", size.cast("long") * numerator + (denominator - 1), lit(denominator)
        )

    def sets(self, text: str, share: float = 1.0) -> Column:
        """Return a text's sorted shingle hashes, limited to the lowest fraction `share` of the hash range."""
        words = self.words
        max_hash = int(min(share, 1) * 2**64) - 2**63 - 1

        def hash_shingles(texts: pa.Array) -> pa.Array:
            hashes = shingles(tokenize_whitespace(texts).hashes(), words)
            return hashes.where(hashes.values <= max_hash).to_arrow()

        return make_chunked_udf(lambda: hash_shingles, "array<long>")(
            sanitize_text(text)
        )


def _estimate_unique_shingles(docs: DataFrame, config: _JaccardConfig) -> DataFrame:
    """Return doc_id and `unique`, a lower bound on the number of shingles found only in that document.

    Only a fixed part of the hash range is counted across documents. That is enough to prove that most
    documents have no match; the rest go on to the full count.
    """
    sampled = docs.select(
        "doc_id",
        config.sets("text", 1 - config.threshold + _PROBE_MARGIN).alias("shingles"),
    )
    postings = sampled.select("doc_id", explode_outer("shingles").alias("shingle"))
    doc_freqs = postings.groupBy("shingle").agg(
        count("shingle").alias("owners"), F.min("doc_id").alias("doc_id")
    )
    return (
        doc_freqs.where("owners = 1").groupBy("doc_id").agg(count("*").alias("unique"))
    )


def _build_shingle_sets(
    docs: DataFrame, unique_counts: DataFrame, config: _JaccardConfig
) -> DataFrame:
    """Return doc_id, n_shingles, the shingles and their digest. The last two are null if no match is possible."""
    ranked = top_n_per_group(docs, "doc_id", [desc("text")], count=2, place="place")
    deduped = ranked.withColumn(
        "rows", count("*").over(Window.partitionBy("doc_id"))
    ).where("place = 1")
    # The unique count of a duplicated id mixes several texts, so it cannot be used for pruning.
    with_counts = deduped.join(unique_counts, "doc_id", "left").select(
        "doc_id",
        expr("if(rows = 1, coalesce(unique, 0), 0) AS unique"),
        config.sets("text").alias("shingles"),
    )
    size = F.size("shingles").cast("long")
    can_match = (size > 0) & (size - col("unique") >= config.least_overlap(size))
    pruned = with_counts.select(
        "doc_id",
        size.alias("n_shingles"),
        when(can_match, col("shingles")).alias("shingles"),
    )
    digest = struct(
        xxhash64("shingles").alias("low"),
        xxhash64("n_shingles", "shingles").alias("high"),
    )
    return pruned.withColumn("content", when(isnotnull("shingles"), digest))


def _build_prefixes(
    nodes: DataFrame, config: _JaccardConfig, subset_size: int
) -> DataFrame:
    """Return node, n_shingles and two prefixes of each set's rarest shingles.

    A match must contain one shingle of `listed`, or one subset of `combined`. Shingles unique to one set
    sort first, so they count toward the prefix length but are omitted from the prefix.
    `list_lengths` is an upper bound on the total length of the posting lists of `listed`.
    """
    postings = nodes.select("node", "n_shingles", explode("shingles").alias("shingle"))
    shared_shingles = materialize(
        postings.groupBy("shingle").agg(count("*").alias("sets")).where("sets > 1")
    )
    by_frequency = sort_array(collect_list(struct("sets", "shingle"))).alias("shared")
    sorted_sets = (
        postings.join(shared_shingles, "shingle")
        .groupBy("node", "n_shingles")
        .agg(by_frequency)
    )
    slack = (F.size("shared") - config.least_overlap(col("n_shingles"))).cast("int")
    return (
        sorted_sets.withColumn("spare", slack)
        .where("spare >= 0")
        .selectExpr(
            "node",
            "n_shingles",
            "slice(shared.shingle, 1, spare + 1) AS listed",
            f"slice(shared.shingle, 1, spare + {subset_size}) AS combined",
            "aggregate(slice(shared.sets, 1, spare + 1), 0D, (total, sets) -> total + sets) AS list_lengths",
        )
    )


def choose_size_boundary(prefixes: DataFrame, subset_size: int) -> int:
    """Return the maximum small-set size, a power of two or 0, that minimizes the estimated join cost.

    Enumerating subsets avoids scanning a set's posting lists but produces more join keys. If the lists
    are long because the set is in a large near-duplicate cluster, those keys are also replicated to each
    of the cluster's tiles.
    """
    n_subsets = math.prod(
        greatest(F.size("combined") - i, lit(0)) / (i + 1) for i in range(subset_size)
    )
    n_tiles = col("list_lengths") / F.size("listed") / BLOCK_NODES
    cost_delta = (n_subsets - F.size("listed")) * (
        _KEY_COST + _CARRY_COST * n_tiles
    ) - col("list_lengths")
    deltas_by_size = (
        prefixes.groupBy(ceil(log2("n_shingles"))).agg(F.sum(cost_delta)).collect()
    )
    costs, total = {0: 0.0}, 0.0
    for log2_size, delta in sorted(deltas_by_size):
        total += delta
        costs[2**log2_size] = total
    return min(costs, key=costs.get)


def _keys(
    prefixes: DataFrame, config: _JaccardConfig, subset_size: int, boundary: int
) -> DataFrame:
    """Return the join keys as (node, key): prefix subsets for small sets, prefix shingles for indexed sets.

    All large sets are indexed. Small sets are also indexed if they can match a large set, or if their
    overlap can be smaller than a subset.
    """
    size = col("n_shingles")
    subsets = prefixes.where(size <= boundary).selectExpr(
        "node", "0L AS key", "combined AS rest"
    )
    for _ in range(subset_size):
        subsets = subsets.selectExpr(
            "*", "posexplode(rest) AS (place, shingle)"
        ).selectExpr(
            "node",
            "xxhash64(key, shingle) AS key",
            "slice(rest, place + 2, size(rest)) AS rest",
        )
    is_indexed = (size >= math.ceil(config.threshold * (boundary + 1))) | (
        config.least_overlap(size) < subset_size
    )
    return subsets.drop("rest").union(
        prefixes.where(is_indexed).select("node", explode("listed"))
    )


def _members(nodes: DataFrame, keys: DataFrame, block_nodes: int) -> DataFrame:
    """Assign sets that share a join key to the same candidate group.

    Posting lists with the same minimum node form one group. Near-duplicates share almost all their keys,
    so a set is shuffled to a few groups instead of once per key.
    """
    key_stats = keys.groupBy("key").agg(
        F.min("node").alias("group"), count("*").alias("sets")
    )
    key_groups = materialize(key_stats.where("sets > 1").drop("sets"))
    node_keys = (
        keys.join(key_groups, "key")
        .groupBy("node")
        .agg(collect_list(struct("key", "group")).alias("lists"))
    )
    sets = materialize(
        nodes.join(node_keys, "node").selectExpr(
            "node",
            "copies",
            "n_shingles",
            "shingles",
            "lists.key AS keys",
            "lists.group AS key_groups",
        )
    )
    members = sets.withColumn("group", explode(array_distinct("key_groups")))
    block_fraction = (col("n_shingles") + F.size("keys")) / _BLOCK_VALUES
    return members.withColumn(
        "share", least(greatest(block_fraction, lit(1 / block_nodes)), lit(1))
    )


def _count_pairwise_overlaps(sets: RaggedArray) -> np.ndarray:
    """Return a matrix of intersection sizes for pairs of distinct rows, computed from the values' posting lists."""
    _, value_ids, freqs = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = freqs[value_ids] > 1
    rows = sets.rows[is_shared]
    columns = (np.cumsum(freqs > 1) - 1)[value_ids[is_shared]]
    n_columns = np.count_nonzero(freqs > 1)
    chunk_size = max(_MATRIX_CELLS // len(sets), 1)
    counts = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, n_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts


def _verify(
    threshold: Fraction, tile: pa.RecordBatch, wanted: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row indices and similarities of matching pairs that share a key in this group.

    Pairs that also share a key in a lower-numbered group are skipped, because that group reports them.
    """
    keys = RaggedArray.of_lists(tile["keys"])
    sets = RaggedArray.of_lists(tile["shingles"])
    key_groups = tile["key_groups"].flatten().to_numpy()
    group = tile["group"][0].as_py()
    candidates = wanted & (
        _count_pairwise_overlaps(keys.where(key_groups == group)) > 0
    )
    candidates &= _count_pairwise_overlaps(keys.where(key_groups < group)) == 0
    left, right = np.nonzero(candidates)
    has_candidate = candidates.any(axis=0) | candidates.any(axis=1)
    overlap = _count_pairwise_overlaps(
        sets.cut(sets.offsets[:-1], sets.lengths * has_candidate)
    )[left, right]
    union = sets.lengths[left] + sets.lengths[right] - overlap
    is_match = overlap * threshold.denominator >= union * threshold.numerator
    return left[is_match], right[is_match], (overlap / union)[is_match]


def _find_central_members(threshold: Fraction, members: DataFrame) -> DataFrame:
    """Return the sets within half the maximum match distance of their group's centre.

    The centre is the set of shingles found in a majority of the group, and is less than twice the group's
    mean set size. Jaccard distance is a metric, so any two sets returned for a group match.
    """
    postings = members.select(
        "group", "group_nodes", explode("shingles").alias("shingle")
    )
    majority_shingles = (
        postings.groupBy(postings.columns).count().where("2 * count > group_nodes")
    )
    centres = majority_shingles.groupBy("group").agg(
        collect_list("shingle").alias("centre")
    )
    overlap = F.size(array_intersect("shingles", "centre")).cast("long")
    numerator, denominator = ((1 + threshold) / 2).as_integer_ratio()
    is_central = (
        overlap * (numerator + denominator)
        >= (col("n_shingles") + F.size("centre")) * numerator
    )
    return salted_left_join(members, centres, "group", spread_by="node").where(
        isnotnull("centre") & is_central
    )


def jaccard_join(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    *,
    words: int = 5,
    threshold: float = 0.8,
    subset_size: int = 2,
    boundary: int | None = None,
    block_nodes: int = BLOCK_NODES,
) -> SimilarityJoinResult:
    """Match all documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text of fewer than `words` words is
    one shingle. A null or blank text has no shingles and never matches. Long texts are not truncated.
    Ids are integers: rows with a null id are dropped, and rows with the same id are deduplicated to the
    one whose text sorts last. The result's `classes` output includes n_shingles.

    `boundary` overrides the cost-based choice. Like `subset_size` and `block_nodes`, it affects only performance.
    """
    if words < 1 or subset_size < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "words and subset_size must be positive, and threshold above 0 and at most 1"
        )
    config = _JaccardConfig(words, Fraction(threshold).limit_denominator(10**6))
    texts = (
        docs.select(col(doc_id).cast("long"), text)
        .toDF("doc_id", "text")
        .where("doc_id IS NOT NULL")
    )

    unique_counts = ScratchTable(_estimate_unique_shingles(texts, config))
    sets = materialize(_build_shingle_sets(texts, unique_counts.rows, config))
    unique_counts.drop()
    dedup_aggs = (
        F.min("doc_id").alias("node"),
        count("*").alias("copies"),
        first("shingles").alias("shingles"),
    )
    nodes = materialize(
        sets.where("content IS NOT NULL")
        .groupBy("content", "n_shingles")
        .agg(*dedup_aggs)
    )

    prefixes = ScratchTable(_build_prefixes(nodes, config, subset_size))
    if boundary is None:
        boundary = choose_size_boundary(prefixes.rows, subset_size)
    members = _members(
        nodes, _keys(prefixes.rows, config, subset_size, boundary), block_nodes
    )
    prefixes.drop()
    verify = partial(_verify, config.threshold)
    find_central = partial(_find_central_members, config.threshold)
    return SimilarityJoinResult(
        sets.drop("shingles"),
        nodes.select("content", "node", "copies"),
        members,
        verify,
        find_central,
    )


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of `jaccard_join`, with all its columns.

    Rows with a null id are kept. Rows with the same id are deduplicated to the one whose text sorts last.
    """

    def find_duplicate_ids() -> DataFrame:
        return (
            jaccard_join(docs, doc_id, text, **options)
            .components()
            .where("doc_id != component_id")
            .select("doc_id")
        )

    duplicate_ids = materialize_with_cleanup(find_duplicate_ids)
    rows = docs.select(col(doc_id).cast("long"), struct("*")).toDF("doc_id", "row")
    deduped = top_n_per_group(
        rows.where("doc_id IS NOT NULL"), "doc_id", [col("row")[text].desc()]
    )
    return (
        deduped.join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
        .union(docs.where(isnull(doc_id)))
    )
