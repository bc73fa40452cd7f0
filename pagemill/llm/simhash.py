"""SimHash fingerprinting and a similarity join on Hamming distance.

Based on Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (STOC 2002), and Manku,
Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (WWW 2007).
"""

import math
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, expr, lit, posexplode

from pagemill.llm.batches import make_chunked_udf, sanitize_text
from pagemill.llm.linking import BLOCK_NODES, SimilarityJoinResult
from pagemill.llm.words import tokenize_alphanumeric
from pagemill.scratch import ScratchTable, materialize

FINGERPRINT_BITS = 64

# A word's weight grows with its byte length up to this cap. Short words are the most frequent in any
# language, so length is a proxy for IDF that keeps fingerprints independent of the corpus.
_FULL_WEIGHT_BYTES = 7

# Shuffling one hash table row costs about as much as this many pairwise comparisons.
_COMPARISONS_PER_ROW = 100

_BIT_VOTES = np.where(np.arange(256)[:, None] >> np.arange(8) & 1, 1.0, -1.0)


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    words = tokenize_alphanumeric(texts)
    terms, counts, sizes = words.counted(_FULL_WEIGHT_BYTES)
    weights = sizes**2.0 * np.frexp(counts)[1]
    bin_offsets, votes = terms.rows * 256, []
    for byte in terms.values.view(np.uint8).reshape(-1, 8).T:
        votes.append(
            np.bincount(bin_offsets + byte, weights, len(terms) * 256).reshape(-1, 256)
            @ _BIT_VOTES
        )
    return pa.array(
        np.packbits(np.hstack(votes) > 0, axis=1, bitorder="little").view("<i8").ravel()
    )


def simhash(text: Column | str) -> Column:
    """Compute a 64-bit SimHash fingerprint by a weighted per-bit majority vote over the word hashes.

    A word's weight is the square of its length, capped at seven bytes, times the bit length of its count. Case,
    punctuation and word order are ignored. Returns 0 for null text or text with no words.
    """
    return make_chunked_udf(lambda: _compute_fingerprints, "long")(sanitize_text(text))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def table_masks(radius: int, blocks: int) -> list[int]:
    """Return the key bitmask of each hash table as a signed integer.

    `radius` differing bits affect at most `radius` blocks, so two fingerprints within the radius match on some
    combination of `blocks - radius` blocks. Each combination gets its own table. The tables are hashed
    rather than sorted, so masking replaces permuting those blocks to the front.
    """
    bounds = [FINGERPRINT_BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [(1 << stop) - (1 << start) for start, stop in pairwise(bounds)]
    masks = [
        sum(combination) for combination in combinations(block_masks, blocks - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def choose_block_count(radius: int, num_fingerprints: int) -> int:
    """Return the lowest-cost block count. More blocks mean more tables, but longer keys and fewer collisions."""

    def estimate_cost(blocks: int) -> float:
        expected_collisions = num_fingerprints / 2 ** (
            FINGERPRINT_BITS * (blocks - radius) / blocks
        )
        return math.comb(blocks, radius) * (
            1
            + 10 * min(expected_collisions, 1)
            + expected_collisions / _COMPARISONS_PER_ROW
        )

    return min(range(radius + 1, FINGERPRINT_BITS + 1), key=estimate_cost)


def _find_pairs_within_radius(
    radius: int, masks: list[int], tile: pa.RecordBatch, wanted: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return pairs within `radius`. To avoid duplicates, only the first table where a pair's keys match emits it."""
    fingerprints = tile["content"].to_numpy()
    tables = tile["table"].to_numpy()
    xor_matrix = fingerprints[:, None] ^ fingerprints
    distances = np.bitwise_count(xor_matrix.view(np.uint64))
    left, right = np.nonzero(
        wanted & (distances <= radius) & (tables[:, None] == tables)
    )
    diff_bits = xor_matrix[left, right]
    pair_tables = tables[left]
    is_first_match = diff_bits & np.array(masks)[pair_tables] == 0
    for earlier_table, mask in enumerate(masks[: tables.max()]):
        is_first_match &= (diff_bits & mask != 0) | (pair_tables <= earlier_table)
    left = left[is_first_match]
    right = right[is_first_match]
    return left, right, 1 - distances[left, right] / FINGERPRINT_BITS


def hamming_join(
    rows: DataFrame,
    doc_id: str = "doc_id",
    fingerprint: str = "fingerprint",
    *,
    radius: int = 3,
    blocks: int | None = None,
    block_nodes: int = BLOCK_NODES,
) -> SimilarityJoinResult:
    """Self-join rows whose fingerprints differ in at most `radius` bits, scored by `hamming_similarity`.

    Null fingerprints never match. IDs must be integers: rows with a null ID are dropped, and rows with
    the same ID are merged into one document with their maximum fingerprint. By default, `blocks` is chosen
    from the number of fingerprints. `blocks` and `block_nodes` affect performance only.
    """
    if not 0 <= radius < (blocks or FINGERPRINT_BITS) <= FINGERPRINT_BITS:
        raise ValueError(
            f"radius must be at least 0 and less than blocks, of which there are {FINGERPRINT_BITS} at most"
        )
    input_df = (
        rows.select(col(doc_id).cast("long"), fingerprint)
        .toDF("doc_id", "content")
        .where("doc_id IS NOT NULL")
    )
    fingerprints = materialize(
        input_df.groupBy("doc_id").agg(F.max("content").alias("content"))
    )
    by_fingerprint = fingerprints.where("content IS NOT NULL").groupBy("content")
    nodes = ScratchTable(
        by_fingerprint.agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
    )

    masks = table_masks(radius, blocks or choose_block_count(radius, nodes.count))
    table_entries = nodes.rows.select(
        "*", posexplode(lit(np.array(masks))).alias("table", "mask")
    )
    members = table_entries.withColumns(
        {
            "group": expr("xxhash64(table, content & mask)"),
            "share": lit(1 / block_nodes),
        }
    )
    return SimilarityJoinResult(
        fingerprints,
        nodes.rows,
        members.drop("mask"),
        partial(_find_pairs_within_radius, radius, masks),
    )
