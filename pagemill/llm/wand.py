"""Inverted index with block-max WAND search, vectorized over thousands of queries.

Entry IDs are partitioned into aligned blocks, and the index stores each term's maximum impact per block.
A block is live for a query if the sum of those maxima reaches the threshold; other blocks are pruned unread.
Within live blocks, WAND advances one cursor per term and scores only pivots. See Ding and Suel, "Faster
Top-k Document Retrieval Using Block-Max Indexes" (SIGIR 2011), and Dimopoulos, Nepomnyachiy and Suel,
"A Candidate Filtering Mechanism for Fast Top-k Query Processing on Modern CPUs" (SIGIR 2013).

The threshold is fixed, so searches are independent and can all advance in lockstep.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from pagemill.llm.batches import (
    RaggedArray,
    slice_by_size,
    changes,
    concat_ranges,
    sorted_distinct,
)

_BOUNDS_PER_BATCH = 1 << 17

# Tolerance for score comparisons, so that floating-point rounding can't drop a hit.
_SCORE_TOLERANCE = 1e-9


class Hits(NamedTuple):
    queries: np.ndarray
    entries: np.ndarray
    scores: np.ndarray


class BlockMaxIndex:
    """Index of (term, entry, impact) postings. An entry's score is the sum of its impacts over distinct query terms."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 4,
    ):
        vocabulary, term_ids = np.unique(terms, return_inverse=True)
        self._vocabulary = pd.Index(vocabulary)
        self._block_count = int(entries.max(initial=0)) // block_size + 1
        keys = term_ids * (self._block_count * block_size) + entries
        order = np.argsort(keys)
        self._keys = keys[order]
        self._entries = entries[order]
        self._impacts = impacts[order]

        # A run is the slice of one term's posting list that falls within one block.
        run_starts = np.flatnonzero(changes(self._keys // block_size))
        self._run_offsets = np.append(run_starts, len(keys))
        self._run_blocks = self._entries[run_starts] // block_size
        self._run_maxima = np.maximum.reduceat(self._impacts, run_starts)
        self._first_runs = np.searchsorted(
            term_ids[order][run_starts], np.arange(len(vocabulary) + 1)
        )
        self._run_counts = np.diff(self._first_runs)

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Map terms to the term IDs used by `search`, or -1 for out-of-vocabulary terms."""
        return self._vocabulary.get_indexer(terms)

    def search(self, queries: RaggedArray, threshold: float) -> Hits:
        """Return all (query, entry) pairs whose score reaches a positive threshold. Queries are rows of `term_numbers`."""
        known_terms = queries.where(queries.values >= 0)
        vocab_size = max(len(self._vocabulary), 1)
        query_ids, term_ids = np.divmod(
            sorted_distinct(known_terms.rows * vocab_size + known_terms.values),
            vocab_size,
        )
        query_costs = (
            np.bincount(query_ids, self._run_counts[term_ids], len(queries)).astype(
                np.int64
            )
            + self._block_count
        )
        results = [Hits(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for batch in slice_by_size(query_costs, _BOUNDS_PER_BATCH):
            term_slice = slice(*np.searchsorted(query_ids, (batch.start, batch.stop)))
            search_ids, runs = self._live_runs(
                query_ids[term_slice] - batch.start,
                term_ids[term_slice],
                threshold - _SCORE_TOLERANCE,
            )
            for hits in self._wand(search_ids, runs, threshold - _SCORE_TOLERANCE):
                results.append(hits._replace(queries=hits.queries + batch.start))
        return Hits(*map(np.concatenate, zip(*results)))

    def _live_runs(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the search IDs and runs of live blocks. A search ID identifies one (query, block) pair."""
        run_counts = self._run_counts[term_ids]
        runs = concat_ranges(self._first_runs[term_ids], run_counts)
        search_ids = (
            np.repeat(query_ids * self._block_count, run_counts)
            + self._run_blocks[runs]
        )
        live = np.flatnonzero(
            (np.bincount(search_ids, self._run_maxima[runs]) >= threshold)[search_ids]
        )
        return search_ids[live], runs[live]

    def _wand(
        self, search_ids: np.ndarray, runs: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        cursors = self._run_offsets[runs]
        while len(cursors):
            order = np.argsort(search_ids << 32 | self._entries[cursors])
            search_ids = search_ids[order]
            runs = runs[order]
            cursors = cursors[order]
            is_group_start = changes(search_ids)
            group_ids = np.cumsum(is_group_start) - 1

            # The pivot is the first entry at which the cumulative sum of block maxima reaches the threshold.
            maxima = self._run_maxima[runs]
            upper_bounds = np.cumsum(maxima)
            pivot_indices = np.flatnonzero(
                upper_bounds - (upper_bounds - maxima)[is_group_start][group_ids]
                >= threshold
            )
            pivot_indices = pivot_indices[changes(group_ids[pivot_indices])]
            pivots = np.full(group_ids[-1] + 1, -1)
            pivots[group_ids[pivot_indices]] = self._entries[cursors[pivot_indices]]

            # Advance lagging cursors to the pivot. A search with no pivot terminates.
            lag = pivots[group_ids] - self._entries[cursors]
            lagging = np.flatnonzero(lag > 0)
            cursors[lagging] = np.searchsorted(
                self._keys, self._keys[cursors[lagging]] + lag[lagging]
            )
            run_ends = np.where(pivots[group_ids] < 0, 0, self._run_offsets[runs + 1])
            at_pivot = np.flatnonzero(
                (cursors < run_ends)
                & (self._entries.take(cursors, mode="clip") == pivots[group_ids])
            )

            scores = np.bincount(
                group_ids[at_pivot], self._impacts[cursors[at_pivot]], len(pivots)
            )
            is_hit = scores >= threshold
            yield Hits(
                search_ids[is_group_start][is_hit] // self._block_count,
                pivots[is_hit],
                scores[is_hit],
            )
            cursors[at_pivot] += 1
            is_active = cursors < run_ends
            search_ids = search_ids[is_active]
            runs = runs[is_active]
            cursors = cursors[is_active]
