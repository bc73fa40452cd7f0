"""Utilities for processing columns with NumPy in chunks of bounded size."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from pagemill.session import enable_small_batches

Converter = Callable[[pa.Array], pa.Array | Iterator[pa.Array]]

# Bytes of text that a task processes at once, sized so that intermediate arrays fit in the CPU caches.
DEFAULT_CHUNK_SIZE = 1 << 19


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with these lengths, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `limit`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def get_value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list; 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[changes(sorted_values)]


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored as a flat array of values plus row offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Self:
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False),
            lengths_to_offsets(get_value_lengths(lists)),
        )

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> Self:
        """Return a zero-copy view of the bytes of `strings`, which must not contain nulls."""
        binary = strings.cast(pa.large_binary())
        offsets = np.frombuffer(binary.buffers()[1], np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(
            np.frombuffer(binary.buffers()[2], np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> Self:
        """Return a ragged array with the given values and the same row offsets."""
        return RaggedArray(values, self.offsets)

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> Self:
        """Return a ragged array whose rows are the given ranges of the flat values."""
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def rows_where(self, mask: np.ndarray) -> Self:
        return RaggedArray(
            self.values[np.repeat(mask, self.lengths)],
            lengths_to_offsets(self.lengths[mask]),
        )

    def where(self, mask: np.ndarray) -> Self:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums_of(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of `weights[value]` over the values in each row."""
        sums = np.zeros(len(self))
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            weights.take(self.values), self.offsets[:-1][non_empty]
        )
        return sums

    def counted(self) -> tuple[Self, np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        is_run_start = np.append(changes(values), True)
        is_run_start[self.offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return RaggedArray(
            values[run_starts[:-1]], np.searchsorted(run_starts, self.offsets)
        ), np.diff(run_starts)

    def distinct(self) -> Self:
        return self.counted()[0]

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def make_chunked_udf(
    converter_factory: Callable[[], Converter],
    return_type: str,
    piece_size: int = DEFAULT_CHUNK_SIZE,
) -> Callable[..., Column]:
    """Create an Arrow UDF that processes one string or list column in chunks.

    `converter_factory` runs once per task. The converter it returns receives chunks of whole rows, about
    `piece_size` bytes or elements each, and returns their results as an array or an iterator of arrays.
    """
    enable_small_batches(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert = converter_factory()
        for batch in batches:
            for chunk in slice_by_size(get_value_lengths(batch), piece_size):
                converted = convert(batch[chunk])
                yield from [converted] if isinstance(converted, pa.Array) else converted
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, return_type)
