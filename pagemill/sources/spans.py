"""Distribute archives across tasks, splitting oversized files to avoid task skew.

A span is a contiguous range of complete records in one file. Archives have no index, and body text can
resemble a record header, so large files are split in two steps. First, each byte range is probed in
parallel from its first candidate record boundary. Then the probes are chained from offset 0: a probe is
accepted only if it starts where the previous one ended, and ranges with a false-positive boundary are
rescanned. The spans therefore yield exactly the rows of a sequential read, including record indexes and
the first read error. A file gzipped as a single member is not splittable and remains one oversized span.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pagemill.scratch import materialize
from pagemill.session import core_count
from pagemill.sources.framing import ArchiveReader, find_candidate_offsets
from pagemill.sources.storage import Storage

MIN_TASK_BYTES = 1 << 20
MAX_TASK_BYTES = 1 << 30

# Estimated cost of opening a file, as the number of bytes that could be extracted in the same time.
_OPEN_COST_BYTES = 32 << 10

# Probing reads a file a second time, so only split files that exceed both this size and this many tasks of input.
_SPLIT_THRESHOLD_BYTES = 16 << 20
_SPLIT_THRESHOLD_TASKS = 2

# Number of hash buckets used to compute cumulative file sizes in parallel.
_NUM_BUCKETS = 64

_WHOLE_FILE_SPAN = {
    "entry_offset": "0L",
    "span_bytes": "size_bytes",
    "first_index": "0L",
    "first_plain_offset": "0L",
    "record_limit": "bigint(NULL)",
}
_SPAN_FIELDS = tuple(_WHOLE_FILE_SPAN)


class SpanPlan(NamedTuple):
    """Evenly partitioned spans, plus any oversized spans and the number of tasks their size warrants."""

    even: DataFrame
    bulky: DataFrame | None = None
    bulky_tasks: int = 0


class ScanSegment(NamedTuple):
    """The result of scanning records between two entry points, or to the end if `next_entry` is None."""

    entry: int
    next_entry: int | None
    records: int
    plain_bytes: int


def _scan_segment(stream: BinaryIO, entry: int, stop: int) -> ScanSegment:
    """Count records from `entry` to the first entry point at or beyond `stop`.

    A gzip member that spans the entire range is assumed to contain the rest of the file. This avoids
    decompressing a single-member file only to find that it is not splittable.
    """
    reader = ArchiveReader(stream, entry, entry)
    record_count = 0
    for frame in reader.frames(blocks=False):
        if frame.read_error:
            break
        record_count += 1
        next_entry = reader.next_entry()
        if next_entry is not None and next_entry >= stop:
            return ScanSegment(entry, next_entry, record_count, reader.position - entry)
        if (
            next_entry is None
            and record_count > 1
            and reader.in_member_spanning(entry, stop)
        ):
            break
    return ScanSegment(entry, None, record_count, reader.position - entry)


def _probe_range(stream: BinaryIO, start: int, stop: int) -> ScanSegment | None:
    """Scan a byte range from its first plausible entry point, treating an isolated record as a false positive."""
    if start == 0:
        return _scan_segment(stream, 0, stop)
    segments = (
        _scan_segment(stream, entry, stop)
        for entry in find_candidate_offsets(stream, start, stop)
    )
    return next(
        (
            segment
            for segment in segments
            if segment.next_entry is not None or segment.records > 1
        ),
        None,
    )


def _build_arrow_table(
    location: str, names: Iterable[str], rows: list[tuple]
) -> pa.Table:
    int_columns = {
        name: pa.array(values, pa.int64()) for name, values in zip(names, zip(*rows))
    }
    return pa.table({"location": [location] * len(rows), **int_columns})


def _build_schema(names: Iterable[str]) -> str:
    return ", ".join(["location string", *(f"{name} long" for name in names)])


def _split_large_files(files: DataFrame, task_bytes: int, num_tasks: int) -> DataFrame:
    """Split oversized files into spans. Each file's group holds one metadata row per range, not its records."""
    storage = Storage.of(files.sparkSession)

    def probe_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for location, start in zip(*batch.to_pydict().values()):
                with storage.open(location, missing_ok=True) as stream:
                    segment = _probe_range(stream, start, start + task_bytes)
                if segment:
                    yield from _build_arrow_table(
                        location, ScanSegment._fields, [segment]
                    ).to_batches()

    def chain_probes(probes: pa.Table) -> pa.Table:
        location = probes["location"][0].as_py()
        segments = {
            row["entry"]: ScanSegment(**row)
            for row in probes.select(ScanSegment._fields).to_pylist()
        }
        spans, entry, index, plain_offset = [], 0, 0, 0
        with storage.open(location, missing_ok=True) as stream:
            while entry is not None:
                segment = segments.get(entry) or _scan_segment(
                    stream, entry, (entry // task_bytes + 1) * task_bytes
                )
                end, limit = (
                    (stream.size(), None)
                    if segment.next_entry is None
                    else (segment.next_entry, segment.records)
                )
                spans.append((entry, end - entry, index, plain_offset, limit))
                entry, index, plain_offset = (
                    segment.next_entry,
                    index + segment.records,
                    plain_offset + segment.plain_bytes,
                )
        return _build_arrow_table(location, _SPAN_FIELDS, spans)

    ranges = files.selectExpr(
        "*", f"explode(sequence(0L, size_bytes - 1, {task_bytes}L)) AS start"
    )
    partitioned = ranges.repartitionById(
        num_tasks, expr(f"int((position + start) DIV {task_bytes})")
    )
    probes = partitioned.select("location", "start").mapInArrow(
        probe_ranges, _build_schema(ScanSegment._fields)
    )
    spans = probes.groupBy("location").applyInArrow(
        chain_probes, _build_schema(_SPAN_FIELDS)
    )
    return materialize(files.join(spans, "location"))


def _with_cumulative_weight(files: DataFrame) -> tuple[DataFrame, int, int]:
    """Add `position`, the total weight of preceding files. Also return the overall weight and maximum file size."""
    weighted = files.selectExpr(
        "*",
        f"size_bytes + {_OPEN_COST_BYTES} AS weight",
        f"pmod(hash(file_path), {_NUM_BUCKETS}) AS lane",
    )
    buckets = (
        weighted.groupBy("lane")
        .agg(F.sum("weight").alias("weight"), F.max("size_bytes").alias("largest"))
        .collect()
    )
    weights = {row.lane: row.weight for row in buckets}
    offsets = list(
        accumulate(
            (weights.get(bucket, 0) for bucket in range(_NUM_BUCKETS)), initial=0
        )
    )
    bucket_offset = f"array({', '.join(f'{offset}L' for offset in offsets)})[lane]"
    position = f"{bucket_offset} + sum(weight) OVER (PARTITION BY lane ORDER BY file_path) - weight AS position"
    max_file_bytes = max((row.largest for row in buckets), default=0)
    return (
        weighted.selectExpr("* EXCEPT (weight, lane)", position),
        offsets[-1],
        max_file_bytes,
    )


def _as_whole_file_spans(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "*", *(f"{value} AS {name}" for name, value in _WHOLE_FILE_SPAN.items())
    )


def plan_spans(
    files: DataFrame, task_bytes: int | None = None, cut: bool = True
) -> SpanPlan:
    """Convert rows of file_path, location and size_bytes into spans, with about `task_bytes` per partition.

    Only these metadata rows are shuffled, and `files` is evaluated more than once. By default, the input
    is divided evenly, with task size clamped between MIN_TASK_BYTES and MAX_TASK_BYTES. If `cut` is False,
    every span is a whole file. Streaming input can't be probed, so its files are repartitioned across the
    cores and oversized files are returned in `bulky`.
    """
    cores = core_count(files.sparkSession)
    if files.isStreaming:
        is_oversized = col("size_bytes") > _SPLIT_THRESHOLD_TASKS * (
            task_bytes or MAX_TASK_BYTES
        )
        return SpanPlan(
            *(
                _as_whole_file_spans(files.where(predicate)).repartition(cores)
                for predicate in (~is_oversized, is_oversized)
            ),
            cores,
        )
    positioned_files, total_weight, max_file_bytes = _with_cumulative_weight(files)
    target_bytes = task_bytes or min(
        max(math.ceil(total_weight / cores), MIN_TASK_BYTES), MAX_TASK_BYTES
    )
    num_tasks = max(math.ceil(total_weight / target_bytes), 1)
    threshold = (
        max(
            _SPLIT_THRESHOLD_TASKS * target_bytes,
            0 if task_bytes else _SPLIT_THRESHOLD_BYTES,
        )
        if cut
        else max_file_bytes
    )

    def repartition_spans(spans: DataFrame) -> DataFrame:
        midpoint = f"position + entry_offset + (span_bytes + {_OPEN_COST_BYTES}) DIV 2"
        return spans.repartitionById(
            num_tasks, expr(f"int(({midpoint}) DIV {target_bytes})")
        ).drop("position")

    whole_files = _as_whole_file_spans(
        positioned_files.where(f"size_bytes <= {threshold}")
    )
    if max_file_bytes <= threshold:
        return SpanPlan(repartition_spans(whole_files))
    splits = _split_large_files(
        positioned_files.where(f"size_bytes > {threshold}"), target_bytes, num_tasks
    )
    balanced = whole_files.unionByName(splits.where(f"span_bytes <= {threshold}"))
    oversized = splits.where(f"span_bytes > {threshold}")
    oversized_bytes = oversized.agg(F.sum("span_bytes")).first()[0]
    if not oversized_bytes:
        return SpanPlan(repartition_spans(balanced))
    return SpanPlan(
        repartition_spans(balanced),
        repartition_spans(oversized),
        math.ceil(oversized_bytes / target_bytes),
    )
