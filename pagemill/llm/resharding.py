"""Change the number or sizes of a table's shards while moving as few bytes as possible.

A shard is a sequence of Parquet files. A minimum-cost flow determines how many bytes each source shard
transfers to each target shard. The transfers are mapped onto the shard's files as blocks of contiguous
rows, and only files with a block that moves are rewritten. Each task writes the rows it reads, so no
text is shuffled and no shard is forced through a single task. Planning holds one entry per file and
per transfer.
"""

import heapq
import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import attrgetter
from typing import NamedTuple, Self
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, greatest, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagemill import folders
from pagemill.llm.flow import Transfer, allocate_amounts, plan_transfers
from pagemill.scratch import ScratchTable
from pagemill.session import enable_batched_listing
from pagemill.sources.tables import read_parquet

_MANIFEST_COLUMNS = "place long, uri string, shard int, rows long"
_SHARD_FOLDER = "_shard"

# Row sizes are pre-aggregated in chunks of this many rows, so that no task sorts a whole file to compute offsets.
_RUN_ROWS = 1024

# Plans of up to this many entries (about 200 bytes each) are broadcast. Larger plans use a shuffle join.
_MAX_BROADCAST_ENTRIES = 500_000


class ShardFile(NamedTuple):
    uri: str
    shard: int
    rows: int


class Block(NamedTuple):
    """The row range [`start`, `stop`) of a file, and its target shard."""

    uri: str
    start: int
    stop: int
    target: int


class _Row(NamedTuple):
    number: int
    offset: int
    size: int


def _create_plan_df(
    spark: SparkSession, entries: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema.names, entry)) for entry in entries], schema
        )
    )
    return broadcast(df) if len(entries) <= _MAX_BROADCAST_ENTRIES else df


def _select_with_row_location(rows: DataFrame, **columns: Column) -> DataFrame:
    """Select uri, number (the row index in its file) and the given columns. `rows` must be a direct Parquet read."""
    metadata = rows.metadataColumn("_metadata")
    return rows.select(
        metadata["file_path"], metadata["row_index"], *columns.values()
    ).toDF("uri", "number", *columns)


def _count_rows_per_file(rows: DataFrame) -> list[tuple[str, int]]:
    return sorted(_select_with_row_location(rows).groupBy("uri").count().collect())


@dataclass(frozen=True)
class ShardedTable:
    """A table represented as a list of Parquet files, sorted by shard. Empty files are omitted."""

    spark: SparkSession
    schema: StructType
    files: Sequence[ShardFile]

    @classmethod
    def of_files(cls, spark: SparkSession, path: str) -> Self:
        """Load a plain Parquet table with one shard per file, numbered in file name order."""
        df = spark.read.parquet(folders.escape_glob(path), recursiveFileLookup=True)
        return cls(
            spark,
            df.schema,
            [
                ShardFile(uri, shard, count)
                for shard, (uri, count) in enumerate(_count_rows_per_file(df))
            ],
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Load the table that `reshard` wrote to `folder`."""
        manifest = read_parquet(
            spark, f"{folder}/manifest", _MANIFEST_COLUMNS
        ).collect()
        schema = spark.read.parquet(folders.escape_glob(f"{folder}/schema")).schema
        return cls(spark, schema, [ShardFile(*entry[1:]) for entry in sorted(manifest)])

    def scan(self, files: Sequence[ShardFile], **columns: Column) -> DataFrame:
        """Read `files` and select uri, number and the given expressions."""
        enable_batched_listing(self.spark)
        paths = [folders.escape_glob(unquote(file.uri)) for file in files]
        return _select_with_row_location(
            self.spark.read.schema(self.schema).parquet(
                *paths, recursiveFileLookup=True
            ),
            **columns,
        )

    def read(self) -> DataFrame:
        """Read all rows with shard and slot (the zero-based index in the shard), replacing any columns of those names."""
        file_offsets = []
        for shard, shard_files in groupby(self.files, attrgetter("shard")):
            files = list(shard_files)
            first_slots = accumulate((file.rows for file in files), initial=0)
            file_offsets += [
                (file.uri, shard, first_slot)
                for file, first_slot in zip(files, first_slots)
            ]
        rows = self.scan(self.files, row=struct("*"))
        joined = rows.join(
            _create_plan_df(
                self.spark, file_offsets, "uri string, shard int, first_slot long"
            ),
            "uri",
        )
        data_columns = [
            col("row")[name].alias(name)
            for name in self.schema.names
            if name.lower() not in ("shard", "slot")
        ]
        return joined.select(
            *data_columns, "shard", expr("first_slot + number AS slot")
        )


def even_capacities(total_bytes: int, n_shards: int) -> dict[int, int]:
    """Return near-equal capacities for shards 0 to `n_shards` - 1 that sum to exactly `total_bytes`."""
    return {
        shard: (total_bytes + n_shards - 1 - shard) // n_shards
        for shard in range(n_shards)
    }


def _plan_byte_blocks(
    table: ShardedTable, file_sizes: Mapping[str, int], transfers: Sequence[Transfer]
) -> list[Block]:
    """Map transfers onto files, both sorted by shard. The returned blocks are byte ranges, not row ranges."""
    files = ((file.uri, file_sizes[file.uri]) for file in table.files)
    blocks, offsets = [], Counter()
    for uri, target, size in allocate_amounts(
        files, ((transfer.target, transfer.size) for transfer in transfers)
    ):
        blocks.append(Block(uri, offsets[uri], offsets[uri] + size, target))
        offsets[uri] += size
    return blocks


def _find_rows_at_offsets(
    row_sizes: DataFrame, offsets: Sequence[tuple[str, int]]
) -> dict[tuple[str, int], _Row]:
    """Map each (uri, byte offset) to the row that contains it."""
    chunked = row_sizes.withColumn("run", expr(f"number DIV {_RUN_ROWS}"))
    chunks = chunked.groupBy("uri", "run").agg(F.sum("size").alias("size"))
    chunks = chunks.withColumn(
        "offset",
        F.sum("size").over(Window.partitionBy("uri").orderBy("run")) - col("size"),
    )
    contains_offset = "offset <= cut AND cut < offset + size"
    matched_chunks = chunks.join(
        _create_plan_df(row_sizes.sparkSession, offsets, "uri string, cut long"), "uri"
    ).where(contains_offset)
    offset_in_chunk = F.sum("size").over(
        Window.partitionBy("uri", "run", "cut").orderBy("number")
    ) - col("size")
    rows = chunked.join(matched_chunks.drop("size"), ["uri", "run"]).withColumn(
        "offset", col("offset") + offset_in_chunk
    )
    matched_rows = (
        rows.where(contains_offset).select("uri", "cut", *_Row._fields).collect()
    )
    return {(uri, offset): _Row(*row) for uri, offset, *row in matched_rows}


def _align_blocks_to_rows(
    byte_blocks: Sequence[Block],
    rows_by_offset: Mapping[tuple[str, int], _Row],
    capacities: Mapping[int, int],
) -> list[Block]:
    """Shrink blocks to whole rows, and assign rows that span a boundary to the shards with the most free capacity.

    The free capacity of any two shards then differs by at most the size of the largest row.
    """
    blocks = []
    free_bytes = dict(capacities)
    boundary_rows = set()
    for uri, start, stop, target in byte_blocks:
        start_row = rows_by_offset[uri, start]
        end_row = rows_by_offset[uri, stop]
        if start_row.offset < start:
            boundary_rows.add((start_row.size, uri, start_row.number))
            start_row = _Row(start_row.number + 1, start_row.offset + start_row.size, 0)
        if start_row.number < end_row.number:
            blocks.append(Block(uri, start_row.number, end_row.number, target))
            free_bytes[target] -= end_row.offset - start_row.offset
    shard_heap = sorted((-free, shard) for shard, free in free_bytes.items())
    for size, uri, row_index in sorted(boundary_rows, reverse=True):
        negated_free, shard = shard_heap[0]
        blocks.append(Block(uri, row_index, row_index + 1, shard))
        heapq.heapreplace(shard_heap, (negated_free + size, shard))
    return blocks


def plan_blocks(
    table: ShardedTable,
    capacities: int | Mapping[int, int],
    row_size: Column,
    zones: Mapping[int, str] | None = None,
) -> list[Block]:
    """Split every file into blocks assigned to the target shards. See `reshard` for the arguments."""
    row_sizes = ScratchTable(
        table.scan(table.files, size=greatest(row_size.cast("long"), lit(1)))
    )
    file_sizes = dict(row_sizes.rows.groupBy("uri").sum("size").collect())
    shard_sizes = defaultdict(int)
    for file in table.files:
        shard_sizes[file.shard] += file_sizes[file.uri]
    if isinstance(capacities, int):
        capacities = even_capacities(sum(shard_sizes.values()), capacities)

    byte_blocks = _plan_byte_blocks(
        table, file_sizes, plan_transfers(shard_sizes, capacities, zones)
    )
    rows_by_offset = _find_rows_at_offsets(
        row_sizes.rows,
        [(block.uri, block.start) for block in byte_blocks if block.start],
    )
    row_sizes.drop()
    for uri, _, n_rows in table.files:
        rows_by_offset[uri, 0], rows_by_offset[uri, file_sizes[uri]] = _Row(
            0, 0, 0
        ), _Row(n_rows, file_sizes[uri], 0)
    return _align_blocks_to_rows(byte_blocks, rows_by_offset, capacities)


def _rewrite_blocks(
    table: ShardedTable,
    files: Sequence[ShardFile],
    blocks: Sequence[Block],
    folder: str,
) -> list[ShardFile]:
    """Write the blocks of `files`, partitioned by target shard, and return the new files."""
    partition_col = _SHARD_FOLDER
    while partition_col in map(str.lower, table.schema.names):
        partition_col += "_"
    plan = _create_plan_df(
        table.spark, blocks, "uri string, start long, stop long, target int"
    )
    assigned = (
        table.scan(files, row=struct("*"))
        .join(plan, "uri")
        .where("start <= number AND number < stop")
    )
    ordered = assigned.sortWithinPartitions("target", "uri", "number").select(
        "row.*", col("target").alias(partition_col)
    )
    ordered.write.partitionBy(partition_col).parquet(folder)
    written = table.spark.read.schema(table.schema).parquet(
        folders.escape_glob(folder), recursiveFileLookup=True
    )
    return [
        ShardFile(uri, int(re.search(r"=(\d+)/[^/]*\Z", uri)[1]), count)
        for uri, count in _count_rows_per_file(written)
    ]


def reshard(
    table: ShardedTable,
    folder: str,
    capacities: int | Mapping[int, int],
    row_size: Column,
    zones: Mapping[int, str] | None = None,
) -> ShardedTable:
    """Redistribute a table into new shards, given as capacities in bytes or as a number of equal-sized shards.

    `row_size` gives a row's size in bytes; null or less than 1 counts as 1. Rows are never split, so a
    shard may exceed its capacity by less than one row. All rows and columns are preserved, including
    nulls and duplicates, and an empty table produces empty shards. See `plan_transfers` for `zones`.

    Existing files are never modified or deleted: `folder` receives the rewritten files and a manifest,
    which also references the unchanged source files. The manifest is published last, so a failed call
    can be retried.
    """
    spark = table.spark
    folders.require_not_exists(spark, f"{folder}/manifest")
    blocks = plan_blocks(table, capacities, row_size, zones)
    shard_by_uri = {file.uri: file.shard for file in table.files}
    affected_uris = {
        block.uri for block in blocks if block.target != shard_by_uri[block.uri]
    }

    files = [file for file in table.files if file.uri not in affected_uris]
    if affected_uris:
        data_dir = folders.RunScopedFolder(spark, folder, "files").path
        affected_blocks = [block for block in blocks if block.uri in affected_uris]
        files += _rewrite_blocks(
            table,
            [file for file in table.files if file.uri in affected_uris],
            affected_blocks,
            data_dir,
        )
    files.sort(key=attrgetter("shard"))

    folders.publish_atomically(
        spark,
        f"{folder}/schema",
        spark.read.schema(table.schema).parquet().write.parquet,
    )
    manifest = _create_plan_df(
        spark, [(index, *file) for index, file in enumerate(files)], _MANIFEST_COLUMNS
    )
    folders.publish_atomically(
        spark, f"{folder}/manifest", manifest.coalesce(1).write.parquet
    )
    return ShardedTable(spark, table.schema, files)
