"""Tests that flow-based transfer planning matches brute-force search and that resharding is lossless."""

import random
import zlib
from collections import Counter
from itertools import permutations
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pagemill.llm.flow import plan_transfers
from pagemill.llm.queries import resharded_documents
from pagemill.llm.resharding import ShardedTable, even_capacities, reshard
from tests.comparing import assert_same_rows, collect_rows, snapshot_files
from tests.llm.corpus import EDGE_CASE_TEXTS, read_rows, write_corpus


def write_shards(spark, folder, sizes_by_shard):
    """Write one Parquet file of (ID, original shard, size) rows per shard and return the sharded table."""
    folder.mkdir()
    for shard, sizes in enumerate(sizes_by_shard):
        columns = {
            "id": range(shard * 10**6, shard * 10**6 + len(sizes)),
            "old": [shard] * len(sizes),
            "size": sizes,
        }
        pq.write_table(pa.table(columns), folder / f"part {shard}%[x].parquet")
    return ShardedTable.of_files(spark, str(folder))


def validated_shard_sizes(rows):
    """Return total bytes per shard from (shard, slot, size) rows, asserting that each shard's slots are contiguous."""
    counts = Counter(shard for shard, _, _ in rows)
    totals = Counter()
    assert {row[:2] for row in rows} == {
        (shard, slot) for shard, count in counts.items() for slot in range(count)
    }
    for shard, _, size in rows:
        totals[shard] += size
    return totals


@pytest.mark.parametrize("seed", range(60))
def test_plan_minimizes_bytes_moved_then_transfer_cost(seed):
    rng = random.Random(seed)
    source_slots = rng.choices(range(4), k=rng.randint(0, 5))
    target_slots = rng.choices(range(1, 6), k=6)
    zones = {shard: rng.choice("abc") for shard in range(6)}
    zone_costs = {
        (source_zone, target_zone): rng.randrange(9)
        for source_zone in "abc"
        for target_zone in "abc"
    }

    def compute_cost(moves):
        transfer_costs = [
            zone_costs[zones[source], zones[target]]
            for source, target in moves
            if source != target
        ]
        return len(transfer_costs), sum(transfer_costs)

    plan = plan_transfers(
        Counter(source_slots),
        Counter(target_slots),
        zones,
        lambda *route: zone_costs[route],
    )
    moves = [(source, target) for source, target, size in plan for _ in range(size)]
    assert Counter(source for source, _ in moves) == Counter(source_slots)
    assert Counter(target for _, target in moves) <= Counter(target_slots)
    assert compute_cost(moves) == min(
        compute_cost(zip(source_slots, targets))
        for targets in permutations(target_slots, len(source_slots))
    )


def test_transfer_count_is_bounded_by_total_shard_count():
    rng = random.Random(1)
    sizes = {shard: rng.randrange(10**10) for shard in range(20_000)}
    assert (
        len(plan_transfers(sizes, even_capacities(sum(sizes.values()), 25_000)))
        < 45_000
    )


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="hold 3 bytes"):
        plan_transfers({0: 4}, {0: 1, 1: 2})


@pytest.mark.parametrize("shards", [1, 3, 11])
def test_balances_shards_with_minimal_data_movement(spark, tmp_path, shards):
    rng = random.Random(shards)
    sizes = [
        [rng.randint(1, 50) for _ in range(count)] for count in (5000, 10, 1, 2500, 300)
    ]
    source_table = write_shards(spark, tmp_path / "in", sizes)
    result_df = reshard(source_table, str(tmp_path / "out"), shards, col("size")).read()

    assert_same_rows(
        result_df.drop("shard", "slot"),
        collect_rows(source_table.read().drop("shard", "slot")),
    )
    totals = validated_shard_sizes(
        collect_rows(result_df.select("shard", "slot", "size"))
    )
    assert (
        set(totals) == set(range(shards))
        and max(totals.values()) - min(totals.values()) <= 50
    )
    max_unmoved_bytes = sum(
        min(sum(row_sizes), totals.total() / shards) for row_sizes in sizes[:shards]
    )
    assert result_df.where("old = shard").agg(F.sum("size")).first()[
        0
    ] >= max_unmoved_bytes - 50 * len(sizes)


def test_rewrites_only_affected_files_and_supports_repeated_resharding(spark, tmp_path):
    source_table = write_shards(
        spark, tmp_path / "in", [[10] * 10, [10] * 30, [10] * 5]
    )
    input_snapshot = snapshot_files(tmp_path / "in")
    reshard(
        source_table, str(tmp_path / "first"), {0: 100, 1: 200, 2: 150}, col("size")
    )
    first = ShardedTable.open(spark, str(tmp_path / "first"))
    assert [file.shard for file in first.files if file in source_table.files] == [0, 2]
    assert_same_rows(
        first.read().groupBy("old", "shard").count(),
        [(0, 0, 10), (1, 1, 20), (1, 2, 10), (2, 2, 5)],
    )

    second = reshard(
        first, str(tmp_path / "second"), {0: 130, 1: 200, 2: 120}, col("size")
    )
    assert [
        "/first/" in unquote(file.uri)
        for file in first.files
        if file not in second.files
    ] == [True]
    assert validated_shard_sizes(
        collect_rows(second.read().select("shard", "slot", "size"))
    ) == {0: 130, 1: 200, 2: 120}
    assert (
        reshard(
            second, str(tmp_path / "third"), dict.fromkeys(range(3), 200), col("size")
        ).files
        == second.files
    )
    assert snapshot_files(tmp_path / "in") == input_snapshot
    with pytest.raises(FileExistsError):
        reshard(source_table, str(tmp_path / "first"), 2, col("size"))


def test_preserves_nulls_duplicates_and_conflicting_columns(spark, tmp_path):
    columns = [
        "size",
        "uri",
        "number",
        "row",
        "target",
        "_shard",
        "_metadata",
        "shard",
        "slot",
    ]
    pq.write_table(
        pa.table(dict.fromkeys(columns, [None, None, 0, 1, 1, 1])),
        tmp_path / "in.parquet",
    )
    result = reshard(
        ShardedTable.of_files(spark, str(tmp_path / "in.parquet")),
        str(tmp_path / "out"),
        6,
        col("size"),
    )
    assert_same_rows(
        result.read(),
        [
            (*[value] * 7, shard, 0)
            for shard, value in enumerate([None, None, 0, 1, 1, 1])
        ],
    )


def test_query_balances_documents_across_shards(spark, datasets, tmp_path):
    texts = [
        row["text"] for row in read_rows(datasets["sample"], "documents")
    ] + EDGE_CASE_TEXTS[:-1]
    result_df = resharded_documents(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    contents = [(text or "").encode() for text in texts]
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "bytes", None)
        for doc_id, data in enumerate(contents)
    ]
    assert_same_rows(result_df.drop("shard", "slot"), expected)
    totals = validated_shard_sizes(
        collect_rows(result_df.select("shard", "slot", "size"))
    )
    assert (
        len(totals) == 24
        and max(totals.values()) - min(totals.values()) <= max(map(len, contents)) + 8
    )
