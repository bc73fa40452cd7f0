"""Test archive listing, framing, splitting and salvage. All corruption in these tests is synthetic."""

import gzip
import io
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagemill.operators import recovery
from pagemill.operators.http import with_http
from pagemill.plans import page_table
from pagemill.plans.archive_upkeep import (
    fetch_records,
    read_offset_index,
    repack_pages,
    write_offset_index,
)
from pagemill.plans.batch import archive_pages
from pagemill.queries.archive_jobs import fetch_kept_records
from pagemill.reports.archives import check_file_integrity, salvaged_pages
from pagemill.sinks.archives import unpack_archives, write_warc
from pagemill.sources import framing
from pagemill.sources.archives import BlockRequirement, read_warc
from pagemill.sources.files import list_files
from pagemill.sources.framing import ArchiveReader
from pagemill.sources.spans import MAX_TASK_BYTES, plan_spans
from pagemill.sources.storage import Storage
from tests.brute_force import rules
from tests.builders import (
    make_dataframe,
    gzip_members,
    make_http_block,
    make_image_record,
    expected_page_pair,
    make_page_record,
    make_raw_record,
    make_warc_record,
    write_files,
)
from tests.comparing import assert_same_rows, collect_rows

HANDWRITTEN_WARC = (
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:00000000-0000-0000-0000-000000000001>\r\n"
    b"WARC-Date: 2020-01-01T00:00:00Z\r\nWARC-Target-URI: http://example.com/a?b=1\r\n"
    b"Content-Type: application/http; msgtype=response\r\nContent-Length: 107\r\n\r\n"
    b"HTTP/1.1 200 OK\r\nDate: Tue, 15 Nov 2016 20:12:31 GMT\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    b"<p>Tere</p>\r\n\r\n"
)

ARCHIVE_ENCODERS = {
    "plain": b"".join,
    "members": lambda records: gzip_members(*records),
    "stored-members": lambda records: b"".join(
        gzip.compress(record, 0) for record in records
    ),
    "pairs": lambda records: gzip_members(
        *(b"".join(records[i : i + 2]) for i in range(0, len(records), 2))
    ),
    "whole": lambda records: gzip_members(b"".join(records)),
}

FRAME_COLUMNS = "source_file record_index block plain_offset plain_length stored_offset stored_length".split()


def expected_frames(path, content):
    records = rules.parse_archive_records(path, content)
    return [
        (path, r.record_index, r.block, *r.plain_range, *r.stored_range)
        for r in records
    ]


def make_nested_archive_records(count):
    """Build records of varying sizes, a third of which embed a complete plain or gzip archive in their body."""
    rng = random.Random(7)
    inner_records = [make_page_record(f"inner{i}") for i in range(12)]
    nested_archives = [b"".join(inner_records), gzip_members(*inner_records)]
    return [
        make_warc_record(
            make_http_block(
                rng.choice(nested_archives)
                if i % 3 == 0
                else rng.randbytes(rng.randrange(900))
            )
        )
        for i in range(count)
    ]


def test_extracts_page_from_handwritten_record_in_every_archive_encoding(
    spark, tmp_path
):
    folder = write_files(
        tmp_path,
        {name: encode([HANDWRITTEN_WARC]) for name, encode in ARCHIVE_ENCODERS.items()},
    )
    pages_df = archive_pages(list_files(spark, folder)).select(
        "source_file", "page_key", "html"
    )
    assert_same_rows(
        pages_df,
        [
            (name, "http::example.com::/a::b=1::20161215081231", "<p>Tere</p>")
            for name in ARCHIVE_ENCODERS
        ],
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.sampled_from(list(ARCHIVE_ENCODERS)),
    st.floats(0, 1),
    st.binary(max_size=3),
    st.sampled_from([0, 1, 10**9]),
)
def test_reader_matches_brute_force_after_any_splice(
    packing, relative_offset, inserted_bytes, num_removed
):
    content = ARCHIVE_ENCODERS[packing](make_nested_archive_records(5))
    offset = int(relative_offset * len(content))
    content = content[:offset] + inserted_bytes + content[offset + num_removed :]
    frames = ArchiveReader(io.BytesIO(content)).frames()
    actual = [
        ("f", index, frame.block, *frame[3:7]) for index, frame in enumerate(frames)
    ]
    assert actual == expected_frames("f", content)


def test_reader_keeps_records_before_corruption_deep_in_gzip_member():
    content = bytearray(ARCHIVE_ENCODERS["whole"](make_nested_archive_records(300)))
    content[70_000:70_040] = b"\xff" * 40
    frames = list(ArchiveReader(io.BytesIO(content)).frames())
    assert len(frames) > 100
    assert [frame.block for frame in frames] == [
        row[2] for row in expected_frames("f", bytes(content))
    ]


@pytest.fixture
def small_rows(monkeypatch):
    """Lower the per-row block size limit to 100 kB."""
    for module in (framing, recovery):
        monkeypatch.setattr(module, "MAX_BLOCK_BYTES", 100_000)


@pytest.mark.parametrize("packing", ["plain", "members"])
def test_oversized_video_has_correct_digest_and_reject_reason(
    spark, tmp_path, small_rows, packing
):
    video = make_http_block(
        random.Random(1).randbytes(3_000_000), content_type="video/mp4"
    )
    folder = write_files(
        tmp_path / "in",
        {
            "a.warc": ARCHIVE_ENCODERS[packing](
                [make_warc_record(video), make_page_record("after")]
            )
        },
    )

    video_df = read_warc(spark, folder, needs=BlockRequirement.HEADS).where(
        "record_index = 0"
    )
    assert_same_rows(
        video_df.select("block_bytes", "block_md5", "damaged"),
        [(len(video), rules.md5(video), False)],
    )
    page_table.write_page_table(list_files(spark, folder), str(tmp_path / "out"))
    outcomes_df = page_table.read_outcomes(spark, str(tmp_path / "out"))
    assert_same_rows(
        outcomes_df.select("record_index", "reject_reason"),
        [(0, "not_html"), (1, None)],
    )
    with pytest.raises(Exception, match=f"a.warc: record 0 has {len(video)} bytes"):
        read_warc(spark, folder).collect()


def test_oversized_page_or_header_raises_error_with_location(
    spark, tmp_path, small_rows
):
    page = make_warc_record(make_http_block(b"x" * 3_000_000))
    files = {
        "page": make_page_record("a") + page,
        "cut": page[:-9],
        "head": make_page_record("x" * 3_000_000),
    }
    write_files(tmp_path, files)
    assert_same_rows(
        check_file_integrity(list_files(spark, str(tmp_path / "page"))).select("pages"),
        [(2,)],
    )
    for name, job, expected_error in [
        ("page", archive_pages, "record 1 has"),
        ("cut", salvaged_pages, "record 0 has"),
        ("head", archive_pages, "the head at offset 0"),
    ]:
        with pytest.raises(Exception, match=f"{name}: {expected_error}"):
            job(list_files(spark, str(tmp_path / name))).collect()


def test_salvage_lookahead_is_unbounded(spark, tmp_path, small_rows):
    record_without_id = make_warc_record(b"x" * 3_000_000).replace(
        b"WARC-Record-ID", b"No-ID"
    )
    files = {
        "unnamed": b"junk" + record_without_id,
        "zeros": b"WARC/1.0\r\n" + bytes(3_000_000) + b"\r\nnameless\r\n",
    }
    folder = write_files(
        tmp_path,
        {name: content + make_page_record("after") for name, content in files.items()},
    )
    salvaged_df = salvaged_pages(
        list_files(spark, write_files(folder, {"sound": HANDWRITTEN_WARC}))
    )
    expected = [
        ("unnamed", "intact", None),
        ("unnamed", "intact", "after"),
        ("zeros", "intact", "after"),
    ]
    assert_same_rows(salvaged_df.select("source_file", "recovery", "html"), expected)


def test_oversized_decompressed_body_raises_unless_corrupt(spark, small_rows):
    def get_decode_outcomes(*bodies):
        rows = [
            make_raw_record(
                make_http_block(body, "Content-Encoding: gzip"), record_index=7
            )
            for body in bodies
        ]
        return collect_rows(
            recovery.decode_http_bodies(
                with_http(make_dataframe(spark, "warc_records", rows))
            ).select("outcome")
        )

    gzip_bomb = gzip_members(bytes(3_000_000))
    assert (
        get_decode_outcomes(gzip_bomb[:-9], *[gzip_members(bytes(99_000))] * 800)
        == [("broken",)] + [("unwrapped",)] * 800
    )
    with pytest.raises(
        Exception, match="file.warc: record 7 inflates to 3000000 bytes"
    ):
        get_decode_outcomes(gzip_bomb)


@pytest.mark.parametrize("task_bytes", [6_000, 15_000])
def test_split_read_matches_sequential_read(spark, tmp_path, task_bytes):
    records = make_nested_archive_records(45)
    files = {name: encode(records) for name, encode in ARCHIVE_ENCODERS.items()}
    files["damaged"] = b"".join([*records[:15], b"stray", *records[15:30]])
    files["cut.gz"] = files["members"][:-40]
    frames_df = read_warc(
        spark, write_files(tmp_path, files), task_bytes=task_bytes
    ).select(FRAME_COLUMNS)
    assert_same_rows(
        frames_df,
        [
            row
            for path, content in files.items()
            for row in expected_frames(path, content)
        ],
    )


@pytest.mark.parametrize("packing", ["members", "whole"])
def test_large_archive_is_split_across_tasks(spark, tmp_path, packing):
    folder = write_files(
        tmp_path,
        {
            "large": ARCHIVE_ENCODERS[packing](make_nested_archive_records(300)),
            "small": HANDWRITTEN_WARC,
        },
    )
    task_bytes = (tmp_path / "large").stat().st_size // 6
    assert (plan_spans(list_files(spark, folder), task_bytes).bulky is None) == (
        packing == "members"
    )
    rows_per_partition = Counter(
        collect_rows(
            read_warc(spark, folder, task_bytes=task_bytes).selectExpr(
                "spark_partition_id()"
            )
        )
    )
    assert rows_per_partition.total() == 301 and max(rows_per_partition.values()) < 80


def test_equal_sized_archives_get_one_task_each(spark):
    files_df = spark.range(4).selectExpr(
        "string(id) AS file_path", "string(id) AS location", "900000000L AS size_bytes"
    )
    assert_same_rows(
        plan_spans(files_df).even.selectExpr("spark_partition_id()"),
        [(partition_id,) for partition_id in range(4)],
    )


def test_skewed_archive_sizes_are_balanced_across_tasks(spark):
    size_expr = "bigint(pow(id % 100, 4)) AS size_bytes"
    files_df = spark.range(5000).selectExpr(
        "string(id) AS file_path", "string(id) AS location", size_expr
    )
    assignments_df = plan_spans(files_df).even.selectExpr(
        "spark_partition_id() AS task", "size_bytes"
    )
    bytes_per_task = [
        total_bytes
        for _, total_bytes in collect_rows(
            assignments_df.groupBy("task").sum("size_bytes")
        )
    ]
    assert len(bytes_per_task) > 80 and max(bytes_per_task) < 1.1 * MAX_TASK_BYTES


def test_list_files_accepts_folders_files_and_globs(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "a/1.warc": b"1",
            "a/deep/er/_2.gz": b"",
            "b/3[x].warc": b"333",
            "b/.4.crc": b"WARC",
        },
    )
    write_files(tmp_path, {"b/.3[x].warc.crc": b"crc\0sum"})

    def list_file_sizes(path):
        return sorted(
            collect_rows(
                list_files(spark, str(tmp_path / path)).select(
                    "file_path", "size_bytes"
                )
            )
        )

    assert list_file_sizes("") == [
        ("a/1.warc", 1),
        ("a/deep/er/_2.gz", 0),
        ("b/.4.crc", 4),
        ("b/3[x].warc", 3),
    ]
    assert list_file_sizes("b/3[x].warc") == [("3[x].warc", 3)]
    assert list_file_sizes("*/*.warc") == [("a/1.warc", 1), ("b/3[x].warc", 3)]
    assert list_file_sizes("a/d*") == [("deep/er/_2.gz", 0)]
    assert list_file_sizes("{a/?.warc,b/[0-9]*,a/1*}") == [
        ("a/1.warc", 1),
        ("b/3[x].warc", 3),
    ]
    for missing_path in ("missing", "missing/*", "a/*.gz"):
        with pytest.raises(FileNotFoundError):
            list_file_sizes(missing_path)


def test_unpacking_rejects_path_traversal(spark, tmp_path):
    archives_df = make_dataframe(
        spark, "warc_files", [{"file_path": "../escaped", "file_bytes": b"x"}]
    )
    with pytest.raises(Exception, match="not a plain relative path"):
        unpack_archives(archives_df, str(tmp_path / "inside"))
    assert [path.name for path in tmp_path.iterdir()] == ["inside"]


def test_salvage_recovers_records_after_corruption(spark):
    before, middle, after = (
        make_page_record(name) for name in ("before", "middle", "after")
    )
    embedded_record = b"WARC/1.0\r\nContent-Length: 2\r\n\r\nok\r\n\r\n</pre>"
    files = {
        "sound": before + after,
        "stray": before + b"write failed" + middle + b"again" + after,
        "short": before + make_page_record("middle", length=3) + after,
        "long": before + make_page_record("middle", length=10**12) + after,
        "unstated.gz": gzip_members(
            before, make_page_record("middle", length="n/a"), after
        ),
        "quoting": make_warc_record(make_http_block(embedded_record), length=3) + after,
        "cut": before + middle[:-7],
        "unclosed": before + middle[:-1],
        "stray.gz": gzip_members(before) + b"write failed" + gzip_members(after),
        "torn.gz": gzip_members(before)
        + gzip_members(middle)[:12]
        + gzip_members(after),
        "cut.gz": gzip.compress(before + middle, 0)[:-15],
    }
    archives_df = make_dataframe(
        spark,
        "warc_files",
        [{"file_path": path, "file_bytes": content} for path, content in files.items()],
    )
    assert_same_rows(
        salvaged_pages(archives_df).select(
            "source_file", "record_index", "recovery", "html"
        ),
        [
            ("stray", 1, "intact", "middle"),
            ("stray", 2, "intact", "after"),
            *(
                (path, 1, "reframed", "middle")
                for path in ("short", "long", "unstated.gz", "unclosed")
            ),
            *(
                (path, 2, "intact", "after")
                for path in ("short", "long", "unstated.gz")
            ),
            ("quoting", 0, "reframed", "WARC/1.0 Content-Length: 2 ok </pre>"),
            *(
                (path, 1, "intact", "after")
                for path in ("quoting", "stray.gz", "torn.gz")
            ),
            *((path, 1, "partial", "mid") for path in ("cut", "cut.gz")),
        ],
    )


def test_scan_and_salvage_together_lose_only_the_corrupted_record(spark):
    rng, files = random.Random(11), []
    names = ["a", "b", "hit", "y", "z"]
    for i in range(600):
        encode = ARCHIVE_ENCODERS[rng.choice(["plain", "members", "stored-members"])]
        records = [encode([make_page_record(name, record_id=name)]) for name in names]
        offset = rng.randrange(len(records[2]))
        num_removed = rng.choice([0, 1, 999])
        records[2] = (
            records[2][:offset]
            + rng.randbytes(rng.randrange(4))
            + records[2][offset + num_removed :]
        )
        # Skip splices that leave a well-formed archive, e.g. when a truncated header merges with the next one.
        if rules.parse_archive_records("", b"".join(records))[-1].read_error:
            files.append({"file_path": str(i), "file_bytes": b"".join(records)})
    assert len(files) > 400
    archives_df = make_dataframe(spark, "warc_files", files)
    pages_df = archive_pages(archives_df).unionByName(
        salvaged_pages(archives_df), allowMissingColumns=True
    )
    intact_df = pages_df.where("record_id IN ('a', 'b', 'y', 'z')").select(
        "source_file", "html"
    )
    assert_same_rows(
        intact_df, [(file["file_path"], name) for file in files for name in "abyz"]
    )


def test_repacking_preserves_page_records_byte_for_byte(spark, tmp_path):
    records = [make_page_record(f"p{i}") for i in range(30)]
    folder = write_files(
        tmp_path / "in",
        {f"{n}.warc": make_image_record() + record for n, record in enumerate(records)},
    )
    repack_pages(list_files(spark, folder), str(tmp_path / "out"))

    (archive,) = (tmp_path / "out").iterdir()
    decompressed, member_ranges, is_valid = rules.decompress_gzip(archive.read_bytes())
    assert is_valid and sorted(
        decompressed[start:end] for start, end in member_ranges
    ) == sorted(records)
    pages_df = archive_pages(list_files(spark, str(tmp_path / "out"))).select(
        "page_key", "html"
    )
    assert_same_rows(pages_df, [expected_page_pair(f"p{i}") for i in range(30)])


def test_write_warc_limits_output_file_size(spark, tmp_path):
    folder = write_files(
        tmp_path / "in",
        {f"{n}.warc": b"".join(make_nested_archive_records(100)) for n in range(4)},
    )
    write_warc(read_warc(spark, folder), str(tmp_path / "out"), file_bytes=50_000)
    assert max(path.stat().st_size for path in (tmp_path / "out").iterdir()) < 150_000
    assert read_warc(spark, str(tmp_path / "out")).where("NOT damaged").count() == 400


def test_fetching_with_stale_index_flags_records_as_damaged(spark, datasets):
    damaged_df = fetch_kept_records(spark, datasets["awkward"]).where("damaged")
    damaged_rows = collect_rows(damaged_df.select("source_file", "record_id"))
    expected_counts = {
        "removed": 2,
        "emptied": 2,
        "swapped": 2,
        "shortened": 1,
        "altered": 1,
    }
    packings = ("plain", "members", "whole")
    assert Counter(damaged_rows) == {
        (f"{name}/{mutation}", None): count
        for name in packings
        for mutation, count in expected_counts.items()
    }


def test_fetching_opens_each_file_once(spark, tmp_path, monkeypatch):
    records = [make_page_record(f"p{i}") for i in range(20)]
    folder = write_files(
        tmp_path / "in",
        {name: encode(records) for name, encode in ARCHIVE_ENCODERS.items()},
    )
    write_offset_index(list_files(spark, folder), str(tmp_path / "index"))
    open_count = spark.sparkContext.accumulator(0)
    original_open = Storage.open
    monkeypatch.setattr(
        Storage, "open", lambda *args: open_count.add(1) or original_open(*args)
    )

    fetched_df = fetch_records(
        read_offset_index(spark, str(tmp_path / "index")), folder
    )
    assert_same_rows(
        fetched_df.selectExpr("record_head || block"),
        [(record[:-4],) for record in records] * len(ARCHIVE_ENCODERS),
    )
    assert open_count.value == len(ARCHIVE_ENCODERS)
