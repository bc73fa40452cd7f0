"""Test the batch jobs' output files, rerun behaviour and crash recovery."""

import gzip
from datetime import UTC, datetime

import pytest

from pagemill import folders
from pagemill.plans import (
    crawl_tables,
    ingest,
    line_files,
    page_store,
    page_table,
    withdrawal,
)
from pagemill.plans.batch import run_batch
from pagemill.sinks.page_files import write_pages
from pagemill.sources.files import list_files
from pagemill.sources.page_files import read_lines, read_sequence_files
from pagemill.sources.tables import read_table
from tests.builders import (
    capture,
    make_dataframe,
    make_image_record,
    expected_page_pair,
    make_page_record,
    write_files,
)
from tests.comparing import assert_same_rows, collect_rows, snapshot_files

# Truncated and blank lines are synthetic test data.
LINES = [
    {"out_folder": "out_1451606400000", "line_text": "a\tone"},
    {"out_folder": "out_1451692800000", "line_text": "a\tone"},
    {"out_folder": "out_1451692800000", "line_text": "b\ttwo"},
    {"out_folder": "out_1451692800000", "line_text": "torn"},
]


class SimulatedCrash(BaseException):
    """Simulates the process being killed with no chance to clean up."""


def interrupt(*_):
    raise SimulatedCrash


@pytest.fixture
def archives(tmp_path):
    files = {
        "a.warc": make_page_record("one") + make_image_record(),
        "sub/b.warc": make_page_record("two") + b"junk",
    }
    return write_files(tmp_path / "in", files)


def test_batch_job_writes_uncompressed_sequence_files_of_text_pairs(
    spark, archives, tmp_path
):
    output = tmp_path / "out"
    run_batch(spark, archives, str(output))
    for part in output.glob("part-*"):
        assert part.read_bytes().startswith(
            b"SEQ\x06" + b"\x19org.apache.hadoop.io.Text" * 2 + b"\x00\x00"
        )
    assert sorted(spark.sparkContext.sequenceFile(str(output)).collect()) == [
        expected_page_pair("one"),
        expected_page_pair("two"),
    ]


def test_batch_job_writes_gzip_text_with_custom_separator(spark, archives, tmp_path):
    run_batch(
        spark,
        archives,
        str(tmp_path / "out"),
        file_format="text",
        separator='"|',
        compression="gzip",
    )
    text = b"".join(
        gzip.decompress(part.read_bytes())
        for part in (tmp_path / "out").glob("part-*.gz")
    ).decode()
    assert sorted(text.splitlines(keepends=True)) == [
        '"|'.join(expected_page_pair(name)) + "\n" for name in ("one", "two")
    ]


@pytest.mark.parametrize(
    ("codec", "class_name"), [("gzip", b"GzipCodec"), ("lz4", b"Lz4Codec")]
)
def test_sequence_files_use_record_compression(spark, tmp_path, codec, class_name):
    pairs = [("õ", ""), ("k", "😀" * 1000)]
    output = tmp_path / "odd [name], too"
    pages_df = spark.createDataFrame(pairs, "page_key string, html string")
    write_pages(pages_df, str(output), "sequence", compression=codec)
    for part in output.glob("part-*"):
        assert (
            part.read_bytes()[56:58] == b"\x01\x00" and class_name in part.read_bytes()
        )
    assert_same_rows(read_sequence_files(spark, str(output)), pairs)


@pytest.mark.parametrize("file_format", ["sequence", "text"])
def test_batch_job_does_not_overwrite_existing_output(
    spark, archives, tmp_path, file_format
):
    output = write_files(tmp_path / "out", {"precious": b"keep"})
    with pytest.raises(FileExistsError):
        run_batch(spark, archives, output, file_format=file_format)
    assert snapshot_files(output) == {"precious": b"keep"}


def test_batch_job_rejects_missing_arguments(spark, archives):
    with pytest.raises(ValueError, match="output_folder"):
        run_batch(spark, archives, "")


def test_page_table_job_detects_row_count_mismatch(
    spark, archives, tmp_path, monkeypatch
):
    original_write = page_table.write_side_by_side
    monkeypatch.setattr(
        page_table,
        "write_side_by_side",
        lambda df, *args: original_write(df.where("html = 'one'"), *args),
    )
    with pytest.raises(RuntimeError, match="4 records were read"):
        page_table.write_page_table(list_files(spark, archives), str(tmp_path / "out"))


def test_interrupted_ingest_does_not_duplicate_pages(
    spark, archives, tmp_path, monkeypatch
):
    table_path = str(tmp_path / "table")
    assert ingest.run_ingest(spark, archives, table_path) == 2

    write_files(
        archives,
        {"c.warc": make_page_record("three"), "a.warc": make_page_record("never-read")},
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(folders, "move", interrupt)
        ingest.run_ingest(spark, archives, table_path)
    assert ingest.read_ingested_pages(spark, table_path).count() == 2

    assert [ingest.run_ingest(spark, archives, table_path) for _ in range(2)] == [1, 0]
    assert_same_rows(
        ingest.read_ingested_pages(spark, table_path).select("html"),
        [("one",), ("two",), ("three",)],
    )
    assert_same_rows(
        ingest.read_ingested_archives(spark, table_path),
        [("a.warc", 1, 1, False), ("sub/b.warc", 1, 1, True), ("c.warc", 2, 1, False)],
    )


def test_store_upsert_is_atomic_and_safe_to_repeat(spark, tmp_path, monkeypatch):
    store_path = str(tmp_path / "store")

    def upsert_page(body, date):
        crawl_df = make_dataframe(
            spark,
            "http_records",
            [capture("urn:a", body, http_date=f"Tue, {date} 00:00:00 GMT")],
        )
        page_store.run_upsert(
            page_store.read_store(spark, store_path), crawl_df, store_path
        )

    def read_stored_pages():
        return page_store.read_store(spark, store_path).select("html", "merge_action")

    upsert_page(b"first", "1 Nov 2016")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(folders, "move", interrupt)
        upsert_page(b"second", "2 Nov 2016")
    assert_same_rows(read_stored_pages(), [("first", "inserted")])
    upsert_page(b"second", "2 Nov 2016")
    assert_same_rows(read_stored_pages(), [("second", "updated")])
    upsert_page(b"same time", "2 Nov 2016")
    assert_same_rows(read_stored_pages(), [("second", "kept")])


def test_store_with_duplicate_address_is_not_published(spark, tmp_path):
    page = {
        "address": "urn:a",
        "fetched_at": datetime(2016, 1, 1, tzinfo=UTC),
        "charset_name": "UTF-8",
        "html": "",
    }
    with pytest.raises(ValueError, match="more than once"):
        page_store.run_upsert(
            make_dataframe(spark, "page_store", [page, page]),
            make_dataframe(spark, "http_records", []),
            str(tmp_path),
        )
    assert snapshot_files(tmp_path) == {}


def test_compaction_writes_one_file_per_day_and_rerun_replaces_output(spark, tmp_path):
    version = line_files.compact_lines(
        make_dataframe(spark, "page_lines", LINES), str(tmp_path)
    )
    partitions = [
        (part.parent.name, gzip.decompress(part.read_bytes()))
        for part in sorted(tmp_path.glob("*/*/part-*.gz"))
    ]
    assert partitions == [
        ("written_day=2016-01-01", b"a\tone\n"),
        ("written_day=2016-01-02", b"b\ttwo\n"),
    ]
    assert_same_rows(
        line_files.read_quarantine(spark, version).select("line_text"), [("torn",)]
    )

    line_files.compact_lines(
        make_dataframe(spark, "page_lines", LINES[2:]), str(tmp_path)
    )
    assert_same_rows(
        line_files.read_compacted(spark, str(tmp_path)).select("html"), [("two",)]
    )


def test_conversion_quarantines_malformed_lines_and_does_not_overwrite(spark, tmp_path):
    lines_df = make_dataframe(spark, "page_lines", LINES)
    output = str(tmp_path / "out")
    line_files.convert_lines(lines_df, output)
    malformed_df = line_files.read_quarantine(spark, output)
    assert_same_rows(
        malformed_df.select("line_text", "problem"), [("torn", "no_separator")]
    )

    files_before = snapshot_files(output)
    with pytest.raises(FileExistsError):
        line_files.convert_lines(lines_df, output)
    assert snapshot_files(output) == files_before


def test_loading_preserves_text_of_malformed_lines(spark, tmp_path):
    line_files.load_lines(
        make_dataframe(spark, "page_lines", LINES), str(tmp_path / "out")
    )
    malformed_df = line_files.read_malformed_lines(spark, str(tmp_path / "out"))
    assert_same_rows(
        malformed_df.select("line_text", "problem"), [("torn", "no_separator")]
    )


def test_incremental_loads_assign_unique_deterministic_ids(
    spark, archives, tmp_path, monkeypatch
):
    new_archives = write_files(tmp_path / "second", {"a.warc": make_page_record("six")})

    def load(folder, dataset):
        crawl_tables.write_crawl_tables(
            list_files(spark, folder), str(tmp_path / dataset)
        )
        return sorted(
            collect_rows(
                read_table(spark, str(tmp_path / dataset), "http_records").select(
                    "capture_id", "body"
                )
            )
        )

    initial_rows = load(archives, "one")
    all_rows = load(new_archives, "one")
    assert (
        all_rows[:4] == initial_rows
        and len(dict(all_rows)) == 5
        and load(new_archives, "one") == all_rows
    )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(crawl_tables, "_derive_http_records", interrupt)
        load(archives, "again")
    assert load(new_archives, "again") == all_rows


def test_site_deletion_rewrites_only_affected_folders_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    target_key = "http::www.A.example::/::null"
    other_key = "http::b.example::/a.example::null"
    lines_by_folder = {
        "out_1": [f"{target_key}\tgone"],
        "out_2 %+": [
            f"{target_key}\tgone",
            f"\N{BYTE ORDER MARK}{target_key}\tstays",
            f"{other_key}*_*_*_*_*_*_*_*_stays",
            "torn",
        ],
        "out_3": [f"{other_key}\t{target_key}"],
    }
    output = write_files(
        tmp_path,
        {
            f"{name}/part-0": "\n".join(lines).encode()
            for name, lines in lines_by_folder.items()
        },
    )
    unaffected_stat = (tmp_path / "out_3/part-0").stat()

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(withdrawal, "_exchange", interrupt)
        withdrawal.delete_site_from_lines(spark, output, "a.example")
    (staged_folder,) = tmp_path.glob("_withdrawals/*/new/name=*")
    (staged_folder.parents[1] / "old").mkdir()
    (tmp_path / "out_2 %+").rename(
        staged_folder.parents[1] / "old" / staged_folder.name
    )

    for _ in range(2):
        withdrawal.delete_site_from_lines(spark, output, "a.example")
        expected = [
            (name, line)
            for name, lines in lines_by_folder.items()
            for line in lines
            if "gone" not in line
        ]
        assert_same_rows(read_lines(spark, output).where("line_text != ''"), expected)
    assert (
        not (tmp_path / "out_1").exists()
        and (tmp_path / "out_3/part-0").stat().st_ino == unaffected_stat.st_ino
    )
    assert len(list(tmp_path.glob("_withdrawals/*"))) == 1


def test_repeated_site_deletion_from_store_publishes_one_version(spark, tmp_path):
    crawl_df = make_dataframe(
        spark,
        "http_records",
        [capture("http://a.example/"), capture("http://b.example/")],
    )
    page_store.run_upsert(
        make_dataframe(spark, "page_store", []), crawl_df, str(tmp_path)
    )
    replaced_versions = [
        withdrawal.delete_site_from_store(spark, str(tmp_path), "a.example")
        for _ in range(2)
    ]
    assert replaced_versions == [f"{tmp_path}/version-00000001", None]
    assert_same_rows(
        page_store.read_store(spark, str(tmp_path)).select("address"),
        [("http::b.example::/::null",)],
    )


def test_site_deletion_rejects_folder_with_subfolders(spark, tmp_path):
    files = {
        "out_1/part-0": b"http::a.example::/::null\tours",
        "out_1/nested/part-0": b"urn:b\tother",
    }
    with pytest.raises(Exception, match="can't be exchanged"):
        withdrawal.delete_site_from_lines(
            spark, write_files(tmp_path, files), "a.example"
        )
    assert snapshot_files(tmp_path) == files
