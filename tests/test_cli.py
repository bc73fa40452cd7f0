"""Tests for the CLI and the scratch storage shared by its jobs."""

import os
import time
from types import SimpleNamespace

import pytest

from pagemill import folders, scratch
from pagemill.cli import build_parser
from pagemill.plans import ingest, line_files, page_folders, page_store, page_table
from pagemill.sources.archives import read_warc
from pagemill.sources.page_files import read_sequence_files
from pagemill.streaming.follow import CONSUMER_JOBS
from tests.builders import (
    make_image_record,
    expected_page_pair,
    make_page_record,
    write_files,
)
from tests.comparing import assert_same_rows, snapshot_files

PAGES = [expected_page_pair("one"), expected_page_pair("two")]


@pytest.fixture
def run(spark, tmp_path):
    """Run a command with a new output folder, and return that folder."""

    def run_command(command, source, *options):
        output = str(tmp_path / command)
        args = build_parser().parse_args([command, source, output, *options])
        args.run(spark, args)
        return output

    return run_command


@pytest.fixture
def archives(tmp_path):
    # Corrupt the archive by inserting synthetic bytes between two records.
    corrupt_archive = make_page_record("two") + b"stray" + make_page_record("lost")
    return write_files(
        tmp_path / "in",
        {
            "a.warc": make_page_record("one") + make_image_record(),
            "b.warc": corrupt_archive,
        },
    )


def pairs(pages_df):
    return pages_df.select("page_key", "html")


@pytest.mark.parametrize(
    "argv", [[], ["batch"], ["batch", "in"], ["stream", "in"], ["query", "in", "out"]]
)
def test_rejects_missing_arguments(argv, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args(argv)
    assert exc_info.value.code != 0 and "usage:" in capsys.readouterr().err


def test_batch_and_stream_defaults():
    batch_args, stream_args = (
        build_parser().parse_args([command, "in", "out"])
        for command in ("batch", "stream")
    )
    assert (
        batch_args.format,
        batch_args.compression,
        batch_args.separator,
        batch_args.legacy,
    ) == ("sequence", None, "\t", True)
    assert (
        stream_args.interval,
        stream_args.max_age,
        stream_args.include_existing,
    ) == ("10 seconds", 600, False)


def test_batch_applies_separator_and_corrected_options(spark, run, archives):
    lines_df = spark.read.text(
        run("batch", archives, " | ", "--format", "text", "--corrected")
    )
    assert_same_rows(
        lines_df,
        [
            (f"http::a.example::/{name}::null::20161115201231 | {name}",)
            for name in ("one", "two")
        ],
    )


@pytest.mark.parametrize("separator", [None, "|"])
def test_commands_on_text_output(spark, run, archives, separator):
    write_args, read_args = (
        ([separator], ["--separator", separator]) if separator else ([], [])
    )
    text_dir = run("stream", archives, *write_args, "--once")
    batch_dir = run("batch", archives)
    assert page_folders.reconcile(spark, batch_dir, text_dir, separator).count() == 2

    args = build_parser().parse_args(["backfill", archives, text_dir, *write_args])
    args.run(spark, args)
    assert (
        spark.read.parquet(
            run("reconcile", batch_dir, "--stream-output", text_dir, *read_args)
        ).count()
        == 0
    )
    assert_same_rows(
        pairs(page_folders.read_page_folders(spark, text_dir, separator)), PAGES
    )
    assert_same_rows(
        read_sequence_files(spark, run("convert", text_dir, *read_args)), PAGES
    )
    assert_same_rows(
        pairs(
            line_files.read_compacted(
                spark, run("compact", text_dir, *read_args), separator
            )
        ),
        PAGES,
    )
    assert_same_rows(
        pairs(
            line_files.read_loaded_pages(spark, run("load-lines", text_dir, *read_args))
        ),
        PAGES,
    )

    args = build_parser().parse_args(
        ["withdraw", "A.example", "--lines", text_dir, *read_args]
    )
    args.run(spark, args)
    assert page_folders.read_page_folders(spark, text_dir, separator).count() == 0


def test_commands_on_archives(spark, run, archives):
    assert_same_rows(
        pairs(page_table.read_pages(spark, run("page-table", archives))), PAGES
    )
    assert_same_rows(
        pairs(ingest.read_ingested_pages(spark, run("ingest", archives))), PAGES
    )
    assert_same_rows(
        spark.read.parquet(run("check", archives)).select("verdict"),
        [("sound",), ("damaged",)],
    )
    assert_same_rows(
        pairs(spark.read.parquet(run("salvage", archives))),
        [expected_page_pair("lost")],
    )
    assert_same_rows(
        spark.read.parquet(run("index", archives)).select("plain_offset"), [(0,), (0,)]
    )
    assert read_warc(spark, run("repack", archives)).count() == 2
    assert snapshot_files(run("deliver", archives)) == snapshot_files(archives)


def test_commands_on_dataset(spark, run, archives):
    crawl_dir = run("load", archives)
    summary_df = spark.read.parquet(run("query", crawl_dir, "--name", "host_summary"))
    assert_same_rows(summary_df.select("host", "pages"), [("a.example", 2)])
    assert_same_rows(
        page_store.read_store(spark, run("merge", crawl_dir)).select("html"),
        [("one",), ("two",)],
    )


def test_each_consumer_job_writes_output(spark, run, archives, tmp_path):
    crawl_dir = run("load", archives)
    os.utime(f"{archives}/a.warc", (0, time.time() + 3600))
    inputs = dict.fromkeys(["records", "admissions", "volumes"], archives)
    inputs["host-totals"] = run("batch", archives, "--format", "text")
    inputs["request-pairs"] = f"{crawl_dir}/warc_records.parquet"
    for job in CONSUMER_JOBS:
        source = inputs.get(job, f"{crawl_dir}/http_records.parquet")
        args = build_parser().parse_args(
            ["follow", source, str(tmp_path / job), "--job", job, "--once"]
        )
        args.run(spark, args)
        assert (
            spark.read.parquet(args.output, recursiveFileLookup=True).count() > 0
        ), job


def test_scratch_folder_is_under_checkpoint_dir_and_can_be_cleared(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    scratch_dir = scratch.scratch_folder(spark, "probe")
    assert scratch_dir.startswith(folders.qualify_path(spark, checkpoint_dir))
    folders.make_dirs(spark, scratch_dir)
    scratch.clear_scratch(spark)
    assert not folders.exists(spark, scratch_dir) and folders.exists(
        spark, checkpoint_dir
    )


def test_materialize_with_cleanup_deletes_intermediate_results(spark):
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(scratch.materialize(spark.range(3)))
        return intermediate_dfs[0].where("id > 0")

    assert_same_rows(scratch.materialize_with_cleanup(build), [(1,), (2,)])
    assert not any(
        folders.exists(spark, path) for path in intermediate_dfs[0].inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        applicationId="application-1", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "probe")
