"""Tests for the streaming jobs, covering live input folders, restarts and micro-batch replays."""

import gzip
import os
import random
import re
import time
from contextlib import contextmanager
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from pagemill.operators.admission import AdmissionPolicy
from pagemill.plans.page_folders import (
    read_logged_decisions,
    read_page_folders,
    run_backfill,
)
from pagemill.queries.record_streams import stream_consume_page_lines
from pagemill.sources.files import watch_files
from pagemill.sources.page_files import watch_lines
from pagemill.sources.tables import TABLE_COLUMNS, read_table
from pagemill.streaming import activity, archives, monitoring, pages
from pagemill.streaming.arrivals import (
    DELIVERY_COLUMNS,
    read_warc_stream,
    watch_archives,
)
from pagemill.streaming.follow import start_consumer
from pagemill.streaming.replay import replay_table
from pagemill.streaming.runner import start_foreach_batch
from tests.brute_force import dataset, results
from tests.builders import (
    CAPTURED_AT,
    make_arrow_table,
    capture,
    make_dataframe,
    make_image_record,
    expected_page_pair,
    make_page_record,
    make_raw_record,
    write_dataset,
    write_files,
)
from tests.comparing import assert_same_rows, collect_rows, snapshot_files

HOUR = timedelta(hours=1)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


@pytest.fixture
def output(tmp_path):
    return tmp_path / "out"


def deliver_file(inbox, name, content, age=0):
    """Stage a file with an mtime `age` seconds ago, then move it into the inbox atomically, as producers should."""
    staging_path = inbox.parent / "staged"
    mtime = time.time() - age + 0.01
    staging_path.write_bytes(content)
    os.utime(staging_path, (mtime, mtime))
    staging_path.rename(inbox / name)


def extract_once(spark, inbox, output, **options):
    archives.start_extraction(
        spark, str(inbox), str(output), interval=None, **options
    ).awaitTermination()


def read_output_texts(spark, output):
    return sorted(
        html
        for (html,) in collect_rows(
            read_page_folders(spark, str(output)).select("html")
        )
    )


def delete_last_commit(output):
    """Delete each checkpoint's last commit to simulate a crash between writing and committing a micro-batch."""
    for commits_dir in output.glob("**/_checkpoint/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


def make_table_stream(spark, inbox, table_name):
    """Return a streaming DataFrame over the inbox and a function that appends rows to it."""

    def append_rows(*rows):
        pq.write_table(
            make_arrow_table(table_name, rows), inbox / f"{time.time_ns()}.parquet"
        )

    return (
        spark.readStream.schema(TABLE_COLUMNS[table_name]).parquet(str(inbox)),
        append_rows,
    )


def wait_for(condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.3)


@contextmanager
def running_job(spark, inbox, output, **options):
    job = archives.start_extraction(
        spark, str(inbox), str(output), interval="200 milliseconds", **options
    )
    try:
        yield
    finally:
        job.stop()


def read_decisions(spark, output):
    return dict(
        collect_rows(
            read_logged_decisions(spark, str(output)).select("file_path", "decision")
        )
    )


def test_running_job_ingests_new_files_and_writes_no_empty_folders(
    spark, inbox, output
):
    deliver_file(inbox, "existing.warc", make_page_record("existing"), age=5)
    with running_job(spark, inbox, output):
        deliver_file(inbox, "images.warc", make_image_record())
        deliver_file(inbox, "upload.warc._COPYING_", make_page_record("uploaded"))
        deliver_file(inbox, "xCOPYINGy.warc", make_page_record("never"))
        wait_for(lambda: len(read_decisions(spark, output)) == 4)
        wait_for(
            lambda: all(
                (batch_dir / "_done").exists()
                for batch_dir in output.glob("_orders/stream/batch-*")
            )
        )
        assert not list(output.glob("out_*")) + list(output.glob("_draft*"))

        (inbox / "upload.warc._COPYING_").rename(inbox / "upload.warc")
        wait_for(lambda: list(output.glob("out_*")))

    (folder,) = output.glob("out_*")
    assert (
        re.fullmatch(r"out_\d{13}", folder.name)
        and abs(int(folder.name[4:]) / 1000 - time.time()) < 300
    )
    text = b"".join(
        gzip.decompress(part.read_bytes()) for part in folder.glob("part-*")
    )
    assert text.decode() == "\t".join(expected_page_pair("uploaded")) + "\n"


def test_file_does_not_expire_during_slow_micro_batch(
    spark, inbox, output, monkeypatch
):
    recorded_decisions = []

    def slow_write(decisions_df, batch_id, *_):
        recorded_decisions.extend(
            collect_rows(decisions_df.select("file_path", "decision"))
        )
        if batch_id == 0:
            deliver_file(inbox, "meanwhile.warc", make_page_record("meanwhile"))
            time.sleep(11)

    monkeypatch.setattr(archives, "write_micro_batch", slow_write)
    deliver_file(inbox, "first.warc", make_page_record("first"), age=-600)
    with running_job(
        spark, inbox, output, admission=AdmissionPolicy(max_age=timedelta(seconds=10))
    ):
        wait_for(lambda: len(recorded_decisions) == 2)
    assert recorded_decisions == [("first.warc", "taken"), ("meanwhile.warc", "taken")]


def test_only_files_delivered_during_downtime_bypass_max_age(spark, inbox, output):
    with running_job(
        spark, inbox, output, admission=AdmissionPolicy(start=CAPTURED_AT)
    ):
        wait_for(lambda: list(output.glob("_arrivals/log/_checkpoint/offsets/0")))
    deliver_file(inbox, "downtime.warc", make_page_record("downtime"), age=7200)
    with running_job(spark, inbox, output):
        deliver_file(inbox, "_stale.warc", make_page_record("stale"), age=7200)
        wait_for(lambda: len(read_decisions(spark, output)) == 2)
    assert read_decisions(spark, output) == {
        "downtime.warc": "taken",
        "_stale.warc": "too_old",
    }
    assert (
        7190
        < read_logged_decisions(spark, str(output))
        .where("decision = 'too_old'")
        .first()
        .age_seconds
        < 7320
    )


def test_admission_uses_deliveries_logged_after_startup(spark, inbox, output, tmp_path):
    with running_job(
        spark, inbox, output, new_files_only=False, delivery_log=str(tmp_path / "log")
    ):
        delivery = [("a.warc", 0, CAPTURED_AT, CAPTURED_AT + HOUR)]
        spark.createDataFrame(delivery, DELIVERY_COLUMNS).write.parquet(
            str(tmp_path / "log")
        )
        deliver_file(inbox, "a.warc", b"")
        wait_for(lambda: read_decisions(spark, output))
    assert read_decisions(spark, output) == {"a.warc": "too_old"}


def test_stream_and_backfill_include_hidden_files(spark, inbox, output):
    names = ["_a.warc", "_d/a.warc", ".a.warc", ".a.crc"]
    write_files(
        inbox, {"empty": b"", **{name: make_page_record(name) for name in names[:2]}}
    )
    extract_once(spark, inbox, output)
    write_files(inbox, {name: make_page_record(name) for name in names[2:]})
    extract_once(spark, inbox, output)
    assert read_output_texts(spark, output) == sorted(names[2:]) and set(
        read_decisions(spark, output)
    ) == {"empty", *names}

    run_backfill(read_logged_decisions(spark, str(output)), str(inbox), str(output))
    assert read_output_texts(spark, output) == sorted(names)


def test_archive_backlog_is_split_across_micro_batches(spark, inbox, output):
    names = [f"p{i}" for i in range(6)]
    write_files(inbox, {name: make_page_record(name, record_id=name) for name in names})
    extract_once(
        spark,
        inbox,
        output,
        new_files_only=False,
        batch_bytes=2 * (inbox / "p0").stat().st_size,
    )
    assert (
        read_output_texts(spark, output) == names
        and len(list(output.glob("out_*"))) == 3
    )


def test_consumers_are_consistent_with_extraction_job(spark, inbox, output, tmp_path):
    def run_consumer(job, name, **options):
        start_consumer(
            spark, job, str(inbox), str(tmp_path / name), None, **options
        ).awaitTermination()
        return str(tmp_path / name)

    deliver_file(inbox, "old.warc", make_page_record("old"), age=7 * 86400)
    extract_once(spark, inbox, output)
    standalone_log_df = archives.read_admission_log(
        spark, run_consumer("admissions", "own")
    )
    assert_same_rows(
        standalone_log_df.drop("age_seconds"), [("old.warc", "before_start")]
    )

    deliver_file(inbox, "new.warc", make_page_record("new"))
    extract_once(spark, inbox, output)
    shared_log_df = archives.read_admission_log(
        spark, run_consumer("admissions", "shared", stream_output=str(output))
    )
    assert_same_rows(
        shared_log_df,
        collect_rows(read_logged_decisions(spark, str(output)).drop("size_bytes")),
    )
    volumes_df = archives.read_volumes(
        spark, run_consumer("volumes", "volumes", stream_output=str(output))
    )
    assert_same_rows(volumes_df.select("files", "pages"), [(1, 1)])


def test_state_partition_count_is_independent_of_initial_core_count(
    spark, inbox, output
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    stream_df, append_rows = make_table_stream(session, inbox, "http_records")
    append_rows(capture())
    start_foreach_batch(
        stream_df, lambda *_: False, str(output), None
    ).awaitTermination()
    assert (
        '"spark.sql.shuffle.partitions":"200"'
        in (output / "_checkpoint/offsets/0").read_text()
    )


@pytest.mark.parametrize("name", ["COPYING.warc", ".done.warc.tmp"])
def test_job_tolerates_file_renamed_during_micro_batch(
    spark, inbox, output, monkeypatch, name
):
    original_write = archives.write_micro_batch

    def rename_then_write(*args):
        for upload in inbox.glob(name):
            upload.rename(inbox / "done.warc")
        original_write(*args)

    monkeypatch.setattr(archives, "write_micro_batch", rename_then_write)
    deliver_file(inbox, name, make_page_record("uploaded"))
    for _ in range(2):
        extract_once(spark, inbox, output, new_files_only=False)
    assert read_output_texts(spark, output) == ["uploaded"]


def test_streaming_job_rejects_missing_arguments(spark, output):
    with pytest.raises(ValueError, match="input_folder"):
        archives.start_extraction(spark, "", str(output))


def test_pages_are_written_exactly_once_across_restart_and_replay(spark, inbox, output):
    short_age_policy = AdmissionPolicy(max_age=timedelta(seconds=60))
    deliver_file(inbox, "a.warc", make_page_record("first"))
    extract_once(spark, inbox, output, admission=AdmissionPolicy(start=CAPTURED_AT))
    first_snapshot = snapshot_files(output, "out_*/*")

    deliver_file(inbox, "b.warc", make_page_record("during-stop"), age=6 * 3600)
    extract_once(spark, inbox, output, admission=short_age_policy)
    second_snapshot = snapshot_files(output, "out_*/*")
    assert first_snapshot.items() < second_snapshot.items()

    delete_last_commit(output)
    max(output.glob("_orders/stream/*/_done")).rmdir()
    extract_once(spark, inbox, output, admission=short_age_policy)
    extract_once(spark, inbox, output, admission=short_age_policy)
    assert snapshot_files(output, "out_*/*") == second_snapshot
    assert read_output_texts(spark, output) == ["during-stop", "first"]


def test_backfill_adds_skipped_files_idempotently(spark, inbox, output):
    with running_job(
        spark, inbox, output, admission=AdmissionPolicy(start=CAPTURED_AT)
    ):
        deliver_file(
            inbox,
            "ancient.warc",
            make_page_record("ancient"),
            age=time.time() - CAPTURED_AT.timestamp() + 1,
        )
        deliver_file(inbox, "stale.warc", make_page_record("stale"), age=900)
        deliver_file(inbox, "fresh.warc", make_page_record("fresh"), age=300)
        wait_for(
            lambda: len(read_decisions(spark, output)) == 3
            and list(output.glob("out_*"))
        )
    decisions_df = read_logged_decisions(spark, str(output))
    assert_same_rows(
        decisions_df.select("file_path", "decision"),
        [
            ("ancient.warc", "before_start"),
            ("stale.warc", "too_old"),
            ("fresh.warc", "taken"),
        ],
    )

    for expected in ([("ancient",), ("stale",)], []):
        backfilled_df = run_backfill(decisions_df, str(inbox), str(output))
        write_files(inbox, {"ancient.warc": b"", "stale.warc": b""})
        assert_same_rows(backfilled_df.select("html"), expected)
        assert read_output_texts(spark, output) == ["ancient", "fresh", "stale"]
        assert len(list(output.glob("out_*"))) == 2


def test_extraction_output_feeds_downstream_job(spark, inbox, output, tmp_path):
    totals_dir = tmp_path / "totals"
    for i, name in enumerate(["one", "three"], 1):
        deliver_file(inbox, name, make_page_record(name))
        extract_once(spark, inbox, output, new_files_only=False)
        write_files(output, {f"out_{i}/part": b"a torn line, made up for the test\n"})
        monitoring.start_host_totals(
            watch_lines(spark, str(output)), str(totals_dir), None
        ).awaitTermination()
        delete_last_commit(totals_dir)
    assert_same_rows(
        monitoring.read_host_totals(spark, str(totals_dir)).drop("last_written_at"),
        [("a.example", 2, 0, 8)],
    )


def test_key_preserves_byte_order_mark_at_start_of_file(spark, inbox):
    line = {
        "out_folder": "out_1",
        "line_text": "\N{BYTE ORDER MARK}http::a.example::/::null\ttext",
    }
    assert_same_rows(
        stream_consume_page_lines(
            spark, write_dataset(inbox, page_lines=[line])
        ).select("host"),
        [("",)],
    )


def test_record_backlog_is_split_across_micro_batches(spark, inbox, output):
    _, append_rows = make_table_stream(spark, inbox, "http_records")
    for body in (b"a", b"b", b"a"):
        append_rows(capture(body=body))
    stream_df = watch_files(
        spark, str(inbox), "parquet", TABLE_COLUMNS["http_records"], batch_bytes=1
    )
    pages.start_distinct_captures(stream_df, str(output), None).awaitTermination()
    assert len(list(output.glob("batch-*"))) == 3
    assert_same_rows(
        pages.read_distinct_captures(spark, str(output)).select("html"),
        [("a",), ("b",)],
    )


def test_record_table_resumes_without_duplicates(spark, inbox, output):
    for name in ("one", "two"):
        deliver_file(inbox, name, make_page_record(name) + b"junk", age=10**6)
        start_consumer(
            spark, "records", str(inbox), str(output), None
        ).awaitTermination()
        delete_last_commit(output)
    records_df = archives.read_record_table(spark, str(output)).selectExpr(
        "source_file", "right(string(block), 3)"
    )
    assert_same_rows(
        records_df, [("one", "one"), ("one", None), ("two", "two"), ("two", None)]
    )


def test_reads_warc_records_as_streaming_dataframe(spark, inbox, output):
    deliver_file(inbox, "a.warc", make_page_record("one") + make_image_record())
    deliver_file(inbox, "large.warc", make_image_record() * 40)

    def start_query(arrivals):
        records_df = read_warc_stream(arrivals, AdmissionPolicy(), task_bytes=1000)
        writer = records_df.selectExpr(
            "source_file", "record_index", "spark_partition_id() AS task"
        ).writeStream
        return writer.trigger(availableNow=True).start(
            str(output), checkpointLocation=f"{output}/_checkpoint"
        )

    watch_archives(spark, str(inbox), str(output)).feed(
        start_query, None
    ).awaitTermination()
    output_df = spark.read.parquet(str(output))
    assert_same_rows(
        output_df.drop("task"),
        [("a.warc", 0), ("a.warc", 1), *(("large.warc", n) for n in range(40))],
    )
    assert (
        output_df.where("source_file = 'large.warc'").select("task").distinct().count()
        > 1
    )


def test_counts_out_of_order_records_and_excludes_late_or_undated(spark, inbox, output):
    stream_df, append_rows = make_table_stream(spark, inbox, "http_records")
    late = capture(loaded_at=CAPTURED_AT + 73 * HOUR)
    undated = capture(warc_date=None)
    next_year = CAPTURED_AT + 9000 * HOUR
    out_of_order = capture(warc_date=next_year, loaded_at=next_year)
    for batch in (
        [out_of_order],
        [capture(), undated],
        [capture(loaded_at=CAPTURED_AT + 72 * HOUR), late],
    ):
        append_rows(*batch)
        monitoring.start_hourly_outcomes(
            stream_df, str(output), None
        ).awaitTermination()
        delete_last_commit(output)
    expected = [(CAPTURED_AT, "page", 2, 16), (next_year, "page", 1, 8)]
    assert_same_rows(monitoring.read_hourly_outcomes(spark, str(output)), expected)
    excluded_df = monitoring.read_excluded_records(
        spark, str(output), "capture_id long, body binary"
    )
    assert_same_rows(
        excluded_df, [(row["capture_id"], row["body"]) for row in (late, undated)]
    )


def test_deduplicates_captures_across_replays(spark, inbox, output):
    stream_df, append_rows = make_table_stream(spark, inbox, "http_records")
    for bodies in ([b"a", b"a"], [b"a", b"b"], [b"b", b"a"]):
        append_rows(*(capture(body=body) for body in bodies))
        pages.start_distinct_captures(stream_df, str(output), None).awaitTermination()
        delete_last_commit(output)
    assert_same_rows(
        pages.read_distinct_captures(spark, str(output)).select("html"),
        [("a",), ("b",)],
    )


def test_live_store_upsert_ignores_replayed_and_older_captures(spark, inbox, output):
    stream_df, append_rows = make_table_stream(spark, inbox, "http_records")
    store_df = make_dataframe(
        spark,
        "page_store",
        [{"address": "urn:a", "charset_name": "UTF-8", "html": "stored"}],
    )
    for day, expected_html in [(5, "5"), (3, "5"), (7, "7")]:
        append_rows(
            capture("urn:a", b"%d" % day, http_date=f"Tue, {day} Nov 2016 00:00:00 GMT")
        )
        pages.start_store_updates(
            stream_df, str(output), None, store_df
        ).awaitTermination()
        delete_last_commit(output)
        assert_same_rows(
            pages.live_store(spark, str(output)).read().select("html"),
            [(expected_html,)],
        )


def test_pairs_request_with_later_response_across_replays(spark, inbox, output):
    stream_df, append_rows = make_table_stream(spark, inbox, "warc_records")
    request = make_raw_record(b"", warc_type="request", concurrent_to="<r>")
    response = make_raw_record(b"", record_id="<r>")
    for row, expected_response_no in [
        (request, None),
        (response, response["record_no"]),
        (request, response["record_no"]),
    ]:
        append_rows(row)
        activity.start_request_pairing(stream_df, str(output), None).awaitTermination()
        delete_last_commit(output)
        assert_same_rows(
            activity.read_request_pairs(spark, str(output)).select("response_no"),
            [(expected_response_no,)],
        )


def test_visits_are_independent_of_micro_batch_boundaries(spark, inbox, output):
    rng = random.Random(3)
    rows = [
        capture(
            f"http://h{rng.randrange(3)}.example/",
            warc_date=CAPTURED_AT + timedelta(minutes=10 * rng.randrange(150)),
            loaded_at=CAPTURED_AT + rng.randrange(1000) * HOUR,
        )
        for _ in range(250)
    ]
    folder = write_dataset(inbox, http_records=rows)
    start_query = partial(activity.start_host_visits, folder=str(output), interval=None)
    replay_table(
        read_table(spark, folder, "http_records"),
        "loaded_at",
        start_query,
        deliveries=6,
    )
    assert len(list(output.glob("generation-*"))) > 1
    assert_same_rows(
        activity.visit_table(spark, str(output)).read(),
        results.stream_host_visits(dataset.load(folder)),
    )
