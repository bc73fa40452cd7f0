"""Tests for propagating Hadoop configuration to tasks. No remote storage is contacted, and all credentials are fake."""

import os
import time

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql.functions import arrow_udf

from pagemill.plans.archive_upkeep import deliver_archives
from pagemill.plans.batch import run_batch
from pagemill.session import sql_settings
from pagemill.sources.page_files import read_sequence_files
from pagemill.sources.storage import Storage
from tests.builders import expected_page_pair, make_page_record, write_files
from tests.comparing import assert_same_rows, snapshot_files

S3_SETTINGS = {
    "fs.s3a.endpoint": "store.example:9000",
    "fs.s3a.endpoint.region": "north-1",
    "fs.s3a.connection.ssl.enabled": "false",
    "fs.s3a.access.key": "general-user",
    "fs.s3a.secret.key": "not-a-real-secret",
    "fs.s3a.bucket.own.crawl.access.key": "bucket-user",
}


def test_s3_endpoint_and_credentials_propagate_to_tasks(spark):
    with sql_settings(spark, S3_SETTINGS):
        storage = Storage.of(spark)

    def describe_connections(locations: pa.Array) -> pa.Array:
        def get_connection_info(location):
            file_system, path = storage.connect(location)
            options = file_system.__reduce__()[1][0]
            return [
                path,
                *(
                    options[name]
                    for name in (
                        "access_key",
                        "secret_key",
                        "scheme",
                        "endpoint_override",
                    )
                ),
            ]

        return pa.array(
            [get_connection_info(location) for location in locations.to_pylist()]
        )

    locations_df = spark.createDataFrame(
        [("s3a://crawl/a b",), ("s3a://own.crawl/c",)], "location string"
    )
    actual = sorted(
        row[0]
        for row in locations_df.select(
            arrow_udf(describe_connections, "array<string>")("location")
        ).collect()
    )
    shared_options = ["not-a-real-secret", "http", "store.example:9000"]
    assert actual == [
        ["crawl/a b", "general-user", *shared_options],
        ["own.crawl/c", "bucket-user", *shared_options],
    ]
    assert "secret" not in repr(storage)


def test_nameservices_propagate_to_hdfs_client(spark, monkeypatch):
    monkeypatch.setattr(
        fs,
        "HadoopFileSystem",
        lambda *address, extra_conf: (address, extra_conf["dfs.nameservices"]),
    )
    with sql_settings(spark, {"dfs.nameservices": "crawl"}):
        assert Storage.of(spark).connect("hdfs://crawl/a") == (
            (("crawl", 0), "crawl"),
            "/a",
        )


def test_batch_job_reads_through_viewfs_mount_table(spark, tmp_path):
    write_files(tmp_path / "real", {"in/sub/a.warc": make_page_record("one")})
    with sql_settings(
        spark,
        {"fs.viewfs.mounttable.batch.link./data/crawl": f"file://{tmp_path}/real"},
    ):
        run_batch(spark, "viewfs://batch/data/crawl/in", str(tmp_path / "out"))
    assert_same_rows(
        read_sequence_files(spark, str(tmp_path / "out")), [expected_page_pair("one")]
    )


@pytest.mark.parametrize("folder", ["ftp://host.example/in", "viewfs://unknown/in"])
def test_unsupported_file_system_fails_fast(spark, tmp_path, folder):
    with pytest.raises(ValueError, match="tasks can't open"):
        run_batch(spark, folder, str(tmp_path / "out"))
    with pytest.raises(ValueError, match="tasks can't open"):
        deliver_archives(spark, str(tmp_path), folder)


def test_delivery_copies_only_missing_files_with_current_mtime(spark, tmp_path):
    files = {"a.warc": b"a" * 20_000_000, "_d/.b": b"", "c.warc._COPYING_": b"c"}
    source = write_files(tmp_path / "local", files)
    target = tmp_path / "cluster" / "in"
    os.utime(f"{source}/a.warc", (0, 0))
    assert deliver_archives(spark, source, str(target)) == 2
    initial_stat = (target / "a.warc").stat()
    assert time.time() - initial_stat.st_mtime < 600 and snapshot_files(source) == files

    write_files(source, {"e.warc": b"e"})
    assert [deliver_archives(spark, source, str(target)) for _ in range(2)] == [1, 0]
    assert snapshot_files(target.parent) == {
        "in/a.warc": files["a.warc"],
        "in/_d/.b": b"",
        "in/e.warc": b"e",
    }
    assert (target / "a.warc").stat().st_ino == initial_stat.st_ino
