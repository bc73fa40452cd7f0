"""Test that writer output and row counts stay correct when every task fails and is retried."""

import pytest
from pyspark import TaskContext

from pagemill.scratch import ScratchTable
from pagemill.sinks.files import write_files
from pagemill.sinks.page_files import write_sequence_files, write_text
from pagemill.sources.page_files import read_lines, read_sequence_files
from tests.comparing import assert_same_rows, snapshot_files

PAIRS = [(f"key{i}", f"text{i}") for i in range(20)]


@pytest.fixture
def flaky_pages(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    pages_df = spark.createDataFrame(PAIRS, "page_key string, html string")
    return pages_df.mapInArrow(fail_on_first_attempt, pages_df.schema)


def test_write_sequence_files_handles_task_retries(spark, flaky_pages, tmp_path):
    write_sequence_files(flaky_pages, str(tmp_path / "out"))
    assert_same_rows(read_sequence_files(spark, str(tmp_path / "out")), PAIRS)


def test_write_text_handles_task_retries(spark, flaky_pages, tmp_path):
    assert write_text(flaky_pages, str(tmp_path / "out"), compression="gzip") == len(
        PAIRS
    )
    lines_df = read_lines(spark, str(tmp_path / "out")).select("line_text")
    assert_same_rows(lines_df, [("\t".join(pair),) for pair in PAIRS])


def test_write_files_handles_task_retries(flaky_pages, tmp_path):
    write_files(
        flaky_pages.selectExpr("page_key", "binary(html)"), str(tmp_path / "out")
    )
    assert snapshot_files(tmp_path) == {
        f"out/{key}": text.encode() for key, text in PAIRS
    }


def test_scratch_table_handles_task_retries(flaky_pages):
    table = ScratchTable(flaky_pages)
    assert table.count == len(PAIRS)
    assert_same_rows(table.rows, PAIRS)
