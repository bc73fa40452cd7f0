"""Helpers for comparing results as multisets of rows."""

from collections import Counter
from pathlib import Path

from pyspark.sql import DataFrame


def table_to_rows(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(result):
    """Collect the rows of a DataFrame or Arrow table as tuples, with timezone-aware timestamps."""
    return table_to_rows(result.toArrow() if isinstance(result, DataFrame) else result)


def assert_same_rows(result, expected):
    actual_counts = Counter(collect_rows(result))
    expected_counts = Counter(map(tuple, expected))
    extra, missing = (
        sorted(repr(row)[:400] for row in rows)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:4]}\n{len(missing)} missing: {missing[:4]}"


def snapshot_files(folder, pattern="**/*"):
    """Return the contents of the matching files under `folder`, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).glob(pattern)
        if path.is_file()
    }
