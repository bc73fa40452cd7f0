"""An in-memory crawl dataset with the per-row rules applied."""

from collections import defaultdict
from functools import cache, cached_property
from operator import attrgetter
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.brute_force import rules


def groups(rows, key):
    """Group rows by an attribute name or key function and return (key, rows) pairs."""
    key_func = attrgetter(key) if isinstance(key, str) else key
    rows_by_key = defaultdict(list)
    for row in rows:
        rows_by_key[key_func(row)].append(row)
    return rows_by_key.items()


def deduplicate(rows, key):
    return [group[0] for _, group in groups(rows, key)]


def kept(records):
    return [record for record in records if record.reject_reason is None]


def columns(rows, names):
    return [tuple(getattr(row, name) for name in names.split()) for row in rows]


class Dataset:
    def __init__(self, folder):
        self.folder = folder

    def table(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    @cached_property
    def files(self):
        return self.archives("warc_files")

    def archives(self, table_name):
        files = self.table(table_name)
        for file in files:
            records = rules.parse_archive_records(file.file_path, file.file_bytes)
            file.records = [
                rules.add_page_fields(rules.add_http_fields(record))
                for record in records
            ]
            file.pages = kept(file.records)
        return files

    @cached_property
    def raw_rows(self):
        return [
            rules.add_page_fields(rules.add_http_fields(record))
            for record in self.table("warc_records")
        ]

    @cached_property
    def raw_records(self):
        return deduplicate(self.raw_rows, "record_no")

    @cached_property
    def rows(self):
        return [rules.add_page_fields(record) for record in self.table("http_records")]

    @cached_property
    def captures(self):
        return deduplicate(self.rows, "capture_id")

    @cached_property
    def pages(self):
        """The deduplicated captures that produce a valid page."""
        return kept(self.captures)

    @cached_property
    def lines(self):
        return [rules.add_line_fields(line) for line in self.table("page_lines")]

    @cached_property
    def good_lines(self):
        return [line for line in self.lines if line.problem is None]

    @cached_property
    def store(self):
        return {page.address: page for page in self.table("page_store")}


@cache
def load(folder):
    return Dataset(folder)
