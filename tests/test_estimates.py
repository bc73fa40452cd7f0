"""Tests that sketch-based queries stay within their error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest

from pagemill.operators import membership
from pagemill.queries import crawl_reports, page_history, record_streams
from pagemill.reports import hosts
from tests.brute_force import dataset, results
from tests.brute_force.dataset import groups, kept
from tests.builders import CAPTURED_AT, capture, make_dataframe, write_dataset
from tests.comparing import assert_same_rows, collect_rows, snapshot_files


@pytest.fixture(scope="module", params=["sample", "awkward", "wide"])
def folder(request, datasets, tmp_path_factory):
    """Return the path to a shared dataset, or to one with too many hosts and addresses for exact sketch results."""
    if request.param in datasets:
        return datasets[request.param]
    rng = random.Random(1)
    host_names = (
        ["hot"] * 12_000
        + ["warm"] * 301
        + ["cool"] * 149
        + [f"rare{i}" for i in range(17_550)]
    )
    rows = [
        capture(
            f"http://{name}.example/{rng.randrange(20_000)}",
            b"x" * rng.randrange(300),
            warc_date=CAPTURED_AT + timedelta(days=rng.randrange(60)),
            loaded_at=CAPTURED_AT + timedelta(seconds=i),
        )
        for i, name in enumerate(host_names)
    ]
    store_rows = [
        {"address": f"http::hot.example::/{n}::null", "charset_name": "", "html": ""}
        for n in range(9_000)
    ]
    return write_dataset(
        tmp_path_factory.mktemp("wide"), http_records=rows, page_store=store_rows
    )


def test_distinct_address_counts_within_error_bounds(spark, folder):
    pages = kept(dataset.load(folder).rows)
    by_month = dict(
        groups(
            pages,
            lambda page: (
                page.site,
                f"{page.warc_date:%Y-%m}" if page.warc_date else "undated",
            ),
        )
    )
    page_groups = by_month | dict(groups(pages, lambda page: (page.site, "all")))
    rows = collect_rows(crawl_reports.approx_addresses_per_host(spark, folder))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(members)) for key, members in page_groups.items()
    )
    for host, month, _, estimate in rows:
        assert estimate == pytest.approx(
            len({page.address for page in page_groups[host, month]}), rel=0.05, abs=2
        )


def test_merges_sketches_from_separate_crawls(spark, tmp_path):
    for paths in ("abc", "bcd"):
        crawl_df = make_dataframe(
            spark,
            "http_records",
            [capture(f"http://a.example/{path}") for path in paths],
        )
        hosts.save_address_sketches(crawl_df, str(tmp_path))
    expected = [("a.example", month, 6, 4) for month in ("2016-09", "all")]
    assert_same_rows(hosts.estimate_distinct_addresses(spark, str(tmp_path)), expected)


def test_body_size_quantiles_within_error_bounds(spark, folder):
    with_body = [
        row
        for row in dataset.load(folder).rows
        if row.has_http and row.body is not None
    ]
    sizes_by_type = {
        media_type: sorted(len(row.body) for row in rows)
        for media_type, rows in groups(with_body, results.media_type)
    }
    rows = collect_rows(crawl_reports.approx_body_size_quantiles(spark, folder))
    assert sorted(row[0] for row in rows) == sorted(sizes_by_type)
    for media_type, count, *quantiles, max_size in rows:
        sizes = sizes_by_type[media_type]
        tolerance = 0.005 * count + 1
        assert (count, max_size) == (len(sizes), sizes[-1]) and quantiles == sorted(
            quantiles
        )
        for probability, size in zip((0.5, 0.9, 0.99), quantiles):
            assert size in sizes
            assert (
                bisect_left(sizes, size) + 1 - tolerance
                <= probability * count
                <= bisect_right(sizes, size) + tolerance
            )


def test_frequent_hosts_within_error_bounds(spark, folder):
    exact_counts = Counter(row.site for row in dataset.load(folder).rows if row.site)
    total = exact_counts.total()
    estimates = dict(collect_rows(record_streams.stream_frequent_hosts(spark, folder)))
    assert {
        host for host, count in exact_counts.items() if count >= 0.01 * total
    } <= estimates.keys()
    for host, estimate in estimates.items():
        assert exact_counts[host] >= 0.005 * total >= abs(estimate - exact_counts[host])


def test_address_filter_has_no_false_negatives_and_few_false_positives(spark, folder):
    data = dataset.load(folder)
    rows = collect_rows(page_history.screen_new_addresses(spark, folder))
    assert sorted(row[:2] for row in rows) == sorted(
        Counter(page.address for page in kept(data.rows)).items()
    )
    assert all(
        maybe_stored is True
        for address, _, maybe_stored in rows
        if address in data.store
    )
    false_positive_flags = [
        maybe_stored for address, _, maybe_stored in rows if address not in data.store
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_saved_bloom_filter_is_much_smaller_than_input(spark, tmp_path):
    addresses_df = spark.range(50_000).selectExpr(
        "concat('http::a.example::/', sha1(string(id))) AS address"
    )
    membership.save_bloom_filter(addresses_df, "address", str(tmp_path / "filter"))
    assert sum(map(len, snapshot_files(tmp_path).values())) < 5 * 50_000
