"""Tests comparing each exact query with its brute-force implementation and, if available, its equivalent SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import duckdb
import pytest

from pagemill.queries import load_equivalent_sql
from pagemill.queries.catalog import all_queries
from pagemill.sources.tables import TABLE_COLUMNS, table_path
from tests.brute_force import dataset, results
from tests.comparing import assert_same_rows, table_to_rows

QUERIES = all_queries()
EXACT_QUERY_NAMES = [name for name in QUERIES if hasattr(results, name)]

# Other modules test these queries against error bounds or accuracy thresholds.
APPROXIMATE_QUERY_NAMES = {
    "approx_addresses_per_host",
    "approx_body_size_quantiles",
    "detect_wrong_charsets",
    "host_link_rank",
    "learn_charsets",
    "learn_html_detection",
    "learn_page_changes",
    "salvage_damaged_archives",
    "screen_new_addresses",
    "stream_frequent_hosts",
}


def run_sql(query_name, folder):
    with duckdb.connect() as connection:
        for table in TABLE_COLUMNS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{table_path(folder, table)}')"
            )
        return connection.sql(load_equivalent_sql(query_name)).to_arrow_table()


@pytest.fixture(scope="module")
def answers(request, spark, datasets):
    """Yield a future per selected test's query. Queries mostly wait on data this small, so they run concurrently."""

    def run_query(data, name):
        return QUERIES[name](spark.newSession(), datasets[data]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "answers" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["data"], case["name"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


def test_all_queries_are_covered():
    assert set(QUERIES) == set(EXACT_QUERY_NAMES) | APPROXIMATE_QUERY_NAMES


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_query_returns_expected_rows(answers, datasets, data, name):
    result = answers[data, name].result()
    assert result.num_rows > 0 or data == "empty"
    assert_same_rows(result, getattr(results, name)(dataset.load(datasets[data])))

    if (files("pagemill.queries") / "sql" / f"{name}.sql").is_file():
        sql_result = run_sql(name, datasets[data])
        assert result.column_names == sql_result.column_names
        assert_same_rows(result, table_to_rows(sql_result))


@pytest.mark.parametrize("name", sorted(APPROXIMATE_QUERY_NAMES))
@pytest.mark.parametrize("data", ["empty"])
def test_approximate_query_returns_no_rows_for_empty_input(answers, data, name):
    assert answers[data, name].result().num_rows == 0
