"""Test that queries match their SQL equivalents, where defined, and all handle empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import QUERIES, SQL_BY_QUERY, assert_matches_sql


def _submit_checks(request, test_func, check_func):
    """Submit `check_func` for each selected test case and yield the futures by query name.

    Checks run concurrently because a single small query leaves most cores idle.
    """
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(check_func, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


def _make_sql_check(spark, data_dir):
    return lambda name: assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, SQL_BY_QUERY[name]
    )


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    yield from _submit_checks(
        request, test_on_sample_tables, _make_sql_check(spark, sample_dir)
    )


@pytest.fixture(scope="module")
def on_odd(request, spark, odd_dir):
    yield from _submit_checks(
        request, test_on_odd_tables, _make_sql_check(spark, odd_dir)
    )


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    def collect_rows(name):
        return QUERIES[name](spark, empty_dir).collect()

    yield from _submit_checks(request, test_on_empty_tables, collect_rows)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_on_sample_tables(on_sample, name):
    assert on_sample[name].result() > 0


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_on_odd_tables(on_odd, name):
    assert on_odd[name].result() > 0


@pytest.mark.parametrize("name", QUERIES)
def test_on_empty_tables(on_empty, name):
    assert on_empty[name].result() == []
