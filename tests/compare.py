"""Helpers for comparing Spark results with DuckDB results and with each other."""

import importlib
import math

import duckdb
from pyarrow import parquet

from bidloom.plans import catalogue
from bidloom.sources.tables import SCHEMAS

QUERIES = catalogue()


def _get_equivalent_sql(query):
    try:
        module = importlib.import_module(f"{query.__module__}_sql")
    except ModuleNotFoundError:
        return None
    return getattr(module, query.__name__.upper(), None)


SQL_BY_QUERY = {
    name: sql for name, query in QUERIES.items() if (sql := _get_equivalent_sql(query))
}


def run_sql(data_dir, sql):
    """Run a DuckDB query on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows((df.selectExpr(*columns) if columns else df).collect())


def read_rows_in_file_order(folder):
    """Read the Parquet files under `folder` in path order, preserving their row order."""
    paths = sorted(folder.glob("**/*.parquet"))
    return [
        row for path in paths for row in parquet.ParquetFile(path).read().to_pylist()
    ]


def sort_rows(rows):
    def sort_key(row):
        exact_values = [
            (v is not None, v) for v in row if not isinstance(v, (float, dict))
        ]
        return str(exact_values), [round(v, 6) for v in row if isinstance(v, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return type(a) is type(b) and a == b


def assert_same_rows(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, sql):
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df.collect(), rows)
    return len(rows)
