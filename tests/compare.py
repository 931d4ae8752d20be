"""Helpers for comparing rows regardless of order and running DuckDB SQL over a dataset folder."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

import duckdb
from pyspark.sql import DataFrame, SparkSession

from loadwright.sources.tables import SCHEMAS

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB and return the (column name, Spark type) pairs and the rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = conn.sql(sql)
        types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_sql(data_dir, sql)[1]


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert result.dtypes == expected_dtypes
    assert_same_rows(result, expected_rows)


def assert_query_matches_sql(
    spark: SparkSession, query: Callable, data_dirs: Sequence[str], sql: str
) -> None:
    """Check a query on several datasets concurrently, since planning dominates the runtime on small data."""

    def check_dataset(data_dir: str) -> None:
        try:
            assert_matches_sql(query(spark, data_dir), data_dir, sql)
        except Exception as exc:
            exc.add_note(f"on {data_dir}")
            raise

    with ThreadPoolExecutor() as pool:
        list(pool.map(check_dataset, data_dirs))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal, including duplicates, in any order. Floats are compared with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for found, wanted in zip(actual, expected):
        rows_match = len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        )
        assert (
            rows_match
        ), f"found {found}, wanted {wanted} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def floats_last_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return (
            ["" if isinstance(value, float) else repr(value) for value in row],
            [(1, 0.0) if math.isnan(value) else (0, value) for value in floats],
        )

    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return sorted(map(tuple, rows), key=floats_last_key)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
