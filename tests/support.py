"""Test helpers for loading small tables and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def read(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()


def run_sql(data_dir, sql):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    result = connection.sql(sql)
    return result.columns, result.fetchall()


def as_rows(result):
    if isinstance(result, DataFrame):
        return list(zip(*(column.to_pylist() for column in result.toArrow().columns)))
    if isinstance(result, pd.DataFrame):
        return list(result.itertuples(index=False, name=None))
    return [tuple(row) for row in result]


def _order(row):
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.4e}" for value in row if isinstance(value, float)
    ]


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def assert_rows_equal(actual, expected, tolerance=1e-8):
    """Assert that rows match in any order, with floats within tolerance and NULL distinct from NaN."""
    actual = sorted(as_rows(actual), key=_order)
    expected = sorted(as_rows(expected), key=_order)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(a, b, tolerance) for a, b in pairs
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark, key, value):
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def column(df, name):
    return df.toArrow()[name].to_pylist()


def record_calls(monkeypatch, target, name):
    """Spy on ``target.name`` and return a list that collects each call's positional arguments."""
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls
