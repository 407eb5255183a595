"""Helpers for applying SQL expressions to DataFrames with arbitrary column names."""

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.sql import array, literal, quote


def select(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select columns by exact name, quoting any special characters."""
    return df.selectExpr(*map(quote, columns))


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns."""
    if not expressions:
        return df
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def aggregate(df: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Compute SQL aggregates grouped by ``keys``, or globally if ``keys`` is empty."""
    return df.groupBy(*map(quote, keys)).agg(*map(F.expr, aggregates))


def melt(df: DataFrame, expressions: Sequence[str], *id_exprs: str) -> DataFrame:
    """Unpivot expressions into rows of ``place`` (zero-based expression index) and ``value``."""
    return df.selectExpr(
        *id_exprs, f"posexplode({array(expressions)}) AS (place, value)"
    )


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with NULL."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def union_with_source(dfs: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union named DataFrames, prepending a column with each row's source name."""
    return union(
        df.selectExpr(f"{literal(name)} AS {quote(source_column)}", "*")
        for name, df in dfs.items()
    )


def require_columns(df: DataFrame, columns: Iterable[str], role: str) -> None:
    """Raise ``ValueError`` listing any missing columns. Names must match exactly."""
    available = set(df.columns)
    missing = [name for name in columns if name not in available]
    if missing:
        raise ValueError(f"The table lacks the {role} columns {missing}")
