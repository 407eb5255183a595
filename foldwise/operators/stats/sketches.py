"""Single-pass approximate statistics with known error, computed from bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from foldwise.frames import aggregate, melt, union
from foldwise.functions.sql import literals, number, literal_at, nan_to_null
from foldwise.runtime import local_table

# A single task merges all of a group's sketches, so cap the number of partitions producing them.
MAX_PARTIAL_SKETCHES = 8192
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
REGISTER_BITS = 14


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    expr: str,
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Return an expression's exact non-null count and approximate quantiles for each group.

    The Greenwald-Khanna sketch keeps each estimate's rank within ``rank_error`` times the count.
    """
    accuracy = math.ceil(2 / rank_error)
    return aggregate(
        df.coalesce(MAX_PARTIAL_SKETCHES),
        keys,
        f"count({expr}) AS n_values",
        f"percentile_approx({expr}, array({literals(probabilities)}), {accuracy}) AS estimates",
    )


def _pad_with_nulls(melted_df: DataFrame, n_columns: int) -> DataFrame:
    """Add one NULL row per column so that every column is reported even if the input is empty."""
    padding_rows = [(index,) for index in range(n_columns)]
    return union(
        [melted_df, local_table(melted_df.sparkSession, padding_rows, "place int")]
    )


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return one ``estimate`` per numeric column and percentile; NULL if the column is empty."""
    melted_df = _pad_with_nulls(
        melt(df, [number(name) for name in columns]), len(columns)
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        group_quantiles(melted_df, ["place"], "value", probabilities, rank_error)
        .selectExpr("*", f"posexplode(array({literals(percentiles)})) AS (step, pct)")
        .selectExpr(
            f"{literal_at(columns, 'place')} AS column_name",
            "pct",
            "n_values",
            "estimates[step] AS estimate",
        )
    )


def column_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count and approximate (HyperLogLog) distinct count."""
    dtypes = dict(df.dtypes)
    exprs = [nan_to_null(name, dtypes[name]) for name in columns]
    hashes_df = melt(
        df, [f"IF({expr} IS NULL, NULL, xxhash64({expr}))" for expr in exprs]
    )
    return aggregate(
        _pad_with_nulls(hashes_df, len(columns)).coalesce(MAX_PARTIAL_SKETCHES),
        ["place"],
        "count(value) AS n_values",
        f"hll_sketch_estimate(hll_sketch_agg(value, {REGISTER_BITS})) AS estimate",
    ).selectExpr(
        f"{literal_at(columns, 'place')} AS column_name",
        "n_values",
        "least(estimate, n_values) AS distinct_estimate",
    )
