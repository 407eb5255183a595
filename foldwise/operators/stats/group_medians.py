"""Exact medians for any number of groups of any size.

Like :mod:`foldwise.operators.stats.quantiles`, this counts values in ordered histogram cells,
refining only those around the median. Here the brackets stay in a DataFrame, because there may be
too many groups to collect to the driver. Each task holds only a bounded number of cells per group.
"""

import math

from pyspark.sql import DataFrame

from foldwise.frames import aggregate
from foldwise.functions.sql import literal, round_to_significant_bits
from foldwise.operators.lookup import lookup_join
from foldwise.runtime import materialize

# Ordered from coarsest to finest. The first distinguishes values of up to three significant digits.
_CELL_EXPRESSIONS = (
    *(round_to_significant_bits("value", bits) for bits in (12, 25, 38)),
    "value",
)


def summarize_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return ``n_rows``, ``mean``, sample ``std`` and exact ``median`` of ``value`` per group.

    The key columns and the double column ``value`` must not contain NULLs.
    """
    summary_df = _summarize_cells(df, keys, _CELL_EXPRESSIONS[0])
    for cell_expr in _CELL_EXPRESSIONS[1:]:
        if summary_df.filter("median IS NULL").isEmpty():
            break
        bracketed_df = lookup_join(df, summary_df.select(*keys, "low", "high"), keys)
        refined_cell_expr = (
            f"CASE WHEN value < low THEN {literal(-math.inf)}"
            f" WHEN value > high THEN {literal(math.inf)} ELSE {cell_expr} END"
        )
        summary_df = _summarize_cells(bracketed_df, keys, refined_cell_expr)
    return summary_df.drop("low", "high")


def _summarize_cells(df: DataFrame, keys: list[str], cell_expr: str) -> DataFrame:
    """Compute per-group statistics and median bounds; ``median`` is NULL until it is exact."""
    cells_df = aggregate(
        df.selectExpr(*keys, "value", f"{cell_expr} AS cell"),
        [*keys, "cell"],
        "count(*) AS n",
        "IF(min(value) = max(value), min(value), avg(value)) AS center",
        "var_pop(value) * count(*) AS squares",
        "min(value) AS low",
        "max(value) AS high",
    )
    partition_by = f"PARTITION BY {', '.join(keys)}"
    windowed_df = cells_df.selectExpr(
        "*",
        f"sum(n) OVER ({partition_by} ORDER BY cell) AS reached",
        f"sum(n) OVER ({partition_by}) AS total",
        f"sum(n * center) OVER ({partition_by}) / sum(n) OVER ({partition_by}) AS mean",
    ).selectExpr(
        "*", "reached > (total - 1) DIV 2 AND reached - n <= total DIV 2 AS middle"
    )
    low = "min(IF(middle, low, NULL))"
    high = "max(IF(middle, high, NULL))"
    m2 = "IF(min(low) = max(high), 0, sum(squares + n * (center - mean) * (center - mean)))"
    summary_df = aggregate(
        windowed_df,
        keys,
        "sum(n) AS n_rows",
        "max(mean) AS mean",
        f"sqrt(try_divide({m2}, sum(n) - 1)) AS std",
        f"IF(bool_or(middle AND low < high), NULL, ({low} + {high}) / 2) AS median",
        f"{low} AS low",
        f"{high} AS high",
    )
    return materialize(summary_df, "group-medians")
