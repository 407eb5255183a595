"""Global running totals without shuffling all rows into a single partition."""

import itertools

from pyspark.sql import DataFrame

from foldwise.frames import aggregate
from foldwise.functions.sql import literal_at, quote
from foldwise.runtime import materialize

_RANGE = "__range"


def with_running_total(
    df: DataFrame, order_by: str, weight: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the integer expression ``weight``, including the current row.

    ``order_by`` must name a column with unique values. Rows are range-partitioned on it and summed
    in parallel, and only one total per partition is collected. The partitioned data is materialized
    first because Spark resamples the range boundaries on every recomputation.
    """
    ranges_df = df.repartitionByRange(quote(order_by))
    ranges_df = materialize(
        ranges_df.selectExpr("*", f"spark_partition_id() AS {_RANGE}"), "ranges"
    )
    totals = dict(aggregate(ranges_df, [_RANGE], f"sum({weight})").collect())
    ordered_totals = [totals.get(index, 0) for index in range(max(totals, default=0))]
    offset_expr = literal_at(itertools.accumulate(ordered_totals, initial=0), _RANGE)
    window_expr = (
        f"sum({weight}) OVER (PARTITION BY {_RANGE} ORDER BY {quote(order_by)})"
    )
    return ranges_df.selectExpr(
        "*", f"{offset_expr} + {window_expr} AS {quote(output_col)}"
    ).drop(_RANGE)
