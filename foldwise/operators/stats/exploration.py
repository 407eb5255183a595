"""Exploratory reports on distributions, missing values and feature-label relationships."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.frames import aggregate, melt, union
from foldwise.functions.sql import (
    chain,
    literal,
    number,
    literal_at,
    quote,
    nan_to_null,
)
from foldwise.operators.ranking import with_running_total
from foldwise.operators.stats.group_medians import summarize_groups
from foldwise.operators.stats.quantiles import histograms, quantiles, values_at_ranks
from foldwise.runtime import collect_via_arrow, local_table

QUARTILES = (0.25, 0.5, 0.75)
MAX_LISTED_BINS = 4096


def _fraction_of_rows(count: str, table: DataFrame) -> Column:
    """Divide ``count`` by the table's row count, which for Parquet comes from footer metadata."""
    return F.try_divide(count, table.selectExpr("count(*)").scalar())


def _melt_categories(
    table: DataFrame, columns: Sequence[str], *id_exprs: str
) -> DataFrame:
    dtypes = dict(table.dtypes)
    return melt(
        table,
        [f"string({nan_to_null(name, dtypes[name])})" for name in columns],
        *id_exprs,
    )


def _with_cumulative_counts(counts_df: DataFrame) -> DataFrame:
    """Add the cumulative row count ``reached``. Only large bin counts justify a range shuffle."""
    bins = collect_via_arrow(counts_df.orderBy("bin_start").limit(MAX_LISTED_BINS + 1))
    if len(bins) > MAX_LISTED_BINS:
        return with_running_total(counts_df, "bin_start", "n_rows", "reached")
    running_totals = itertools.accumulate(n_rows for _, n_rows in bins)
    rows = [(*bin_row, total) for bin_row, total in zip(bins, running_totals)]
    return local_table(
        counts_df.sparkSession, rows, "bin_start bigint, n_rows bigint, reached bigint"
    )


def histogram(table: DataFrame, column: str, width: int) -> DataFrame:
    """Return the row count, share and cumulative share of each non-empty fixed-width bin."""
    binned_df = table.selectExpr(
        f"{width} * floor({number(column)} / {width}) AS bin_start"
    )
    counts_df = aggregate(binned_df, ["bin_start"], "count(*) AS n_rows")
    return _with_cumulative_counts(counts_df).select(
        "bin_start",
        "n_rows",
        _fraction_of_rows("n_rows", table).alias("row_share"),
        _fraction_of_rows("reached", table).alias("cumulative_share"),
    )


def describe_numeric_columns(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return counts, mean, sample standard deviation, min, max and exact quartiles per column."""
    hists = histograms(table, [number(name) for name in columns])
    summaries = [hist.summary for hist in hists]
    rows = [
        (
            name,
            s.n_values,
            s.n_missing,
            s.mean,
            s.deviation(True),
            s.minimum,
            *quartiles,
            s.maximum,
        )
        for name, s, quartiles in zip(
            columns, summaries, quantiles(table, hists, QUARTILES)
        )
    ]
    return local_table(
        table.sparkSession,
        rows,
        "column_name string, n_values bigint, n_missing bigint, mean_value double,"
        " std_value double, min_value double, p25 double, p50 double, p75 double, max_value double",
    )


def _category_counts(
    train: DataFrame, test: DataFrame, columns: Sequence[str]
) -> DataFrame:
    union_df = _melt_categories(train, columns, "true AS in_train").union(
        _melt_categories(test, columns, "false AS in_train")
    )
    return aggregate(
        union_df,
        ["place", "value"],
        "count_if(in_train) AS n_train",
        "count_if(!in_train) AS n_test",
    )


def compare_categories(
    train: DataFrame, test: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the frequency of each category, including NULL, in the train and test sets."""
    return _category_counts(train, test, columns).select(
        F.expr(f"{literal_at(columns, 'place')} AS column_name"),
        F.expr("value AS category"),
        "n_train",
        "n_test",
        _fraction_of_rows("n_train", train).alias("train_share"),
        _fraction_of_rows("n_test", test).alias("test_share"),
    )


def find_unseen_categories(
    train: DataFrame, test: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the row count, distinct count and mode of each column's test-only categories."""
    unseen_df = _category_counts(train, test, columns).filter(
        "n_train = 0 AND value IS NOT NULL"
    )
    zero_counts = [(index, 0) for index in range(len(columns))]
    padded_df = union(
        [
            unseen_df,
            local_table(train.sparkSession, zero_counts, "place int, n_test bigint"),
        ]
    )
    return aggregate(
        padded_df.selectExpr("*", f"{literal_at(columns, 'place')} AS column_name"),
        ["column_name"],
        "sum(n_test) AS n_unseen_rows",
        "count(value) AS n_unseen_values",
        "min(struct(-n_test, value)).value AS top_unseen",
    )


def missing_value_patterns(
    table: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Return each observed missing-value pattern (0s and 1s) with its row count and mean label."""
    dtypes = dict(table.dtypes)
    null_flags = [
        f"IF({nan_to_null(name, dtypes[name])} IS NULL, '1', '0')" for name in columns
    ]
    patterns_df = table.selectExpr(
        f"concat({', '.join(null_flags)}) AS gap_pattern", quote(label)
    )
    counts_df = aggregate(
        patterns_df,
        ["gap_pattern"],
        "count(*) AS n_rows",
        f"avg({number(label)}) AS mean_label",
    )
    return counts_df.select(
        "gap_pattern",
        F.expr("length(replace(gap_pattern, '0')) AS n_missing"),
        "n_rows",
        _fraction_of_rows("n_rows", table).alias("row_share"),
        "mean_label",
    )


def label_by_category(
    table: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Return the label's mean, sample stddev and exact median per category, including NULL."""
    labelled_df = table.filter(f"{number(label)} IS NOT NULL")
    melted_df = _melt_categories(
        labelled_df, columns, f"{number(label)} AS label"
    ).selectExpr(
        "place",
        "value IS NULL AS is_gap",
        "coalesce(value, '') AS category",
        "label AS value",
    )
    return summarize_groups(melted_df, ["place", "is_gap", "category"]).selectExpr(
        f"{literal_at(columns, 'place')} AS column_name",
        "IF(is_gap, NULL, category) AS category",
        "n_rows",
        "mean AS mean_label",
        "std AS std_label",
        "median AS median_label",
    )


def label_by_quantile(
    table: DataFrame, columns: Sequence[str], label: str, n_bins: int = 10
) -> DataFrame:
    """Return the mean label per equal-frequency bin of each column; missing values go to bin 0.

    If ``s`` of a column's ``n`` values are strictly smaller than a value, that value is in bin
    ``1 + floor(n_bins * s / n)``. Its bin is above ``j`` exactly when it exceeds the value of rank
    ``ceil(j * n / n_bins)``, so a few exact order statistics avoid having to rank every row.
    """
    exprs = [number(name) for name in columns]
    hists = histograms(table, exprs)
    counts = [hist.summary.n_values for hist in hists]
    ranks = [
        [(j * n - 1) // n_bins for j in range(1, n_bins)] if n else [] for n in counts
    ]
    bin_structs = []
    for expr, edge_ranks, edges in zip(
        exprs, ranks, values_at_ranks(table, hists, ranks)
    ):
        bin_expr = chain(
            "+",
            ["1", *(f"int({expr} > {literal(edges[rank])})" for rank in edge_ranks)],
        )
        bin_structs.append(
            f"named_struct('x', {expr}, 'bin', IF({expr} IS NULL, 0, {bin_expr}))"
        )
    binned_df = melt(table, bin_structs, f"{number(label)} AS label").select(
        "place", "label", "value.*"
    )
    return aggregate(
        binned_df,
        ["place", "bin"],
        "count(*) AS n_rows",
        "min(x) AS min_value",
        "max(x) AS max_value",
        "avg(label) AS mean_label",
    ).selectExpr(f"{literal_at(columns, 'place')} AS column_name", "* EXCEPT (place)")
