"""Pearson correlations between nullable columns, using pairwise-complete observations."""

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from foldwise.frames import aggregate, melt
from foldwise.functions.sql import number
from foldwise.operators.stats.products import sum_products
from foldwise.operators.stats.summaries import summarize
from foldwise.runtime import local_table

# Below this ratio of variance to raw moment, sums of products suffer catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-5
_PAIRS_PER_FALLBACK_PASS = 200

Pair = tuple[int, int]


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column pair with its correlation over rows where both are present.

    The correlation is NULL if there are fewer than two such rows or either column is constant in
    them. A single matrix product over values, squares and non-null indicators yields the sums for
    all pairs, so the number of passes does not grow with the number of columns.
    """
    names = sorted(columns)
    exprs = [number(name) for name in names]
    pairs = list(itertools.combinations(range(len(names)), 2))
    counts, correlations = (
        _correlations_from_products(df, exprs, pairs) if pairs else ({}, {})
    )
    return local_table(
        df.sparkSession,
        [(names[a], names[b], counts[a, b], correlations[a, b]) for a, b in pairs],
        "column_a string, column_b string, n_pairs bigint, correlation double",
    )


def _correlations_from_products(
    df: DataFrame, exprs: Sequence[str], pairs: Sequence[Pair]
) -> tuple[dict[Pair, int], dict[Pair, float | None]]:
    n_cols = len(exprs)
    means = np.zeros((n_cols, 1))
    for index, summary in enumerate(summarize(df, exprs).get(0, ())):
        means[index] = summary.mean or 0.0

    def expand_batch(columns: list[np.ndarray]) -> np.ndarray:
        centered = np.array(columns) - means
        not_null = ~np.isnan(centered)
        centered[~not_null] = 0.0
        return np.vstack([not_null, centered, centered**2])

    (products,) = sum_products(df, exprs, expand_batch, 3 * n_cols)
    # Entry [a, b] of each block aggregates column a over the rows where column b is also non-null.
    counts, sums, sum_sq = np.split(products[:, :n_cols], 3)
    divisor = counts.clip(1)
    m2 = sum_sq - sums**2 / divisor
    comoment = (
        products[n_cols : 2 * n_cols, n_cols : 2 * n_cols] - sums * sums.T / divisor
    )

    correlations, unstable_pairs = {}, []
    for a, b in pairs:
        if counts[a, b] < 2 or not sum_sq[a, b] or not sum_sq[b, a]:
            correlations[a, b] = None
        elif (
            min(m2[a, b] / sum_sq[a, b], m2[b, a] / sum_sq[b, a])
            < _CANCELLATION_TOLERANCE
        ):
            unstable_pairs.append((a, b))
        else:
            correlations[a, b] = np.clip(
                comoment[a, b] / np.sqrt(m2[a, b] * m2[b, a]), -1, 1
            )
    for start in range(0, len(unstable_pairs), _PAIRS_PER_FALLBACK_PASS):
        correlations.update(
            _correlations_from_moments(
                df, exprs, unstable_pairs[start : start + _PAIRS_PER_FALLBACK_PASS]
            )
        )
    return {pair: int(counts[pair]) for pair in pairs}, correlations


def _correlations_from_moments(
    df: DataFrame, exprs: Sequence[str], pairs: Sequence[Pair]
) -> dict[Pair, float | None]:
    """Compute correlations from running moments: slower, but stable for (near-)constant data."""
    pair_structs = [f"named_struct('a', {exprs[a]}, 'b', {exprs[b]})" for a, b in pairs]
    complete_df = melt(df, pair_structs).select("place", "value.*").dropna()
    corr_expr = (
        "IF(min(a) = max(a) OR min(b) = max(b), NULL,"
        " try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)))"
    )
    return {
        pairs[index]: r
        for index, r in aggregate(complete_df, ["place"], corr_expr).collect()
    }
