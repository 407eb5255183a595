"""Mergeable summary statistics for numeric columns: count, mean, variance, min and max."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from foldwise.frames import aggregate, melt
from foldwise.runtime import collect_via_arrow


@dataclass(frozen=True)
class Summary:
    """Statistics for one column. ``squares`` is the sum of squared deviations from the mean."""

    n_values: int = 0
    n_missing: int = 0
    mean: float | None = None
    squares: float | None = None
    minimum: float | None = None
    maximum: float | None = None

    @staticmethod
    def merge(parts: Iterable["Summary"]) -> "Summary":
        """Merge partial summaries into one (Chan, Golub and LeVeque 1983)."""
        parts = list(parts)
        n_missing = sum(part.n_missing for part in parts)
        parts = [part for part in parts if part.n_values]
        if not parts:
            return Summary(n_missing=n_missing)
        minimum = min(p.minimum for p in parts)
        maximum = max(p.maximum for p in parts)
        if math.isinf(minimum) or math.isinf(maximum):
            raise ValueError("A numeric column holds an infinite value")
        n_values = sum(part.n_values for part in parts)
        mean = math.fsum(part.n_values * part.mean for part in parts) / n_values
        squares = math.fsum(
            p.squares + p.n_values * (p.mean - mean) ** 2 for p in parts
        )
        if minimum == maximum:
            mean, squares = minimum, 0.0
        return Summary(n_values, n_missing, mean, squares, minimum, maximum)

    def filled_with(self, value: float) -> "Summary":
        """Return the summary after imputing missing values with ``value``."""
        observed = Summary(
            self.n_values, 0, self.mean, self.squares, self.minimum, self.maximum
        )
        return Summary.merge(
            [observed, Summary(self.n_missing, 0, value, 0.0, value, value)]
        )

    def deviation(self, sample: bool = False) -> float | None:
        """Return the population or sample standard deviation, or ``None`` with too few values."""
        divisor = self.n_values - 1 if sample else self.n_values
        return math.sqrt(self.squares / divisor) if divisor > 0 else None


def summarize_cells(df: DataFrame, keys: Sequence[str]) -> dict[tuple, Summary]:
    """Collect a summary of the ``value`` column per group. The number of groups must be bounded."""
    stats_df = aggregate(
        df,
        keys,
        "count(value)",
        "count(*) - count(value)",
        "avg(value)",
        "var_pop(value) * count(value)",
        "min(value)",
        "max(value)",
    )
    return {
        row[: len(keys)]: Summary(*row[len(keys) :])
        for row in collect_via_arrow(stats_df)
    }


def summarize(
    df: DataFrame, exprs: Sequence[str], group_expr: str = "0"
) -> dict[int, list[Summary]]:
    """Summarize double expressions by a low-cardinality integer key, such as the fold."""
    summaries = summarize_cells(
        melt(df, exprs, f"{group_expr} AS part"), ["part", "place"]
    )
    return {
        group_id: [
            Summary.merge([summaries[group_id, index]]) for index in range(len(exprs))
        ]
        for group_id in {group_id for group_id, _ in summaries}
    }


def modes(df: DataFrame, exprs: Sequence[str]) -> list[float | None]:
    """Return the mode of each double expression, breaking ties by the smallest value."""
    counts_df = aggregate(melt(df, exprs).dropna(), ["place", "value"], "count(*) AS n")
    mode_by_index = dict(
        aggregate(counts_df, ["place"], "min(struct(-n, value)).value").collect()
    )
    return [mode_by_index.get(index) for index in range(len(exprs))]
