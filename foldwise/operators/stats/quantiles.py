"""Exact quantiles of columns of any size, without sorting or shuffling their values.

The first pass counts each column's values in a bounded number of ordered cells (histogram bins),
which brackets every target rank. Each later pass subdivides the unresolved brackets into thousands
of finer cells, for all columns and ranks at once. Low-cardinality columns need no extra passes,
and a trillion distinct values need about three. Tasks emit only per-cell aggregates.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from foldwise.frames import aggregate, melt
from foldwise.functions.sql import chain, literal, literal_at, round_to_significant_bits
from foldwise.operators.stats.summaries import Summary, summarize_cells
from foldwise.runtime import collect_via_arrow

FIRST_PASS_BITS = 8
# A higher resolution that usually meets the rank error tolerance without a second pass.
SINGLE_PASS_BITS = 11
COLUMNS_AT_FULL_PRECISION = 16
CELLS_PER_PASS = 2**19
MIN_CELLS_PER_BRACKET = 2**6
MAX_CELLS_PER_BRACKET = 2**13


class Series(NamedTuple):
    """The non-NULL values of a double expression in the rows that match a condition."""

    value: str
    condition: str = "true"


class Cell(NamedTuple):
    """A histogram bin of ``count`` values, with minimum ``low`` and maximum ``high``."""

    low: float
    high: float
    count: int


@dataclass(frozen=True)
class Bracket:
    """The ``cell`` containing a target value, and the value's zero-based rank ``offset`` in it."""

    series: Series
    cell: Cell
    offset: int

    @property
    def is_exact(self) -> bool:
        """Whether the target value is known exactly."""
        return self.cell.low == self.cell.high or self.offset in (
            0,
            self.cell.count - 1,
        )

    @property
    def value(self) -> float:
        """The cell bound nearest in rank, which equals the target value if the bracket is exact."""
        return self.cell.low if 2 * self.offset < self.cell.count else self.cell.high


def _find_bracket(series: Series, cells: Iterable[Cell], rank: int) -> Bracket:
    for cell in sorted(cells):
        if rank < cell.count:
            return Bracket(series, cell, rank)
        rank -= cell.count
    raise RuntimeError("The table changed between two passes over it")


@dataclass(frozen=True)
class Histogram:
    """A series summarized in non-overlapping cells; missing values are counted under ``None``."""

    series: Series
    cells: dict[float | None, Summary]
    summary: Summary

    @staticmethod
    def of(series: Series, cells: dict[float | None, Summary]) -> "Histogram":
        """Build a histogram, computing its overall summary from the cells."""
        return Histogram(series, cells, Summary.merge(cells.values()))

    @staticmethod
    def merge(series: Series, parts: Sequence["Histogram"]) -> "Histogram":
        """Merge the histograms of disjoint subsets of a series."""
        if len(parts) == 1:
            return Histogram(series, parts[0].cells, parts[0].summary)
        cells_by_key = defaultdict(list)
        for part in parts:
            for key, cell in part.cells.items():
                cells_by_key[key].append(cell)
        return Histogram.of(
            series, {key: Summary.merge(cells) for key, cells in cells_by_key.items()}
        )

    def bracket(self, rank: int) -> Bracket:
        """Return the bracket containing the value at a zero-based rank."""
        cells = (
            Cell(c.minimum, c.maximum, c.n_values)
            for c in self.cells.values()
            if c.n_values
        )
        return _find_bracket(self.series, cells, rank)


def grouped_histograms(
    df: DataFrame, values: Sequence[str], group_expr: str, bits: int = FIRST_PASS_BITS
) -> dict[int, list[Histogram]]:
    """Compute histograms of double expressions by a low-cardinality integer key, such as the fold.

    Resolution drops as the number of columns grows, to keep the collected result size bounded.
    """
    bits = max(2, bits - ((len(values) - 1) // COLUMNS_AT_FULL_PRECISION).bit_length())
    melted_df = melt(df, values, f"{group_expr} AS part")
    melted_df = melted_df.selectExpr(
        "*", f"{round_to_significant_bits('value', bits)} AS cell"
    )
    cells = defaultdict(lambda: [{} for _ in values])
    for (group_id, index, key), cell in summarize_cells(
        melted_df, ["part", "place", "cell"]
    ).items():
        cells[group_id][index][key] = cell
    return {
        group_id: [
            Histogram.of(Series(v, f"{group_expr} = {group_id}"), c)
            for v, c in zip(values, columns)
        ]
        for group_id, columns in cells.items()
    }


def histograms(df: DataFrame, values: Sequence[str]) -> list[Histogram]:
    """Compute histograms of double expressions over all rows in a single pass."""
    empty_hists = [Histogram.of(Series(expr), {}) for expr in values]
    return grouped_histograms(df, values, "0").get(0, empty_hists)


def narrow_brackets(
    df: DataFrame, brackets: Sequence[Bracket], max_counts: Sequence[float]
) -> list[Bracket]:
    """Narrow each bracket until it is exact or its count is within its ``max_counts`` limit."""
    brackets = list(brackets)
    while True:
        pending = [
            i
            for i, b in enumerate(brackets)
            if not b.is_exact and b.cell.count > max_counts[i]
        ]
        if not pending:
            return brackets
        ranges = list(
            dict.fromkeys((brackets[i].series, brackets[i].cell) for i in pending)
        )
        subcells = dict(zip(ranges, _subdivide(df, ranges)))
        for index in pending:
            old = brackets[index]
            brackets[index] = _find_bracket(
                old.series, subcells[old.series, old.cell], old.offset
            )


def _subdivide(
    df: DataFrame, ranges: Sequence[tuple[Series, Cell]]
) -> list[list[Cell]]:
    n_cells = min(
        max(CELLS_PER_PASS // len(ranges), MIN_CELLS_PER_BRACKET), MAX_CELLS_PER_BRACKET
    )
    in_range = [
        f"{series.value} >= {literal(cell.low)} AND {series.value} <= {literal(cell.high)}"
        for series, cell in ranges
    ]
    candidate_exprs = [
        f"IF({predicate} AND ({series.condition}), {series.value}, NULL)"
        for predicate, (series, _) in zip(in_range, ranges)
    ]
    low = literal_at((cell.low for _, cell in ranges), "place")
    width = literal_at((cell.high - cell.low for _, cell in ranges), "place")
    binned_df = (
        melt(df.filter(chain("OR", list(dict.fromkeys(in_range)))), candidate_exprs)
        .filter("value IS NOT NULL")
        .selectExpr("*", f"floor((value - {low}) / {width} * {n_cells}) AS cell")
    )
    stats_df = aggregate(
        binned_df, ["place", "cell"], "min(value)", "max(value)", "count(*)"
    )
    cells = [[] for _ in ranges]
    for index, _, *stats in collect_via_arrow(stats_df):
        cells[index].append(Cell(*stats))
    return cells


def values_at_ranks(
    df: DataFrame,
    columns: Sequence[Histogram],
    ranks: Sequence[Iterable[int]],
    rank_error: float = 0.0,
) -> list[dict[int, float]]:
    """Return the values at the given zero-based ranks for each histogram.

    A result's rank may be off by up to ``rank_error`` times the value count, which saves passes.
    """
    targets = [
        (i, rank)
        for i, col_ranks in enumerate(ranks)
        for rank in sorted(set(col_ranks))
    ]
    brackets = [columns[i].bracket(rank) for i, rank in targets]
    max_counts = [2 * rank_error * columns[i].summary.n_values for i, _ in targets]
    order_stats = [{} for _ in columns]
    for (i, rank), bracket in zip(targets, narrow_brackets(df, brackets, max_counts)):
        order_stats[i][rank] = bracket.value
    return order_stats


def quantiles(
    df: DataFrame,
    columns: Sequence[Histogram],
    probabilities: Sequence[float],
    rank_error: float = 0.0,
) -> list[list[float | None]]:
    """Return linearly interpolated quantiles per histogram, all ``None`` if it has no values."""
    counts = [column.summary.n_values for column in columns]
    positions = [
        [prob * (n - 1) for prob in probabilities] if n else [] for n in counts
    ]
    ranks = [
        [round_fn(p) for p in col_positions for round_fn in (math.floor, math.ceil)]
        for col_positions in positions
    ]
    order_stats = values_at_ranks(df, columns, ranks, rank_error)
    return [
        [_interpolate(values, p) for p in col_positions] or [None] * len(probabilities)
        for values, col_positions in zip(order_stats, positions)
    ]


def _interpolate(values: dict[int, float], position: float) -> float:
    lower = values[math.floor(position)]
    upper = values[math.ceil(position)]
    weight = position % 1
    return lower if lower == upper else (1 - weight) * lower + weight * upper
