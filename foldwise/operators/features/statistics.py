"""Training data statistics for feature preprocessing, computed in shared scans."""

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from foldwise.functions.sql import number
from foldwise.operators.features.vocabulary import (
    MAX_INLINE_CATEGORIES,
    Vocabulary,
    count_categories,
)
from foldwise.operators.splitting import NO_FOLDS, Folds
from foldwise.operators.stats.quantiles import (
    FIRST_PASS_BITS,
    SINGLE_PASS_BITS,
    Histogram,
    Series,
    grouped_histograms,
    quantiles,
)
from foldwise.operators.stats.summaries import Summary, modes, summarize
from foldwise.runtime import run_in_parallel

_PART = "__part"


@dataclass(frozen=True)
class NumericStatistics:
    """Summary statistics for a numeric column, with its median and mode if requested."""

    summary: Summary
    median: float | None = None
    mode: float | None = None


@dataclass(frozen=True)
class TableStatistics:
    """Feature column statistics for one set of rows."""

    numerical: Mapping[str, NumericStatistics]
    categorical: Mapping[str, Vocabulary]


def gather_statistics(
    df: DataFrame,
    numerical_cols: Sequence[str],
    categorical_cols: Sequence[str],
    strategies: Collection[str],
    median_rank_error: float = 0.0,
    folds: Folds = NO_FOLDS,
    held_out: Sequence[int | None] = (None,),
) -> list[TableStatistics]:
    """Compute the statistics needed by the imputation ``strategies`` for each ``held_out`` entry.

    Each entry is a fold to exclude, or ``None`` to use all rows. Statistics are aggregated per
    fold and then merged, so all entries share the same scans.
    """
    subsets = _FoldSubsets(folds.assign(df, _PART), held_out)
    exprs = [number(name) for name in numerical_cols]
    empty_stats = [[None] * len(exprs) for _ in held_out]

    def compute_summaries_and_medians() -> tuple[list, list]:
        if not exprs:
            return empty_stats, empty_stats
        if "median" in strategies:
            return subsets.summaries_with_medians(exprs, median_rank_error)
        return subsets.summaries(exprs), empty_stats

    def compute_modes() -> list:
        return (
            subsets.modes(exprs)
            if exprs and "most_frequent" in strategies
            else empty_stats
        )

    (summaries, medians), most_frequent, vocabularies = run_in_parallel(
        df.sparkSession,
        [
            compute_summaries_and_medians,
            compute_modes,
            lambda: subsets.vocabularies(categorical_cols),
        ],
    )
    return [
        TableStatistics(
            dict(zip(numerical_cols, map(NumericStatistics, *stats))), vocab_by_column
        )
        for *stats, vocab_by_column in zip(
            summaries, medians, most_frequent, vocabularies
        )
    ]


@dataclass(frozen=True)
class _FoldSubsets:
    """Training subsets that each exclude at most one fold. Methods return results per subset."""

    rows: DataFrame
    held_out: Sequence[int | None]

    @staticmethod
    def _condition(held_out_fold: int | None) -> str:
        return "true" if held_out_fold is None else f"{_PART} <> {held_out_fold}"

    @staticmethod
    def _kept(by_fold: Mapping, held_out_fold: int | None) -> list:
        return [stats for fold, stats in by_fold.items() if fold != held_out_fold]

    def summaries(self, exprs: Sequence[str]) -> list[list[Summary]]:
        by_fold = summarize(self.rows, exprs, _PART)
        return [
            [
                Summary.merge(s[i] for s in self._kept(by_fold, fold))
                for i in range(len(exprs))
            ]
            for fold in self.held_out
        ]

    def summaries_with_medians(
        self, exprs: Sequence[str], rank_error: float
    ) -> tuple[list, list]:
        bits = SINGLE_PASS_BITS if rank_error else FIRST_PASS_BITS
        by_fold = grouped_histograms(self.rows, exprs, _PART, bits)
        merged = [
            Histogram.merge(
                Series(expr, self._condition(fold)),
                [h[i] for h in self._kept(by_fold, fold)],
            )
            for fold in self.held_out
            for i, expr in enumerate(exprs)
        ]
        medians = [
            median for (median,) in quantiles(self.rows, merged, [0.5], rank_error)
        ]
        summaries = [histogram.summary for histogram in merged]
        slices = [
            slice(start, start + len(exprs))
            for start in range(0, len(merged), len(exprs))
        ]
        return [summaries[s] for s in slices], [medians[s] for s in slices]

    def modes(self, exprs: Sequence[str]) -> list[list[float | None]]:
        return [
            modes(self.rows.filter(self._condition(fold)), exprs)
            for fold in self.held_out
        ]

    def vocabularies(self, columns: Sequence[str]) -> list[dict[str, Vocabulary]]:
        dtypes = dict(self.rows.dtypes)
        column_types = {name: dtypes[name] for name in columns}
        category_counts = count_categories(self.rows, column_types, _PART)

        def build_vocabulary(name: str, fold: int | None) -> Vocabulary:
            counts = sum(self._kept(category_counts[name], fold), Counter())
            if len(counts) > MAX_INLINE_CATEGORIES:
                return Vocabulary.from_rows(
                    self.rows.filter(self._condition(fold)), name
                )
            return Vocabulary.from_tally(name, column_types[name], counts)

        return [
            {name: build_vocabulary(name, fold) for name in columns}
            for fold in self.held_out
        ]
