"""Smoothed mean target encoding for high-cardinality categorical columns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from foldwise.frames import aggregate, require_columns, with_columns
from foldwise.functions.sql import literal, number, literal_at, nan_to_null
from foldwise.operators.lookup import lookup_join
from foldwise.operators.splitting import NO_FOLDS, Folds
from foldwise.runtime import materialize
from foldwise.sources.storage import ArtifactFolder

DEFAULT_SMOOTHING = 10.0

_KEY = "__category"
_PART = "__part"
_ROWS = "__category_rows"
_MEAN = "__category_mean"


def _category_key_sql(rows: DataFrame, column: str) -> str:
    require_columns(rows, [column], "feature")
    return nan_to_null(column, dict(rows.dtypes)[column])


def _smoothed_mean_sql(
    label_sum: str, row_count: str, prior: str, smoothing: float
) -> str:
    weight = literal(float(smoothing))
    return f"try_divide({label_sum} + {weight} * {prior}, {row_count} + {weight})"


def _add_encoding_columns(
    joined_df: DataFrame, prior: str, output_col: str, count_col: str | None
) -> DataFrame:
    new_columns = {count_col: f"coalesce({_ROWS}, 0)"} if count_col else {}
    new_columns[output_col] = f"double(coalesce({_MEAN}, {prior}))"
    return with_columns(joined_df, new_columns).drop(_KEY, _PART, _ROWS, _MEAN)


@dataclass(frozen=True)
class TargetEncoding:
    """Fitted encoding for one column. ``table`` has ``value``, ``n_rows`` and ``encoding``."""

    column: str
    overall_mean: float | None
    table: DataFrame

    def encode(
        self, rows: DataFrame, output_col: str, count_col: str | None = None
    ) -> DataFrame:
        """Add the encoded column and, optionally, each category's training row count.

        Missing values and unseen categories fall back to the overall mean.
        """
        keyed_df = with_columns(rows, {_KEY: _category_key_sql(rows, self.column)})
        joined_df = lookup_join(keyed_df, self.table.toDF(_KEY, _ROWS, _MEAN), [_KEY])
        return _add_encoding_columns(
            joined_df, literal(self.overall_mean), output_col, count_col
        )

    def to_document(self, folder: ArtifactFolder) -> dict:
        """Serialize to a JSON-compatible dict, writing the table to ``folder``."""
        return {**vars(self), "table": folder.put_table("target-encoding", self.table)}

    @staticmethod
    def from_document(document: dict, folder: ArtifactFolder) -> "TargetEncoding":
        """Load an encoding serialized by :meth:`to_document`."""
        return TargetEncoding(
            **{**document, "table": folder.get_table(document["table"])}
        )


class TargetStatistics:
    """Label sums by category and fold, used for both full-data and out-of-fold encoding.

    A category's encoding is ``(sum + smoothing * mean) / (rows + smoothing)``, where ``mean`` is
    the mean label of all included rows, so rare categories shrink toward it. Partial aggregation
    before the shuffle limits the cost of skewed categories.
    """

    def __init__(
        self,
        rows: DataFrame,
        column: str,
        label: str,
        folds: Folds = NO_FOLDS,
        smoothing: float = DEFAULT_SMOOTHING,
    ):
        if not smoothing >= 0:
            raise ValueError(f"Smoothing must be zero or more, not {smoothing!r}")
        self._column = column
        self._folds = folds
        self._smoothing = smoothing
        labelled_df = rows.selectExpr(
            f"{_category_key_sql(rows, column)} AS value",
            f"{folds.sql} AS part",
            f"{number(label)} AS y",
        )
        sums_df = aggregate(
            labelled_df,
            ["value", "part"],
            "count(*) AS n",
            "count(y) AS known",
            "sum(y) AS total",
        )
        sums_df = materialize(sums_df, "label-sums")
        self._by_fold = aggregate(
            sums_df,
            ["part"],
            "sum(n) AS n",
            "sum(known) AS known",
            "sum(total) AS total",
        ).collect()
        if any(fold.known < fold.n for fold in self._by_fold):
            raise ValueError(f"The label {label!r} has missing values")
        self._sums = sums_df.filter("value IS NOT NULL")

    def _mean_label(self, held_out: int | None = None) -> float | None:
        train_folds = sorted(fold for fold in self._by_fold if fold.part != held_out)
        return (
            sum(fold.total for fold in train_folds)
            / sum(fold.n for fold in train_folds)
            if train_folds
            else None
        )

    def encoding(self) -> TargetEncoding:
        """Return the encoding fitted on all training rows, for use on new data."""
        mean = self._mean_label()
        smoothed_sql = _smoothed_mean_sql(
            "sum(total)", "sum(n)", literal(mean), self._smoothing
        )
        lookup_df = aggregate(
            self._sums, ["value"], "sum(n) AS n_rows", f"{smoothed_sql} AS encoding"
        )
        return TargetEncoding(self._column, mean, lookup_df)

    def encode_out_of_fold(
        self, rows: DataFrame, output_col: str, count_col: str | None = None
    ) -> DataFrame:
        """Encode each training row using statistics from the other folds only."""
        priors = [self._mean_label(fold) for fold in self._folds.numbers]
        out_of_fold_df = self._sums.selectExpr(
            "value",
            "part",
            f"{_out_of_fold_sum_sql('n')} AS n",
            f"{_out_of_fold_sum_sql('total')} AS total",
        )
        smoothed_sql = _smoothed_mean_sql(
            "total", "n", literal_at(priors, "part - 1"), self._smoothing
        )
        lookup_df = out_of_fold_df.selectExpr("value", "part", "n", smoothed_sql).toDF(
            _KEY, _PART, _ROWS, _MEAN
        )
        keyed_df = with_columns(
            rows, {_KEY: _category_key_sql(rows, self._column), _PART: self._folds.sql}
        )
        joined_df = lookup_join(keyed_df, lookup_df, [_KEY, _PART])
        return _add_encoding_columns(
            joined_df, literal_at(priors, f"{_PART} - 1"), output_col, count_col
        )


def _out_of_fold_sum_sql(column: str) -> str:
    """Build SQL for a category's sum over the other folds, with no leakage from the current one."""
    window_frames = (
        "UNBOUNDED PRECEDING AND 1 PRECEDING",
        "1 FOLLOWING AND UNBOUNDED FOLLOWING",
    )
    return " + ".join(
        f"coalesce(sum({column}) OVER (PARTITION BY value ORDER BY part ROWS BETWEEN {frame}), 0)"
        for frame in window_frames
    )
