"""An encoding that defers imputation and scaling so its moments can be reused across settings.

Each numeric column gets a provisional fill value and a missing-value indicator. Each categorical
column gets one indicator per category and one for missing values. Imputed, scaled and one-hot
features are affine functions of these columns, so their moments can be computed with a small
matrix product instead of another scan.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from foldwise.frames import with_columns
from foldwise.functions.sql import literal, number
from foldwise.operators.features.design import DesignMatrix
from foldwise.operators.features.fitted import FittedFeatures
from foldwise.operators.features.vocabulary import category_sql, category_index_sql

_VALUE = "value"
_GAP = "gap"
_CATEGORY = "category"


@dataclass(frozen=True)
class OpenEncoding:
    """Provisional fill values of numeric columns, and values and types of categorical columns."""

    anchors: Mapping[str, float]
    categories: Mapping[str, Sequence[str]]
    types: Mapping[str, str]

    @staticmethod
    def covering(variants: Sequence[FittedFeatures]) -> "OpenEncoding":
        """Build a shared encoding for feature sets fitted on the same columns."""
        first = variants[0]
        distinct_values = {vocab.column: set() for vocab in first.categorical}
        for features in variants:
            for vocab in features.categorical:
                distinct_values[vocab.column].update(vocab.values)
        return OpenEncoding(
            anchors={feature.column: feature.mean for feature in first.numerical},
            categories={
                column: sorted(values) for column, values in distinct_values.items()
            },
            types={vocab.column: vocab.data_type for vocab in first.categorical},
        )

    @property
    def design(self) -> DesignMatrix:
        """The design matrix columns added by :meth:`encode`."""
        centers = [*self.anchors.values(), *[0.0] * len(self.anchors)]
        return DesignMatrix(
            numbers=[f"__open_number{index}" for index in range(len(centers))],
            centers=centers,
            slots=[f"__open_slot{index}" for index in range(len(self.categories))],
            sizes=[len(values) + 1 for values in self.categories.values()],
        )

    def _places(self) -> dict[tuple, int]:
        terms = [(kind, column) for kind in (_VALUE, _GAP) for column in self.anchors]
        for column, values in self.categories.items():
            terms += [(_CATEGORY, column, value) for value in (*values, None)]
        return {term: index for index, term in enumerate(terms)}

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the :attr:`design` columns."""
        dtypes = dict(df.dtypes)
        fill_values = {
            number(name, dtypes[name]): value for name, value in self.anchors.items()
        }
        exprs = [
            f"coalesce({expr}, {literal(value)})" for expr, value in fill_values.items()
        ]
        exprs += [f"double({expr} IS NULL)" for expr in fill_values]
        for column, values in self.categories.items():
            data_type = self.types[column]
            index_expr = category_index_sql(
                category_sql(column, data_type), values, data_type
            )
            exprs.append(f"coalesce({index_expr}, {len(values)})")
        design = self.design
        return with_columns(df, dict(zip([*design.numbers, *design.slots], exprs)))

    def map_to(self, features: FittedFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return the matrix and offset of the affine map from this encoding to ``features``.

        A feature that is constant in the training data maps to exactly that constant.
        """
        indices = self._places()
        matrix = np.zeros((features.width, len(indices)))
        offset = np.zeros(features.width)
        for row, feature in enumerate(features.numerical):
            provisional_fill = self.anchors[feature.column]
            if feature.deviation:
                matrix[row, indices[_VALUE, feature.column]] = 1.0
                matrix[row, indices[_GAP, feature.column]] = (
                    feature.fill - provisional_fill
                )
                matrix[row] /= feature.divisor
                offset[row] = -feature.center / feature.divisor
            else:
                offset[row] = feature.mean - feature.center
        for vocab, start in zip(features.categorical, features.block_starts):
            for row, value in enumerate(vocab.values, start):
                matrix[row, indices[_CATEGORY, vocab.column, value]] = 1.0
                matrix[row, indices[_CATEGORY, vocab.column, None]] = (
                    value == vocab.mode
                )
        return matrix, offset

    def places_in(self, superset: "OpenEncoding") -> list[int]:
        """Return each column's index in an encoding with equal ``anchors`` and more categories."""
        return list(map(superset._places().get, self._places()))
