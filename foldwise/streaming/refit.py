"""Incrementally refit a linear model on a labelled stream without rereading earlier batches.

New rows change the imputation values, scales and vocabularies, which also affects earlier rows.
The state therefore stores summed cross-products under an ``OpenEncoding``, from which those under
the latest statistics are derived. After every batch the model matches a full batch fit.

Numeric cross-products are stored in a small matrix. Categorical cross-products grow with the
vocabularies, so they are stored in a table of ``source``, ``value``, ``partner``,
``partner_value`` and ``total``. ``source`` indexes the categorical columns. ``partner`` indexes
the intercept, the encoded numeric features, the label and the categorical columns, in that order.
"""

import itertools
import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foldwise.errors import NoTrainingValueError
from foldwise.frames import aggregate, require_columns, with_columns
from foldwise.functions.sql import literal, number
from foldwise.operators.features.open_encoding import OpenEncoding
from foldwise.operators.features.preprocessor import Preprocessor
from foldwise.operators.features.statistics import NumericStatistics, TableStatistics
from foldwise.operators.features.vocabulary import (
    MAX_INLINE_CATEGORIES,
    Vocabulary,
    category_sql,
)
from foldwise.operators.models.category_sums import CategorySums
from foldwise.operators.models.linear import LinearLearner
from foldwise.operators.models.moments import Moments, design_products
from foldwise.operators.models.regressor import Model, Regressor
from foldwise.operators.stats.summaries import Summary, summarize
from foldwise.runtime import collect_via_arrow, local_table
from foldwise.sources.storage import ArtifactFolder
from foldwise.streaming.batch_table import BatchTable
from foldwise.streaming.feeds import start

log = logging.getLogger(__name__)

STATE_DOCUMENT = "state.json"
# Exact medians and modes would need state that grows with the row count.
MERGEABLE_STRATEGIES = ("mean", "constant")
# The largest vocabulary is unbounded. The others share a dense matrix, so their total is capped.
MAX_OTHER_CATEGORIES = 4096

_ENTRY_KEYS = ["source", "value", "partner", "partner_value"]


@dataclass(frozen=True)
class _State:
    """Running sufficient statistics for the numeric columns. Size is independent of row count."""

    batch_id: int
    summaries: Mapping[str, Summary]
    anchors: Mapping[str, float]
    products: np.ndarray

    def to_document(self) -> dict:
        summaries = {name: vars(summary) for name, summary in self.summaries.items()}
        return {
            **vars(self),
            "summaries": summaries,
            "products": self.products.tolist(),
        }

    @staticmethod
    def from_document(document: dict) -> "_State":
        summaries = {
            name: Summary(**entry) for name, entry in document["summaries"].items()
        }
        products = np.array(document["products"])
        return _State(document["batch_id"], summaries, document["anchors"], products)


@dataclass(frozen=True)
class IncrementalFit:
    """Merges micro-batches into the state in ``folder`` and saves the refitted model there."""

    preprocessor: Preprocessor
    regressor: Regressor
    label: str
    folder: str

    def __post_init__(self) -> None:
        if (
            not isinstance(self.regressor.learner, LinearLearner)
            or self.preprocessor.interactions
        ):
            raise ValueError(
                "Only linear models without interactions can be kept current"
            )
        if self.preprocessor.impute_strategy not in MERGEABLE_STRATEGIES:
            raise ValueError(
                f"The impute strategy must be one of {list(MERGEABLE_STRATEGIES)}"
            )

    @property
    def _entries(self) -> BatchTable:
        return BatchTable(f"{self.folder}/category-sums", _sum_entries)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Refit with a new batch. State is written last, so a replay never double-counts rows."""
        spark = batch_df.sparkSession
        folder = ArtifactFolder(spark, self.folder)
        prev_state = None
        if folder.has(STATE_DOCUMENT):
            prev_state = _State.from_document(folder.get_document(STATE_DOCUMENT))
            if batch_id <= prev_state.batch_id:
                return
        derived_df = with_columns(batch_df, self.preprocessor.derived_features)
        category_types = {
            c: dict(derived_df.dtypes)[c]
            for c in self.preprocessor.categorical_features
        }
        state = self._absorb(prev_state, derived_df, category_types, batch_id)
        if state is None:
            return
        try:
            self._solve(batch_df, state, category_types).save(
                spark, folder.locate("model")
            )
        except NoTrainingValueError as error:
            log.warning("There is no model yet after batch %d: %s", batch_id, error)
        folder.put_document(STATE_DOCUMENT, state.to_document())

    def _absorb(
        self,
        prev_state: _State | None,
        batch_df: DataFrame,
        category_types: Mapping[str, str],
        batch_id: int,
    ) -> _State | None:
        numeric_columns = self.preprocessor.numerical_features
        label_expr = number(self.label)
        batch_summaries = summarize(
            batch_df, [*map(number, numeric_columns), label_expr]
        )
        if not batch_summaries:
            return None
        summaries = dict(zip(numeric_columns, batch_summaries[0]))
        anchors = {name: summary.mean or 0.0 for name, summary in summaries.items()}
        if prev_state:
            summaries = {
                c: Summary.merge([prev_state.summaries[c], s])
                for c, s in summaries.items()
            }
            anchors = prev_state.anchors
        encoding = OpenEncoding(anchors, {}, {})
        (products,) = design_products(
            encoding.encode(batch_df), encoding.design, label_expr
        )
        if category_types:
            self._entries.update(
                _category_entries(batch_df, encoding, label_expr, category_types),
                batch_id,
            )
        return _State(
            batch_id,
            summaries,
            anchors,
            products + (prev_state.products if prev_state else 0),
        )

    def _solve(
        self, batch_df: DataFrame, state: _State, category_types: Mapping[str, str]
    ) -> Model:
        entries = self._entries.read(batch_df.sparkSession) if category_types else None
        columns = list(category_types)
        n_numeric = len(state.products)
        high_card_index = (
            _find_high_cardinality_column(entries) if category_types else -1
        )
        high_card_filter = (
            f"source = {high_card_index} OR partner = {n_numeric + high_card_index}"
            if high_card_index >= 0
            else "false"
        )
        low_card_entries = (
            collect_via_arrow(entries.filter(f"NOT ({high_card_filter})"))
            if category_types
            else []
        )

        value_counts = {
            name: {} for source, name in enumerate(columns) if source != high_card_index
        }
        for source, value, partner, _, total in low_card_entries:
            if partner == 0 and value is not None:
                value_counts[columns[source]][value] = total
        encoding = OpenEncoding(
            state.anchors,
            {c: sorted(counts) for c, counts in value_counts.items()},
            category_types,
        )
        term_indices = _places(encoding, columns, n_numeric)
        products = np.zeros((len(term_indices), len(term_indices)))
        numeric_indices = [term_indices[partner, None] for partner in range(n_numeric)]
        products[np.ix_(numeric_indices, numeric_indices)] = state.products
        for source, value, *partner, total in low_card_entries:
            i = term_indices[n_numeric + source, value]
            j = term_indices[tuple(partner)]
            products[i, j] = products[j, i] = total
            products[i, i] = products[i, 0]

        def build_vocabulary(name: str) -> Vocabulary:
            if name in value_counts:
                return Vocabulary.from_tally(
                    name, category_types[name], value_counts[name]
                )
            counts_df = entries.filter(
                f"source = {high_card_index} AND partner = 0 AND value IS NOT NULL"
            )
            typed_df = counts_df.selectExpr(
                f"CAST(value AS {category_types[name]}) AS value", "total AS n"
            )
            return Vocabulary.from_counts(name, typed_df)

        statistics = TableStatistics(
            {
                name: NumericStatistics(summary)
                for name, summary in state.summaries.items()
            },
            {name: build_vocabulary(name) for name in columns},
        )
        features = self.preprocessor.from_statistics(statistics, dict(batch_df.dtypes))
        mapping = encoding.map_to(replace(features, categorical=features.listed))
        eliminated = None
        for vocabulary in features.tabled:
            totals_df = _high_cardinality_totals(
                entries.filter(high_card_filter),
                high_card_index,
                n_numeric,
                vocabulary,
                term_indices,
            )
            category_sums = CategorySums.from_totals(totals_df, encoding.design)
            eliminated = vocabulary.column, category_sums.mapped(*mapping)
        moments = Moments.from_products(products, encoding.design).mapped(*mapping)
        predictor = self.regressor.learner.solve(moments, eliminated)
        return self.regressor.assemble(features, predictor, moments.n_rows)


def _sum_entries(entries: DataFrame) -> DataFrame:
    return aggregate(entries, _ENTRY_KEYS, "sum(total) AS total")


def _category_entries(
    batch_df: DataFrame,
    encoding: OpenEncoding,
    label_expr: str,
    category_types: Mapping[str, str],
) -> DataFrame:
    """Aggregate by category combination, then unpivot the sums into per-category entries."""
    design = encoding.design
    centered_exprs = [
        f"{name} - {literal(c)}" for name, c in zip(design.numbers, design.centers)
    ]
    sum_exprs = [
        f"sum({expr}) AS sum{i}"
        for i, expr in enumerate(["1D", *centered_exprs, label_expr])
    ]
    value_exprs = {
        f"__value{i}": f"string({category_sql(*c)})"
        for i, c in enumerate(category_types.items())
    }
    combinations_df = aggregate(
        with_columns(encoding.encode(batch_df), value_exprs),
        list(value_exprs),
        *sum_exprs,
    )
    sources = list(enumerate(value_exprs))
    entries = [
        (*source, i, "NULL", f"sum{i}")
        for source in sources
        for i in range(len(sum_exprs))
    ]
    for source, (partner_index, partner_col) in itertools.combinations(sources, 2):
        entries.append((*source, len(sum_exprs) + partner_index, partner_col, "sum0"))
    stack_args = ", ".join(str(field) for entry in entries for field in entry)
    return combinations_df.selectExpr(f"stack({len(entries)}, {stack_args})").toDF(
        *_ENTRY_KEYS, "total"
    )


def _find_high_cardinality_column(entries: DataFrame) -> int:
    """Return the index of the highest-cardinality column, or -1 if its vocabulary fits inline."""
    cardinalities = dict(
        aggregate(entries.filter("partner = 0"), ["source"], "count(value)").collect()
    )
    high_card_index = max(sorted(cardinalities), key=cardinalities.get)
    if (
        sum(cardinalities.values()) - cardinalities[high_card_index]
        > MAX_OTHER_CATEGORIES
    ):
        raise ValueError(
            f"Beside the longest vocabulary there are over {MAX_OTHER_CATEGORIES} categories;"
            " such a model must be trained in batch"
        )
    return (
        high_card_index
        if cardinalities[high_card_index] > MAX_INLINE_CATEGORIES
        else -1
    )


def _places(
    encoding: OpenEncoding, columns: list[str], n_numeric: int
) -> dict[tuple, int]:
    """Map each ``(partner, value)`` term to its index in the encoding's cross-product matrix."""
    terms = [(partner, None) for partner in range(n_numeric)]
    for name, values in encoding.categories.items():
        terms[-1:-1] = [
            (n_numeric + columns.index(name), value) for value in (*values, None)
        ]
    return {term: index for index, term in enumerate(terms)}


def _high_cardinality_totals(
    entries: DataFrame,
    high_card_index: int,
    n_numeric: int,
    vocabulary: Vocabulary,
    term_indices: Mapping[tuple, int],
) -> DataFrame:
    """Sum a high-cardinality column's entries by ``value`` and matrix index (``place``).

    Missing values are imputed with the column's mode.
    """
    is_source = f"source = {high_card_index}"
    imputed_expr = (
        f"coalesce(IF({is_source}, value, partner_value), {literal(vocabulary.mode)})"
    )
    oriented_df = entries.selectExpr(
        f"CAST({imputed_expr} AS {vocabulary.data_type}) AS value",
        f"IF({is_source}, partner, {n_numeric} + source) AS partner",
        f"IF({is_source}, partner_value, value) AS partner_value",
        "total",
    )
    terms = ((*term, index) for term, index in term_indices.items())
    terms = local_table(
        entries.sparkSession, terms, "term int, term_value string, place int"
    )
    indexed_df = oriented_df.join(
        terms, F.expr("partner = term AND partner_value <=> term_value")
    )
    return aggregate(indexed_df, ["value", "place"], "sum(total) AS total")


def start_incremental_refit(
    stream_df: DataFrame,
    preprocessor: Preprocessor,
    regressor: Regressor,
    label: str,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Refit the model after every batch of a labelled stream; see :func:`load_current_model`."""
    require_columns(stream_df, [label], "target")
    preprocessor = preprocessor.with_kinds_detected(
        stream_df, [c for c in stream_df.columns if c != label]
    )
    fit = IncrementalFit(preprocessor, regressor, label, folder)
    return start(stream_df, fit.update, folder, interval)


def load_current_model(spark: SparkSession, folder: str) -> Model:
    """Load the model fitted on all rows processed so far by :func:`start_incremental_refit`."""
    return Model.load(spark, f"{folder}/model")
