"""Per-group ridge regression with per-group preprocessing, for any number of groups.

Groups can be heavily skewed, so a group's rows are never collected into one task. Each group is
split into chunks that are aggregated using an ``OpenEncoding``. The task that fits the group only
receives those partial sums and the group's exact medians. Each group's categorical cardinality
must be low enough for a dense matrix.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from foldwise.frames import aggregate, melt, require_columns, with_columns
from foldwise.functions.sql import chain, number, quote
from foldwise.operators.features.open_encoding import OpenEncoding
from foldwise.operators.features.preprocessor import Preprocessor
from foldwise.operators.features.statistics import NumericStatistics, TableStatistics
from foldwise.operators.features.vocabulary import Vocabulary
from foldwise.operators.lookup import lookup_join
from foldwise.operators.models.linear import LinearLearner
from foldwise.operators.models.moments import Moments
from foldwise.operators.stats.group_medians import summarize_groups
from foldwise.operators.stats.summaries import Summary
from foldwise.runtime import materialize
from foldwise.sources.storage import ArtifactFolder
from foldwise.workers import ship_package

GROUP_MODELS_DOCUMENT = "group_models.json"
ROWS_PER_CHUNK = 50_000

_GROUP = "__group"
_SUMS_SCHEMA = "vocabularies array<array<string>>, products array<double>"
_MODEL_SCHEMA = (
    "n_samples bigint, intercept double,"
    " numerical array<struct<fill: double, center: double, divisor: double, weight: double>>,"
    " categorical array<struct<mode: string, values: array<string>, weights: array<double>>>"
)


@dataclass(frozen=True)
class GroupModels:
    """Fitted models, one row of ``table`` per group. Features never observed in a group are NULL."""

    group: str
    numerical: Sequence[str]
    categorical: Sequence[str]
    table: DataFrame

    @staticmethod
    def fit(
        rows: DataFrame,
        group: str,
        numerical: Sequence[str],
        categorical: Sequence[str],
        label: str,
        min_rows: int,
        alpha: float = 1.0,
    ) -> "GroupModels":
        """Fit a separate model for each non-null group with at least ``min_rows`` rows.

        Numeric features are imputed with the group median and standardized. Categorical features
        are imputed with the group mode.
        """
        require_columns(
            rows, [group, *numerical, *categorical, label], "group, feature or target"
        )
        ship_package(rows.sparkSession)
        num_cols = [f"x{i}" for i in range(len(numerical))]
        cat_cols = [f"c{i}" for i in range(len(categorical))]
        cat_exprs = [f"string({quote(name)})" for name in categorical]
        keyed = rows.selectExpr(
            quote(group), *map(number, numerical), *cat_exprs, number(label)
        )
        keyed = keyed.toDF(_GROUP, *num_cols, *cat_cols, "y").where(
            f"{_GROUP} IS NOT NULL"
        )
        # Deduplicate rows and keep their counts so that duplicates cannot skew the chunk sizes.
        distinct = materialize(
            aggregate(keyed, keyed.columns, "count(*) AS n"), "group-rows"
        )
        sizes = aggregate(distinct, [_GROUP], "sum(n) AS size").where(
            f"size >= {min_rows}"
        )
        sizes = materialize(sizes, "group-sizes")

        # The trailing constant provides the total row count, even for groups with no numeric values.
        values = melt(
            lookup_join(keyed, sizes, [_GROUP]).where("size > 0"),
            [*num_cols, "0D"],
            _GROUP,
        )
        group_stats = aggregate(
            summarize_groups(values.where("value IS NOT NULL"), [_GROUP, "place"]),
            [_GROUP],
            f"ceil(max(n_rows) / {ROWS_PER_CHUNK}) AS n_chunks",
            "collect_list(struct(place, n_rows, mean, std, median)) AS figures",
        )
        chunk_id = (
            f"pmod(xxhash64({', '.join(keyed.columns)}), ceil(size / {ROWS_PER_CHUNK}))"
        )
        chunks = with_columns(
            lookup_join(distinct, sizes, [_GROUP]).where("size > 0"),
            {"chunk": chunk_id},
        )
        replicated_stats = group_stats.selectExpr(
            "*", "explode(sequence(0, n_chunks - 1)) AS chunk"
        )
        key_ddl = f"{_GROUP} {dict(rows.dtypes)[group]}"
        partial_sums = (
            chunks.groupBy(_GROUP, "chunk")
            .cogroup(replicated_stats.groupBy(_GROUP, "chunk"))
            .applyInPandas(
                lambda a, b: _sum_chunk_products(a, b, num_cols, cat_cols),
                f"{key_ddl}, {_SUMS_SCHEMA}",
            )
        )
        table = (
            partial_sums.groupBy(_GROUP)
            .cogroup(group_stats.groupBy(_GROUP))
            .applyInPandas(
                lambda a, b: _solve(a, b, num_cols, cat_cols, alpha),
                f"{key_ddl}, {_MODEL_SCHEMA}",
            )
        )
        return GroupModels(
            group, list(numerical), list(categorical), materialize(table, "groups")
        )

    def predict(self, rows: DataFrame, output: str, n_samples: str) -> DataFrame:
        """Add each row's prediction and its model's training row count, or NULL if it has no model."""
        require_columns(
            rows, [self.group, *self.numerical, *self.categorical], "group or feature"
        )
        terms = ["__model.intercept"]
        for i, name in enumerate(self.numerical):
            params = f"__model.numerical[{i}]"
            scaled = f"(coalesce({number(name)}, {params}.fill) - {params}.center) / {params}.divisor"
            terms.append(f"coalesce({params}.weight * {scaled}, 0)")
        for i, name in enumerate(self.categorical):
            params = f"__model.categorical[{i}]"
            slot = f"array_position({params}.values, coalesce(string({quote(name)}), {params}.mode))"
            terms.append(f"coalesce(get({params}.weights, int({slot}) - 1), 0)")
        models = self.table.selectExpr(
            f"{_GROUP} AS {quote(self.group)}", "struct(*) AS __model"
        )
        output_cols = {output: chain("+", terms), n_samples: "__model.n_samples"}
        return with_columns(lookup_join(rows, models, [self.group]), output_cols).drop(
            "__model"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the models to ``path``, overwriting any group models already there."""
        folder = ArtifactFolder(spark, path)
        folder.publish(
            GROUP_MODELS_DOCUMENT,
            {**vars(self), "table": folder.put_table("groups", self.table)},
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> "GroupModels":
        """Load saved models; no training data is needed."""
        folder = ArtifactFolder(spark, path)
        document = folder.get_document(GROUP_MODELS_DOCUMENT)
        return GroupModels(**{**document, "table": folder.get_table(document["table"])})


def _iter_numeric_stats(
    group_stats: pd.DataFrame, numbers: list[str]
) -> Iterator[tuple[str, dict]]:
    stats_by_index = {entry["place"]: entry for entry in group_stats.figures[0]}
    return (
        (name, stats_by_index[i])
        for i, name in enumerate(numbers)
        if i in stats_by_index
    )


def _build_encoding(
    group_stats: pd.DataFrame, numbers: list[str], categories: dict
) -> OpenEncoding:
    medians = {
        name: entry["median"]
        for name, entry in _iter_numeric_stats(group_stats, numbers)
    }
    return OpenEncoding(medians, categories, dict.fromkeys(categories, "string"))


def _sum_chunk_products(
    rows: pd.DataFrame,
    group_stats: pd.DataFrame,
    numbers: list[str],
    cat_cols: list[str],
) -> pd.DataFrame:
    if rows.empty:
        return pd.DataFrame()
    encoding = _build_encoding(
        group_stats, numbers, {c: sorted(rows[c].dropna().unique()) for c in cat_cols}
    )
    columns = [np.ones(len(rows))]
    columns += [
        (rows[name] - median).fillna(0) for name, median in encoding.anchors.items()
    ]
    columns += [rows[name].isna() for name in encoding.anchors]
    for name, values in encoding.categories.items():
        slots = pd.Index(values).get_indexer(rows[name])
        columns += [slots == slot for slot in (*range(len(values)), -1)]
    matrix = np.array([*columns, rows.y], float)
    if not np.isfinite(matrix).all():
        raise ValueError("The label has missing values, or a number is infinite")
    products = (matrix * rows.n.to_numpy()) @ matrix.T
    return pd.DataFrame(
        [(rows[_GROUP][0], list(encoding.categories.values()), products.ravel())]
    )


def _solve(
    partial_sums: pd.DataFrame,
    group_stats: pd.DataFrame,
    numbers: list[str],
    cat_cols: list[str],
    alpha: float,
) -> pd.DataFrame:
    merged_vocabs = (
        sorted(set().union(*vocabs)) for vocabs in zip(*partial_sums.vocabularies)
    )
    encoding = _build_encoding(group_stats, numbers, dict(zip(cat_cols, merged_vocabs)))
    products = np.zeros([encoding.design.width + 2] * 2)
    for chunk_vocabs, chunk_products in zip(
        partial_sums.vocabularies, partial_sums.products
    ):
        chunk_encoding = _build_encoding(
            group_stats, numbers, dict(zip(cat_cols, chunk_vocabs))
        )
        indices = [0, *(1 + index for index in chunk_encoding.places_in(encoding)), -1]
        products[np.ix_(indices, indices)] += chunk_products.reshape(len(indices), -1)

    n_rows = int(products[0, 0])
    statistics = TableStatistics({}, {})
    for name, entry in _iter_numeric_stats(group_stats, numbers):
        n = entry["n_rows"]
        std = np.nan_to_num(entry["std"] or 0.0)
        median = entry["median"]
        # Placeholder bounds are enough here: all that matters is whether min equals max.
        sum_squares = std**2 * (n - 1)
        bounds = (median - std, median + std)
        summary = Summary(n, n_rows - n, entry["mean"], sum_squares, *bounds)
        statistics.numerical[name] = NumericStatistics(summary, median)
    for (name, values), start in zip(
        encoding.categories.items(), encoding.design.block_starts
    ):
        if values:
            counts = dict(zip(values, products[0, 1 + start :]))
            statistics.categorical[name] = Vocabulary.from_tally(name, "string", counts)
    features = Preprocessor().from_statistics(statistics, {})
    moments = Moments.from_products(products, encoding.design).mapped(
        *encoding.map_to(features)
    )
    fitted = LinearLearner(alpha).solve(moments)

    numeric_weights, *blocks = np.split(fitted.weights, features.block_starts)
    feature_params = {
        f.column: {
            "fill": f.fill,
            "center": f.center,
            "divisor": f.divisor,
            "weight": weight,
        }
        for f, weight in zip(features.numerical, numeric_weights)
    }
    for vocab, weights in zip(features.categorical, blocks):
        feature_params[vocab.column] = {
            "mode": vocab.mode,
            "values": list(vocab.values),
            "weights": weights,
        }
    params_by_type = (
        [feature_params.get(name) for name in names] for names in (numbers, cat_cols)
    )
    return pd.DataFrame(
        [(partial_sums[_GROUP][0], n_rows, fitted.intercept, *params_by_type)]
    )
