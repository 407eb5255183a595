"""Feature transformations fitted on training data and applicable to any DataFrame.

Fill values, scaling parameters and small vocabularies are inlined in the query plan as literals.
Encoding is therefore a single code-generated projection with no shuffle or Python UDFs, and works
on both batch and streaming DataFrames.
"""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.frames import require_columns, union, with_columns
from foldwise.functions.sql import array, literal, number, quote
from foldwise.operators.features.design import DesignMatrix
from foldwise.operators.features.target_encoding import TargetEncoding
from foldwise.operators.features.vocabulary import Vocabulary
from foldwise.runtime import collect_via_arrow, local_table
from foldwise.sources.storage import ArtifactFolder

FEATURES_DOCUMENT = "features.json"
MAX_DENSE_VECTOR_SIZE = 128
MAX_SPARSE_VECTOR_SIZE = 2**20

_CATALOG_SCHEMA = (
    "feature_index int, feature_name string, source_column string,"
    " fill_value double, center double, divisor double"
)


def impute_numeric_columns(
    df: DataFrame, fill_values: Mapping[str, float]
) -> DataFrame:
    """Cast the given columns to double and replace NULLs and NaNs with their fill values."""
    return with_columns(
        df, {name: _impute_sql(name, value) for name, value in fill_values.items()}
    )


def _impute_sql(column: str, fill_value: float, data_type: str | None = None) -> str:
    return f"coalesce({number(column, data_type)}, {literal(float(fill_value))})"


@dataclass(frozen=True)
class NumericalFeature:
    """A numeric column's fill value, and post-imputation mean and population standard deviation."""

    column: str
    fill: float
    mean: float
    deviation: float
    scaled: bool

    @property
    def center(self) -> float:
        """The offset subtracted from the imputed value."""
        return self.mean if self.scaled else 0.0

    @property
    def divisor(self) -> float:
        """The divisor that scales the centered value; 1 for a constant column."""
        return self.deviation if self.scaled and self.deviation else 1.0

    def sql(self, data_type: str | None = None) -> str:
        """Return SQL that imputes and optionally scales a column stored as ``data_type``."""
        imputed_expr = _impute_sql(self.column, self.fill, data_type)
        if not self.scaled:
            return imputed_expr
        return (
            f"(({imputed_expr} - {literal(self.center)}) * {literal(1 / self.divisor)})"
        )


@dataclass(frozen=True)
class FittedFeatures:
    """Transforms raw rows into model input.

    Features are indexed in this order: numerical features, their squares and pairwise products if
    ``interactions`` is enabled, target encodings, and each categorical column's one-hot block.
    ``derived`` maps new column names to SQL expressions over the raw columns, and
    ``input_types`` maps the required raw columns to their data types.
    """

    input_types: Mapping[str, str]
    numerical: Sequence[NumericalFeature] = ()
    categorical: Sequence[Vocabulary] = ()
    derived: Mapping[str, str] = field(default_factory=dict)
    interactions: bool = False
    target_encodings: Sequence[TargetEncoding] = ()

    @property
    def listed(self) -> list[Vocabulary]:
        """The vocabularies small enough to be inlined and included in :attr:`design`."""
        return [vocab for vocab in self.categorical if vocab.is_listed]

    @property
    def tabled(self) -> list[Vocabulary]:
        """The vocabularies stored as lookup tables."""
        return [vocab for vocab in self.categorical if not vocab.is_listed]

    @property
    def width(self) -> int:
        """The number of encoded features."""
        return self.design.width + sum(vocab.size for vocab in self.tabled)

    @property
    def block_starts(self) -> list[int]:
        """The starting feature index of each categorical column's one-hot block."""
        sizes = [vocab.size for vocab in self.categorical]
        return list(itertools.accumulate(sizes, initial=len(self.design.numbers)))[:-1]

    @property
    def _pairs(self) -> list[tuple[int, int]]:
        indices = range(len(self.numerical)) if self.interactions else ()
        return list(itertools.combinations_with_replacement(indices, 2))

    @property
    def design(self) -> DesignMatrix:
        """The design matrix columns added by :meth:`encode`."""
        means = [feature.mean - feature.center for feature in self.numerical]
        centers = [
            *means,
            *(means[a] * means[b] for a, b in self._pairs),
            *(encoding.overall_mean or 0.0 for encoding in self.target_encodings),
        ]
        return DesignMatrix(
            numbers=[f"__number{index}" for index in range(len(centers))],
            centers=centers,
            slots=[f"__slot{index}" for index in range(len(self.listed))],
            sizes=[vocab.size for vocab in self.listed],
        )

    def derive(self, df: DataFrame) -> DataFrame:
        """Validate that the required raw columns exist and add the derived columns."""
        require_columns(df, self.input_types, "feature")
        return with_columns(df, self.derived)

    def clean(self, df: DataFrame) -> DataFrame:
        """Impute and optionally scale feature columns in place, without encoding categories."""
        exprs = {feature.column: feature.sql() for feature in self.numerical}
        exprs.update({vocab.column: vocab.filled for vocab in self.categorical})
        return with_columns(self.derive(df), exprs)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the :attr:`design` columns, keeping the raw columns."""
        design, dtypes = self.design, dict(df.dtypes)
        numeric_exprs = [
            feature.sql(dtypes.get(feature.column)) for feature in self.numerical
        ]
        numeric_exprs += [
            f"{numeric_exprs[a]} * {numeric_exprs[b]}" for a, b in self._pairs
        ]
        index_exprs = [vocab.slot for vocab in self.listed]
        new_columns = dict(
            [*zip(design.numbers, numeric_exprs), *zip(design.slots, index_exprs)]
        )
        encoded_df = with_columns(self.derive(df), new_columns)
        for name, encoding in zip(
            design.numbers[len(numeric_exprs) :], self.target_encodings
        ):
            encoded_df = encoding.encode(encoded_df, name)
        return encoded_df

    def without_encoding(self, encoded_df: DataFrame) -> DataFrame:
        """Drop the intermediate columns added by :meth:`encode`."""
        return encoded_df.drop(*self.design.numbers, *self.design.slots)

    def _with_all_slots(self, encoded_df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the encoded DataFrame and SQL for each category index (NULL if unseen)."""
        inline_cols = iter(self.design.slots)
        index_exprs = []
        for index, vocab in enumerate(self.categorical):
            if vocab.is_listed:
                index_exprs.append(f"nullif({next(inline_cols)}, -1)")
            else:
                index_exprs.append(f"__found{index}")
                encoded_df = vocab.with_slot(encoded_df, index_exprs[-1])
        return encoded_df, index_exprs

    def with_compact_columns(
        self, encoded_df: DataFrame
    ) -> tuple[DataFrame, list[str]]:
        """Return the DataFrame and SQL for numeric features and category indices (-1 if unseen)."""
        df, index_exprs = self._with_all_slots(encoded_df)
        columns = list(self.design.numbers)
        inline_cols = iter(self.design.slots)
        for index_expr, vocab in zip(index_exprs, self.categorical):
            columns.append(
                next(inline_cols) if vocab.is_listed else f"nvl({index_expr}, -1)"
            )
        return df, columns

    def with_vector(self, encoded_df: DataFrame, output_col: str) -> DataFrame:
        """Add an MLlib feature vector: dense with feature name metadata, or sparse if wide."""
        if self.width <= MAX_DENSE_VECTOR_SIZE and not self.tabled:
            attributes = [
                {"idx": i, "name": name} for i, name in enumerate(self.feature_names())
            ]
            metadata = {
                "ml_attr": {"attrs": {"numeric": attributes}, "num_attrs": self.width}
            }
            vector = array_to_vector(F.expr(array(self.design.spelled_out())))
            return encoded_df.withColumn(output_col, vector).withMetadata(
                output_col, metadata
            )
        if self.width > MAX_SPARSE_VECTOR_SIZE:
            raise ValueError(
                f"{self.width} features are too many for MLlib to hold in a vector; target-encode"
                f" {[vocab.column for vocab in self.tabled]}"
            )
        df, index_exprs = self._with_all_slots(encoded_df)
        index_cols = [f"__code{index}" for index in range(len(index_exprs))]
        one_hot_cols = [f"__block{index}" for index in range(len(index_exprs))]
        for index_col, index_expr, vocab in zip(
            index_cols, index_exprs, self.categorical
        ):
            # Map unseen values to an extra last category, which OneHotEncoder drops.
            nominal_metadata = {
                "ml_attr": {"type": "nominal", "num_vals": vocab.size + 1}
            }
            column = F.expr(f"double(coalesce({index_expr}, {vocab.size}))")
            df = df.select("*", column.alias(index_col, metadata=nominal_metadata))
        if index_cols:
            df = (
                OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
                .fit(df)
                .transform(df)
            )
        assembler = VectorAssembler(
            inputCols=[*self.design.numbers, *one_hot_cols], outputCol=output_col
        )
        return assembler.transform(df).selectExpr(
            *map(quote, [*encoded_df.columns, output_col])
        )

    def with_array(self, encoded_df: DataFrame, output_col: str) -> DataFrame:
        """Add the features as an array of doubles, so Spark can prune unused elements."""
        if self.width <= MAX_DENSE_VECTOR_SIZE and not self.tabled:
            return with_columns(
                encoded_df, {output_col: array(self.design.spelled_out())}
            )
        return self.with_vector(encoded_df, output_col).withColumn(
            output_col, vector_to_array(quote(output_col))
        )

    def transform(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Encode raw rows and add a feature vector for use with any MLlib estimator."""
        return self.without_encoding(self.with_vector(self.encode(df), output_col))

    def table(
        self,
        df: DataFrame,
        leading_cols: Sequence[str] = (),
        trailing_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Select one double column per :meth:`feature_names` entry, between the given columns."""
        encoded_df, index_exprs = self._with_all_slots(self.encode(df))
        blocks = zip(index_exprs, self.categorical)
        indicators = [
            f"double({expr} <=> {i})"
            for expr, vocab in blocks
            for i in range(vocab.size)
        ]
        columns = [
            *map(quote, leading_cols),
            *self.design.numbers,
            *indicators,
            *map(quote, trailing_cols),
        ]
        return encoded_df.selectExpr(*columns).toDF(
            *leading_cols, *self.feature_names(), *trailing_cols
        )

    def matrix(self, df: DataFrame, key_column: str) -> DataFrame:
        """Encode raw rows in long format, with one row per numeric feature or active indicator."""
        encoded_df, index_exprs = self._with_all_slots(self.encode(df))
        entries = [
            (str(index), literal(name), value)
            for (index, name, *_), value in zip(
                self._listed_catalog(), self.design.numbers
            )
        ]
        for vocab, start, index_expr in zip(
            self.categorical, self.block_starts, index_exprs
        ):
            name = f"concat({literal(vocab.column + '_')}, string({vocab.filled}))"
            entries.append((f"int({start} + {index_expr})", name, "1D"))
        structs = array(
            f"struct({index} AS feature_index, {name} AS feature_name, {value} AS feature_value)"
            for index, name, value in entries
        )
        long_df = encoded_df.selectExpr(quote(key_column), f"inline({structs})")
        return long_df.filter("feature_index IS NOT NULL")

    def _listed_catalog(self) -> list[tuple]:
        entries = [
            (f.column, f.column, f.fill, f.center, f.divisor) for f in self.numerical
        ]
        entries += [
            (f"{entries[a][0]}*{entries[b][0]}", *[None] * 4) for a, b in self._pairs
        ]
        entries += [
            (f"{e.column}_encoded", e.column, e.overall_mean, None, None)
            for e in self.target_encodings
        ]
        rows = [(index, *entry) for index, entry in enumerate(entries)]
        for vocab, start in zip(self.categorical, self.block_starts):
            for index, value in enumerate(vocab.values or (), start):
                is_mode = float(value == vocab.mode)
                rows.append(
                    (
                        index,
                        f"{vocab.column}_{value}",
                        vocab.column,
                        is_mode,
                        None,
                        None,
                    )
                )
        return rows

    def feature_names(self) -> list[str]:
        """Return feature names in order. Use :meth:`catalog` to avoid collecting to the driver."""
        if not self.tabled:
            return [name for _, name, *_ in self._listed_catalog()]
        catalog_df = self.catalog(self.tabled[0].table.sparkSession)
        return [
            name
            for _, name in sorted(
                collect_via_arrow(catalog_df.select("feature_index", "feature_name"))
            )
        ]

    def catalog(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature: index, name, source, fill value, center and divisor."""
        dfs = [local_table(spark, self._listed_catalog(), _CATALOG_SCHEMA)]
        dfs += [
            vocab.table.selectExpr(
                f"int({start} + slot) AS feature_index",
                f"concat({literal(vocab.column + '_')}, string(value)) AS feature_name",
                f"{literal(vocab.column)} AS source_column",
                f"double(string(value) = {literal(vocab.mode)}) AS fill_value",
            )
            for vocab, start in zip(self.categorical, self.block_starts)
            if not vocab.is_listed
        ]
        return union(dfs)

    def to_document(self, folder: ArtifactFolder) -> dict:
        """Serialize to a JSON-compatible dict, writing lookup tables to ``folder``."""
        return {
            "input_types": dict(self.input_types),
            "derived": dict(self.derived),
            "interactions": self.interactions,
            "numerical": [vars(feature) for feature in self.numerical],
            "categorical": [vocab.to_document(folder) for vocab in self.categorical],
            "target_encodings": [
                encoding.to_document(folder) for encoding in self.target_encodings
            ],
        }

    @staticmethod
    def from_document(document: dict, folder: ArtifactFolder) -> "FittedFeatures":
        """Deserialize the output of :meth:`to_document`."""
        return FittedFeatures(
            numerical=tuple(
                NumericalFeature(**entry) for entry in document["numerical"]
            ),
            categorical=tuple(
                Vocabulary.from_document(e, folder) for e in document["categorical"]
            ),
            input_types=document["input_types"],
            derived=document["derived"],
            interactions=document["interactions"],
            target_encodings=tuple(
                TargetEncoding.from_document(e, folder)
                for e in document["target_encodings"]
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the features to ``path`` without a model, overwriting any existing features."""
        folder = ArtifactFolder(spark, path)
        folder.publish(FEATURES_DOCUMENT, self.to_document(folder))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FittedFeatures":
        """Load features that were saved alone or with a model."""
        folder = ArtifactFolder(spark, path)
        return FittedFeatures.from_document(
            folder.get_document(FEATURES_DOCUMENT), folder
        )
