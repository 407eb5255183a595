"""Categorical vocabularies: the sorted distinct training values of a column, and their mode.

Small vocabularies are inlined in the query plan, so encoding needs no join. Large ones, such as
those of ID-like columns, remain DataFrames and are never collected to the driver.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame

from foldwise.errors import NoTrainingValueError
from foldwise.frames import aggregate, melt, with_columns
from foldwise.functions.sql import INTEGER_TYPES, literal, literals, quote, nan_to_null
from foldwise.operators.lookup import lookup_join
from foldwise.operators.ranking import with_running_total
from foldwise.sources.storage import ArtifactFolder

MAX_INLINE_CATEGORIES = 256

_NUMERIC_TYPES = (*INTEGER_TYPES, "float", "double", "decimal")
_KEY = "__category"


def category_sql(column: str, data_type: str) -> str:
    """Build SQL for a row's category given the column's training type, or NULL if missing."""
    return (
        f"string({quote(column)})"
        if data_type == "string"
        else nan_to_null(column, data_type)
    )


def category_index_sql(
    category_expr: str, values: Sequence[str], data_type: str
) -> str:
    """Build SQL for a category's zero-based index in ``values``, or -1 if not found."""
    values_sql = f"CAST(array({literals(values)}) AS ARRAY<{data_type}>)"
    return f"int(array_position({values_sql}, {category_expr})) - 1"


@dataclass(frozen=True)
class Vocabulary:
    """A column's categories, sorted numerically for numeric types and by code point otherwise.

    Exactly one of ``values`` (as strings) and ``table`` (``value``, ``slot``) is set.
    """

    column: str
    data_type: str
    mode: str
    size: int
    values: tuple[str, ...] | None = None
    table: DataFrame | None = None

    @staticmethod
    def from_tally(
        column: str, data_type: str, value_counts: Mapping[str, int]
    ) -> "Vocabulary":
        """Build an inline vocabulary from per-value row counts."""
        if not value_counts:
            raise NoTrainingValueError(column)
        is_numeric = data_type.partition("(")[0] in _NUMERIC_TYPES
        values = tuple(sorted(value_counts, key=Decimal if is_numeric else None))
        return Vocabulary(
            column, data_type, max(values, key=value_counts.get), len(values), values
        )

    @staticmethod
    def from_rows(df: DataFrame, column: str) -> "Vocabulary":
        """Build a table-backed vocabulary from a column of any cardinality."""
        data_type = dict(df.dtypes)[column]
        values_df = df.selectExpr(f"{nan_to_null(column, data_type)} AS value").dropna()
        return Vocabulary.from_counts(
            column, aggregate(values_df, ["value"], "count(*) AS n")
        )

    @staticmethod
    def from_counts(column: str, counts_df: DataFrame) -> "Vocabulary":
        """Build a table-backed vocabulary from a DataFrame of ``value`` and row count ``n``."""
        data_type = dict(counts_df.dtypes)["value"]
        ranked_df = with_running_total(counts_df, "value", "1", "rank")
        size, mode = ranked_df.selectExpr(
            "count(*)", "string(min(struct(-n, value)).value)"
        ).first()
        if not size:
            raise NoTrainingValueError(column)
        lookup_df = ranked_df.selectExpr("value", "rank - 1 AS slot")
        return Vocabulary(column, data_type, mode, size, table=lookup_df)

    @property
    def is_listed(self) -> bool:
        """Whether the values are stored inline rather than in a table."""
        return self.values is not None

    @property
    def filled(self) -> str:
        """SQL for a row's category, with missing values imputed with the mode."""
        mode_sql = f"CAST({literal(self.mode)} AS {self.data_type})"
        return f"coalesce({category_sql(self.column, self.data_type)}, {mode_sql})"

    @property
    def slot(self) -> str:
        """SQL for a row's index in an inline vocabulary, or -1 for an unseen category."""
        return category_index_sql(self.filled, self.values, self.data_type)

    def attach(
        self, df: DataFrame, lookup_df: DataFrame, column: str, output_col: str
    ) -> DataFrame:
        """Add ``column`` from ``lookup_df`` by joining each row's imputed category to ``value``."""
        keyed_df = lookup_df.selectExpr(
            f"value AS {_KEY}", f"{column} AS {quote(output_col)}"
        )
        return lookup_join(
            with_columns(df, {_KEY: self.filled}), keyed_df, [_KEY]
        ).drop(_KEY)

    def with_slot(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's one-hot index, or NULL for an unseen category."""
        if self.is_listed:
            return with_columns(df, {output_col: f"nullif({self.slot}, -1)"})
        return self.attach(df, self.table, "slot", output_col)

    def to_document(self, folder: ArtifactFolder) -> dict:
        """Serialize to a JSON-compatible dict, writing the table, if any, to ``folder``."""
        table_ref = (
            None if self.is_listed else folder.put_table("vocabulary", self.table)
        )
        return {**vars(self), "table": table_ref}

    @staticmethod
    def from_document(document: dict, folder: ArtifactFolder) -> "Vocabulary":
        """Load a vocabulary serialized by :meth:`to_document`."""
        if document["table"]:
            return Vocabulary(
                **{**document, "table": folder.get_table(document["table"])}
            )
        return Vocabulary(**{**document, "values": tuple(document["values"])})


def count_categories(
    df: DataFrame, column_types: Mapping[str, str], group_expr: str = "0"
) -> dict[str, dict[int, Counter]]:
    """Count rows by column, group and value in a single pass.

    At most ``MAX_INLINE_CATEGORIES + 1`` values are collected per column and group. A counter of
    that size may be truncated, so the caller should fall back to :meth:`Vocabulary.from_rows`.
    """
    if not column_types:
        return {}
    string_exprs = [
        f"string({nan_to_null(name, data_type)})"
        for name, data_type in column_types.items()
    ]
    values_df = melt(df, string_exprs, f"{group_expr} AS part").filter(
        "value IS NOT NULL"
    )
    counts_df = (
        aggregate(values_df, ["place", "part", "value"], "count(*) AS n")
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY place, part ORDER BY value) AS rank"
        )
        .filter(f"rank <= {MAX_INLINE_CATEGORIES + 1}")
    )
    value_counts = [defaultdict(Counter) for _ in column_types]
    for column_index, group_id, value, n, _ in counts_df.collect():
        value_counts[column_index][group_id][value] = n
    return dict(zip(column_types, value_counts))
