"""Column roles, schema validation and data profiling."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Thread

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from foldwise.frames import aggregate, melt, require_columns, union
from foldwise.functions.sql import array, literal_at, field_nan_to_null, quote
from foldwise.runtime import local_table

log = logging.getLogger(__name__)

NUMERICAL = "numerical"
CATEGORICAL = "categorical"
IGNORED = "ignored"
OBSERVATION_WAIT_SECONDS = 30


def infer_feature_kind(field: StructField) -> str:
    """Classify numeric types as numerical, strings as categorical and other types as ignored."""
    if isinstance(field.dataType, NumericType):
        return NUMERICAL
    return CATEGORICAL if isinstance(field.dataType, StringType) else IGNORED


def columns_of_kind(schema: StructType, *kinds: str) -> list[str]:
    """Return the names of the columns of the given feature kinds, in schema order."""
    return [field.name for field in schema if infer_feature_kind(field) in kinds]


@dataclass(frozen=True)
class ColumnRoles:
    """The feature, target and ID columns. Features default to all columns but the target and ID."""

    feature_columns: Sequence[str] | None = None
    target_column: str | None = None
    id_column: str | None = None

    def features_of(self, table: DataFrame) -> list[str]:
        """Return the feature columns in configured order, or in schema order by default."""
        if self.feature_columns:
            return list(self.feature_columns)
        return [
            c for c in table.columns if c not in (self.target_column, self.id_column)
        ]

    def require(self, table: DataFrame, has_target: bool = True) -> None:
        """Raise if configured features are missing, then if the target is. Reads no rows."""
        require_columns(table, self.feature_columns or (), "feature")
        if has_target and self.target_column:
            require_columns(table, [self.target_column], "target")

    def select(self, table: DataFrame) -> DataFrame:
        """Select the ID, features and target, converting NaN to NULL. ID and target are optional."""
        self.require(table, has_target=False)
        fields = {field.name: field for field in table.schema}
        columns = dict.fromkeys(
            [self.id_column, *self.features_of(table), self.target_column]
        )
        return table.selectExpr(
            *[
                f"{field_nan_to_null(fields[name])} AS {quote(name)}"
                for name in columns
                if name in fields
            ]
        )

    def role_of(self, field: StructField) -> str:
        """Return the column's role: ``id``, ``target``, ``ignored`` or its feature kind."""
        if field.name == self.id_column:
            return "id"
        if field.name == self.target_column:
            return "target"
        if self.feature_columns and field.name not in self.feature_columns:
            return IGNORED
        return infer_feature_kind(field)


@dataclass(frozen=True)
class QualityReport:
    """Data quality metrics for one table."""

    n_rows: int
    n_columns: int
    empty_columns: list[str]
    missing_percent: dict[str, float]


def _missing_count_exprs(table: DataFrame) -> list[str]:
    null_counts = array(
        f"count(*) - count({field_nan_to_null(field)})" for field in table.schema
    )
    return ["count(*) AS n_rows", f"{null_counts} AS gaps"]


def profile(table: DataFrame) -> DataFrame:
    """Return one row per column with its type and missing-value count, using one aggregation."""
    names, dtypes = zip(*table.dtypes)
    return (
        table.selectExpr(*_missing_count_exprs(table))
        .selectExpr("n_rows", "posexplode_outer(gaps) AS (column_index, n_missing)")
        .selectExpr(
            f"{literal_at(names, 'column_index')} AS column_name",
            "column_index",
            f"{literal_at(dtypes, 'column_index')} AS data_type",
            "n_missing",
            "n_rows",
            f"{len(names)} AS n_columns",
        )
    )


def missing_percent(table: DataFrame) -> DataFrame:
    """Return the columns whose missing percentage, rounded half-even to 2 decimals, is above 0."""
    percent_expr = (
        "rint(try_divide(n_missing * 10000, n_rows)) / 100 AS missing_percent"
    )
    return (
        profile(table)
        .selectExpr("column_name", percent_expr)
        .filter("missing_percent > 0")
    )


def check_quality(table: DataFrame, name: str = "table") -> QualityReport:
    """Log and return a table's size and missing percentages, warning about all-null columns."""
    return _build_quality_report(
        name, table.columns, *table.selectExpr(*_missing_count_exprs(table)).first()
    )


@contextmanager
def observing_quality(table: DataFrame, name: str) -> Iterator[DataFrame]:
    """Log the :func:`check_quality` metrics, observed while the ``with`` block reads the table."""
    observation = Observation()
    yield table.observe(observation, *map(F.expr, _missing_count_exprs(table)))
    # Metrics arrive in a listener event, which may be dropped under load. Recompute on timeout.
    reporter = Thread(
        target=lambda: _build_quality_report(name, table.columns, **observation.get),
        daemon=True,
    )
    reporter.start()
    reporter.join(OBSERVATION_WAIT_SECONDS)
    if reporter.is_alive():
        check_quality(table, name)


def _build_quality_report(
    name: str, columns: Sequence[str], n_rows: int, gaps: Sequence[int]
) -> QualityReport:
    percents = [round(n_missing * 10000 / max(n_rows, 1)) / 100 for n_missing in gaps]
    report = QualityReport(
        n_rows=n_rows,
        n_columns=len(columns),
        empty_columns=[
            column for column, n_missing in zip(columns, gaps) if n_missing == n_rows
        ],
        missing_percent={
            column: percent for column, percent in zip(columns, percents) if percent
        },
    )
    log.info("%s: %d rows, %d columns", name, report.n_rows, report.n_columns)
    if report.missing_percent:
        log.info("%s: percent missing %s", name, report.missing_percent)
    if report.empty_columns:
        log.warning("%s: no values at all in %s", name, report.empty_columns)
    return report


def validate_and_select(
    table: DataFrame, roles: ColumnRoles, name: str = "table", has_target: bool = True
) -> DataFrame:
    """Validate required columns, log data quality, and select the ID, features and target."""
    roles.require(table, has_target)
    check_quality(table, name)
    return roles.select(table)


def role_report(table: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return each column's role and the exact number of encoded features it would produce."""
    fields = table.schema.fields
    role_names = [roles.role_of(field) for field in fields]
    numerical = [index for index, role in enumerate(role_names) if role == NUMERICAL]
    categorical = [
        index for index, role in enumerate(role_names) if role == CATEGORICAL
    ]

    zero_counts = [(index, 0) for index in range(len(fields))]
    count_dfs = [
        local_table(table.sparkSession, zero_counts, "column_index int, n bigint")
    ]
    if numerical:
        has_values = array(
            f"least(count({field_nan_to_null(fields[index])}), 1)"
            for index in numerical
        )
        flags_df = table.selectExpr(f"posexplode({has_values}) AS (place, n)")
        count_dfs.append(
            flags_df.selectExpr(
                f"{literal_at(numerical, 'place')} AS column_index", "n"
            )
        )
    if categorical:
        melted_df = melt(
            table, [quote(fields[index].name) for index in categorical]
        ).dropna()
        index_expr = literal_at(categorical, "place")
        count_dfs.append(
            melted_df.distinct().selectExpr(f"{index_expr} AS column_index", "1L AS n")
        )
    return aggregate(
        union(count_dfs), ["column_index"], "sum(n) AS n_outputs"
    ).selectExpr(
        f"{literal_at(table.columns, 'column_index')} AS column_name",
        f"{literal_at(role_names, 'column_index')} AS column_role",
        "n_outputs",
    )
