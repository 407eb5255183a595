"""DuckDB reference SQL for the exact queries in :mod:`foldwise.exams.features`."""

from collections.abc import Callable, Sequence

from foldwise.exams.tables import (
    CATEGORICAL,
    NUMERICAL,
    RESPONSE_FEATURES,
    SCHOOL_COLUMN,
)
from foldwise.exams.tables_sql import (
    FOLD_HASH,
    most_frequent,
    known,
    comma_join,
    union_all,
)


def _median(name: str, table: str = "exam_train") -> str:
    return f"(SELECT quantile_cont({known(name)}, 0.5) FROM {table})"


def _mean(name: str) -> str:
    return f"(SELECT avg({known(name)}) FROM exam_train)"


def _scaling_stats(name: str, table: str = "exam_train") -> str:
    return f"""(
        SELECT avg(v) AS center, CASE WHEN min(v) = max(v) THEN 1 ELSE stddev_pop(v) END AS divisor
        FROM (SELECT coalesce({known(name)}, {_median(name, table)}) AS v FROM {table})
    )"""


def _standardized(name: str) -> str:
    center, divisor = (
        f"(SELECT {stat} FROM {_scaling_stats(name)})" for stat in ("center", "divisor")
    )
    return f"(coalesce({known(name)}, {_median(name)}) - {center}) / {divisor}"


def _imputed(fill_value_fn: Callable[[str], str]) -> str:
    columns = comma_join(
        f"coalesce({known(name)}, {fill_value_fn(name)}) AS {name}"
        for name in NUMERICAL
    )
    return f"SELECT id, {columns} FROM exam_test"


def _imputed_category(name: str) -> str:
    return f"coalesce({name}, {most_frequent(name)})"


def _vocabulary(name: str, table: str = "exam_train") -> str:
    return f"""(
        SELECT v, row_number() OVER (ORDER BY v) - 1 AS slot
        FROM (SELECT DISTINCT {name} AS v FROM {table} WHERE v IS NOT NULL)
    )"""


def _n_indicators(columns: Sequence[str], table: str = "exam_train") -> str:
    counts = " + ".join(f"count(DISTINCT {name})" for name in columns)
    return f"(SELECT {counts} FROM {table})" if columns else "0"


def _feature_catalog(
    table: str, numerical: Sequence[str], categorical: Sequence[str]
) -> str:
    numerical_queries = [
        f"""SELECT {index} AS feature_index, '{name}' AS feature_name, '{name}' AS source_column,
            {_median(name, table)} AS fill_value, center, divisor FROM {_scaling_stats(name, table)}"""
        for index, name in enumerate(numerical)
    ]
    one_hot_queries = [
        f"""SELECT ({len(numerical)} + {_n_indicators(categorical[:index], table)} + slot)::INT,
            '{name}_' || v, '{name}', (v = {most_frequent(name, table)})::DOUBLE, NULL, NULL
            FROM {_vocabulary(name, table)}"""
        for index, name in enumerate(categorical)
    ]
    return union_all([*numerical_queries, *one_hot_queries])


def _feature_matrix(numerical: dict[str, str], categorical: Sequence[str]) -> str:
    numerical_queries = [
        f"""SELECT id, {index} AS feature_index, '{name}' AS feature_name, {expr} AS feature_value
            FROM exam_test"""
        for index, (name, expr) in enumerate(numerical.items())
    ]
    one_hot_queries = [
        f"""SELECT id, ({len(numerical)} + {_n_indicators(categorical[:index])} + slot)::INT,
            '{name}_' || v, 1
            FROM (SELECT id, {_imputed_category(name)} AS v FROM exam_test)
            JOIN {_vocabulary(name)} USING (v)"""
        for index, name in enumerate(categorical)
    ]
    return union_all([*numerical_queries, *one_hot_queries])


IMPUTE_MEAN = _imputed(_mean)
IMPUTE_MEDIAN = _imputed(_median)
IMPUTE_MODE = _imputed(lambda name: most_frequent(known(name)))
IMPUTE_CONSTANT = _imputed(lambda name: "0")

IMPUTE_CATEGORY = f"""
SELECT id, {comma_join(f"{_imputed_category(name)} AS {name}" for name in CATEGORICAL)} FROM exam_test
"""

_STANDARDIZED = comma_join(f"{_standardized(name)} AS {name}" for name in NUMERICAL)

STANDARDIZE = union_all(
    f"SELECT '{dataset}' AS dataset, id, {_STANDARDIZED} FROM exam_{dataset}"
    for dataset in ("train", "test")
)

_CATEGORY_INDICES = comma_join(
    f"(SELECT slot::INT FROM {_vocabulary(name)} WHERE v = filled.{name}) AS {name}_slot"
    for name in CATEGORICAL
)

ONE_HOT = f"""
SELECT id, {_CATEGORY_INDICES}, {_n_indicators(CATEGORICAL)}::INT AS n_indicators
FROM ({IMPUTE_CATEGORY}) AS filled
"""

ONE_HOT_SCHOOLS = f"""
SELECT id, v AS school_id, slot, {_n_indicators([SCHOOL_COLUMN])} AS n_indicators
FROM (SELECT id, {_imputed_category(SCHOOL_COLUMN)} AS v FROM exam_test) LEFT JOIN {_vocabulary(SCHOOL_COLUMN)} USING (v)
"""

FIT_PREPROCESSOR = _feature_catalog("exam_train", NUMERICAL, CATEGORICAL)

_FIRST_CATEGORICAL_INDEX = RESPONSE_FEATURES.index("home_region")

FIT_PREPROCESSOR_WIDE = _feature_catalog(
    "survey_responses",
    RESPONSE_FEATURES[:_FIRST_CATEGORICAL_INDEX],
    RESPONSE_FEATURES[_FIRST_CATEGORICAL_INDEX:],
)

FEATURE_MATRIX = _feature_matrix(
    {name: _standardized(name) for name in NUMERICAL}, CATEGORICAL
)

FEATURE_MATRIX_LISTED = _feature_matrix(
    {
        name: f"coalesce({known(name)}, {_mean(name)})"
        for name in ("sleep_hours", "study_hours")
    },
    ("course", "age"),
)

TARGET_ENCODE = """
SELECT id, coalesce(n, 0) AS school_rows,
    (coalesce(total, 0) + 10 * (SELECT avg(exam_score) FROM exam_train)) / (school_rows + 10)
        AS school_encoded
FROM exam_test LEFT JOIN (
    SELECT school_id, count(*) AS n, sum(exam_score) AS total FROM exam_train GROUP BY school_id
) USING (school_id)
"""

TARGET_ENCODE_OUT_OF_FOLD = union_all(f"""
    WITH others AS (SELECT * FROM exam_train WHERE {FOLD_HASH} % 5 + 1 <> {fold})
    SELECT id, {fold} AS fold, coalesce(n, 0) AS school_rows,
        (coalesce(total, 0) + 10 * (SELECT avg(exam_score) FROM others)) / (school_rows + 10)
            AS school_encoded
    FROM exam_train LEFT JOIN (
        SELECT school_id, count(*) AS n, sum(exam_score) AS total FROM others GROUP BY school_id
    ) USING (school_id)
    WHERE {FOLD_HASH} % 5 + 1 = {fold}
    """ for fold in range(1, 6))
