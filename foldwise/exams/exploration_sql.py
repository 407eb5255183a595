"""DuckDB reference SQL for the queries in :mod:`foldwise.exams.exploration`."""

from foldwise.exams.tables import (
    CATEGORICAL,
    FEATURES,
    NUMERICAL,
    SCHOOL_COLUMN,
    SCORE_COLUMN,
)
from foldwise.exams.tables_sql import known, union_all

TARGET_DISTRIBUTION = """
SELECT (5 * floor(exam_score / 5))::BIGINT AS bin_start, count(*) AS n_rows,
    n_rows / sum(n_rows) OVER () AS row_share,
    sum(n_rows) OVER (ORDER BY bin_start) / sum(n_rows) OVER () AS cumulative_share
FROM exam_train GROUP BY bin_start
"""

NUMERIC_SUMMARY = union_all(
    f"""
    SELECT '{dataset}' AS dataset, '{name}' AS column_name, count(v) AS n_values,
        count(*) - count(v) AS n_missing, avg(v) AS mean_value, stddev_samp(v) AS std_value,
        min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
        quantile_cont(v, 0.75) AS p75, max(v) AS max_value
    FROM (SELECT {known(name)} AS v FROM exam_{dataset})
    """
    for dataset, columns in (("train", (*NUMERICAL, SCORE_COLUMN)), ("test", NUMERICAL))
    for name in columns
)

CATEGORY_FREQUENCIES = union_all(f"""
    SELECT '{name}' AS column_name, category,
        count(*) FILTER (in_train) AS n_train, count(*) FILTER (NOT in_train) AS n_test,
        n_train / nullif(sum(n_train) OVER (), 0) AS train_share,
        n_test / nullif(sum(n_test) OVER (), 0) AS test_share
    FROM (
        SELECT {name} AS category, true AS in_train FROM exam_train
        UNION ALL SELECT {name}, false FROM exam_test
    ) GROUP BY category
    """ for name in CATEGORICAL)

UNSEEN_CATEGORIES = union_all(f"""
    SELECT '{name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS n_unseen_rows,
        count(*) AS n_unseen_values, first(v ORDER BY n DESC, v) AS top_unseen
    FROM (
        SELECT {name}::VARCHAR AS v, count(*) AS n
        FROM exam_test ANTI JOIN exam_train USING ({name}) WHERE {name} IS NOT NULL GROUP BY v
    )
    """ for name in (*CATEGORICAL, SCHOOL_COLUMN))

_MISSING_FLAGS = " || ".join(
    f"({known(name) if name in NUMERICAL else name} IS NULL)::INT::VARCHAR"
    for name in FEATURES
)

MISSING_PATTERNS = f"""
SELECT gap_pattern, len(replace(gap_pattern, '0', ''))::INT AS n_missing, count(*) AS n_rows,
    n_rows / sum(n_rows) OVER () AS row_share, avg(exam_score) AS mean_score
FROM (SELECT {_MISSING_FLAGS} AS gap_pattern, exam_score FROM exam_train) GROUP BY gap_pattern
"""

TARGET_BY_CATEGORY = union_all(f"""
    SELECT '{name}' AS column_name, {name} AS category, count(*) AS n_rows,
        avg(exam_score) AS mean_score, stddev_samp(exam_score) AS std_score,
        quantile_cont(exam_score, 0.5) AS median_score
    FROM exam_train GROUP BY category
    """ for name in CATEGORICAL)

TARGET_BY_NUMERIC_BIN = union_all(f"""
    SELECT '{name}' AS column_name, decile::INT AS decile, count(*) AS n_rows,
        min(v) AS min_value, max(v) AS max_value, avg(exam_score) AS mean_score
    FROM (
        SELECT *, CASE WHEN v IS NULL THEN 0
            ELSE 1 + 10 * (rank() OVER (ORDER BY v NULLS LAST) - 1) // count(v) OVER ()
            END AS decile
        FROM (SELECT {known(name)} AS v, exam_score FROM exam_train)
    ) GROUP BY decile
    """ for name in NUMERICAL)
