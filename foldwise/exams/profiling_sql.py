"""DuckDB reference SQL for the non-approximate queries in :mod:`foldwise.exams.profiling`."""

from foldwise.exams.tables import GRADE_COLUMN, RESPONSE_FEATURES
from foldwise.exams.tables_sql import known, comma_join

_NUMERIC_TYPE = "'TINYINT|SMALLINT|INTEGER|BIGINT|FLOAT|DOUBLE|DECIMAL.*'"
_NUMERICAL_COLUMNS = (
    *RESPONSE_FEATURES[: RESPONSE_FEATURES.index("q24") + 1],
    "retired_score",
    GRADE_COLUMN,
)

_COLUMN_COUNTS_CTE = """
WITH cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM survey_responses)
    ON COLUMNS(*) INTO NAME name VALUE v
), counted AS (
    SELECT column_name, column_type, (SELECT count(*) FROM survey_responses) AS n_rows,
        count(v) AS n_values, count(DISTINCT v) AS n_distinct
    FROM (DESCRIBE survey_responses) LEFT JOIN cells
        ON name = column_name AND NOT (column_type IN ('FLOAT', 'DOUBLE') AND v LIKE '%nan')
    GROUP BY column_name, column_type
)
"""

EMPTY_COLUMNS = f"""{_COLUMN_COUNTS_CTE}
SELECT column_name, n_rows FROM counted WHERE n_values = 0
"""

MISSING_PERCENT = f"""{_COLUMN_COUNTS_CTE}
SELECT column_name, round_even(10000 * (n_rows - n_values) / n_rows, 0) / 100 AS missing_percent
FROM counted WHERE n_rows > 0 AND missing_percent > 0
"""

SELECT_BY_TYPE = f"""{_COLUMN_COUNTS_CTE}
SELECT column_name,
    CASE WHEN column_name = 'response_id' THEN 'id'
        WHEN column_name = '{GRADE_COLUMN}' THEN 'target'
        WHEN regexp_full_match(column_type, {_NUMERIC_TYPE}) THEN 'numerical'
        WHEN column_type = 'VARCHAR' THEN 'categorical' ELSE 'ignored' END AS column_role,
    CASE column_role WHEN 'numerical' THEN least(n_values, 1)
        WHEN 'categorical' THEN n_distinct ELSE 0 END AS n_outputs
FROM counted
"""

_NAMED_VALUES = comma_join(
    f"{{'name': '{name}', 'v': {known(name)}}}" for name in _NUMERICAL_COLUMNS
)

FEATURE_CORRELATIONS = f"""
WITH measured AS (SELECT [{_NAMED_VALUES}] AS entries FROM survey_responses),
    firsts AS (SELECT unnest(entries) AS a, entries FROM measured),
    pairs AS (SELECT a, unnest(entries) AS b FROM firsts)
SELECT a.name AS column_a, b.name AS column_b, count(a.v + b.v) AS n_pairs,
    CASE WHEN min(a.v + 0 * b.v) < max(a.v + 0 * b.v) AND min(b.v + 0 * a.v) < max(b.v + 0 * a.v)
        THEN corr(a.v, b.v) END AS correlation
FROM pairs WHERE a.name < b.name GROUP BY a.name, b.name
"""
