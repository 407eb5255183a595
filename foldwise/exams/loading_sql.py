"""DuckDB reference SQL for the queries in :mod:`foldwise.exams.loading`."""

from foldwise.exams.tables import (
    FEATURES,
    GRADE_COLUMN,
    NUMERICAL,
    RESPONSE_FEATURES,
    SCORE_COLUMN,
)
from foldwise.exams.tables_sql import known, comma_join
from foldwise.functions.csv_text import NULL_TOKENS

_FLOAT_COLUMNS = (
    *NUMERICAL[1:],
    "prior_grade",
    "commute_km",
    "screen_hours",
    GRADE_COLUMN,
)
_NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def _string_literals(values: tuple[str, ...]) -> str:
    return comma_join(f"'{value}'" for value in values)


def _nan_to_null(columns: tuple[str, ...]) -> str:
    return comma_join(
        f"{known(name)} AS {name}" if name in _FLOAT_COLUMNS else name
        for name in columns
    )


PARQUET_SCAN = f"""
SELECT 'train' AS dataset, id, {_nan_to_null(FEATURES)}, exam_score FROM exam_train
UNION ALL
SELECT 'test', id, {_nan_to_null(FEATURES)}, NULL FROM exam_test
"""

SELECT_FEATURES = f"""
SELECT response_id, {_nan_to_null((*RESPONSE_FEATURES, GRADE_COLUMN))} FROM survey_responses
"""

_UPLOADS = rf"""
WITH parsed AS (
    SELECT upload_id, coalesce(has_target, true) AS has_target, [
        [
            CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ]
        FOR line IN regexp_split_to_array(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n')
        IF line <> ''
    ] AS lines
    FROM csv_uploads
), files AS (
    SELECT *, coalesce(lines[1], []) AS header,
        list_sort([c FOR c IN [{_string_literals(FEATURES)}] IF NOT list_contains(header, c)]) AS absent,
        has_target AND NOT list_contains(header, '{SCORE_COLUMN}') AS target_missing
    FROM parsed
), headings AS (
    SELECT upload_id, unnest(header) AS column_name, generate_subscripts(header, 1) AS place
    FROM files
), records AS (
    SELECT upload_id, len(header) AS n_columns,
        unnest(lines[2:]) AS fields, generate_subscripts(lines[2:], 1) AS record_no
    FROM files
), cells AS (
    SELECT upload_id, column_name, place, record_no, len(fields) > n_columns AS too_long,
        place = min(place) OVER (PARTITION BY upload_id, column_name) AS counts,
        CASE WHEN fields[place] NOT IN ({_string_literals(NULL_TOKENS)}) THEN fields[place] END AS v,
        regexp_full_match(v, {_NUMBER_PATTERN}) AS is_number,
        regexp_full_match(v, ' *[+-]?[0-9]+ *') AND try_cast(v AS BIGINT) IS NOT NULL AS is_integer
    FROM headings LEFT JOIN records USING (upload_id)
)
"""

REQUIRED_COLUMNS = f"""{_UPLOADS}
SELECT upload_id,
    CASE WHEN len(absent) > 0 THEN 'missing_features'
        WHEN target_missing THEN 'missing_target' ELSE 'ok' END AS verdict,
    coalesce(array_to_string(absent, ','), '') AS missing_features, target_missing
FROM files
"""

CSV_TYPE_INFERENCE = f"""{_UPLOADS}
SELECT upload_id, (place - 1)::INT AS column_index, column_name,
    CASE WHEN count(record_no) = 0 THEN 'text'
        WHEN bool_and(coalesce(is_integer, false)) THEN 'integer'
        WHEN bool_and(coalesce(is_number, true)) THEN 'float'
        WHEN bool_and(coalesce(lower(v) IN ('true', 'false'), false)) THEN 'boolean'
        ELSE 'text' END AS inferred_type,
    count(record_no) AS n_records, count(record_no) - count(v) AS n_missing
FROM cells GROUP BY upload_id, place, column_name
"""

CSV_TYPE_CHECK = f"""{_UPLOADS}
SELECT upload_id, column_name, count(v) AS n_values,
    count(*) FILTER (NOT is_number) AS n_invalid,
    min(record_no) FILTER (NOT is_number) AS first_record_no,
    arg_min(v, record_no) FILTER (NOT is_number) AS first_invalid
FROM cells WHERE counts AND column_name IN ({_string_literals((*NUMERICAL, SCORE_COLUMN))})
GROUP BY upload_id, column_name HAVING n_invalid > 0
"""


def _cast_field(name: str) -> str:
    sql_type = (
        "BIGINT"
        if name == "id"
        else "DOUBLE" if name in (*NUMERICAL, SCORE_COLUMN) else "VARCHAR"
    )
    return f"try_cast(max(v) FILTER (column_name = '{name}') AS {sql_type}) AS {name}"


CSV_SCAN = f"""{_UPLOADS}
SELECT upload_id, record_no, {comma_join(map(_cast_field, ("id", *FEATURES, SCORE_COLUMN)))}
FROM cells
WHERE counts AND record_no IS NOT NULL
    AND upload_id IN (SELECT upload_id FROM files WHERE len(absent) = 0 AND NOT target_missing)
GROUP BY upload_id, record_no
HAVING NOT bool_or(too_long OR v IS NOT NULL AND (
    column_name = 'id' AND NOT is_integer
    OR column_name IN ({_string_literals((*NUMERICAL, SCORE_COLUMN))}) AND NOT is_number
))
"""
