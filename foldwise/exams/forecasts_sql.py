"""DuckDB reference SQL for the exact queries in :mod:`foldwise.exams.forecasts`."""

from foldwise.exams.tables_sql import known

EVALUATE_FORECASTS = f"""
WITH errors AS (
    SELECT forecaster, exam_score - {known("forecast")} AS e,
        CASE WHEN e IS NOT NULL THEN exam_score END AS y
    FROM outside_forecasts LEFT JOIN exam_train USING (id)
)
SELECT forecaster, count(e) AS n_pairs, count(*) - count(e) AS n_skipped,
    sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
    CASE WHEN n_pairs = 1 THEN 'NaN'::DOUBLE
        WHEN min(y) = max(y) THEN (sum(e * e) = 0)::DOUBLE
        ELSE 1 - avg(e * e) / var_pop(y) END AS r2,
    CASE WHEN n_pairs > 0 THEN coalesce(
        avg(abs(e) / greatest(abs(y), 2 ** -52)) FILTER (y <> 0), 'Infinity'::DOUBLE
    ) END AS mape
FROM errors GROUP BY forecaster
"""

PREDICTION_STATS = f"""
SELECT forecaster, count(v) AS n_values, count(*) - count(v) AS n_missing,
    avg(v) AS mean_prediction, stddev_pop(v) AS std_prediction,
    min(v) AS min_prediction, max(v) AS max_prediction
FROM (SELECT forecaster, {known("forecast")} AS v FROM outside_forecasts) GROUP BY forecaster
"""
