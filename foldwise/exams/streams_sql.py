"""DuckDB reference SQL for the reports in :mod:`foldwise.exams.streams` that need no model."""

from foldwise.exams.tables import FEATURES, NUMERICAL
from foldwise.exams.tables_sql import known, union_all


def _daily_counts(name: str) -> str:
    train_values = f"(SELECT {name} FROM exam_train WHERE {name} IS NOT NULL)"
    value_expr, is_unseen = (
        (known(name), "false")
        if name in NUMERICAL
        else (name, f"{name} NOT IN {train_values}")
    )
    return f"""
    SELECT queued_at::DATE AS queued_day, '{name}' AS column_name, count(*) AS n_requests,
        count(*) - count({value_expr}) AS n_missing, count(*) FILTER ({is_unseen}) AS n_unseen
    FROM (SELECT DISTINCT * FROM score_requests) GROUP BY queued_day
    """


STREAM_INPUT_QUALITY = union_all(map(_daily_counts, FEATURES))

STREAM_EVALUATE = f"""
SELECT week_start, forecaster, count(*) AS n_pairs, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae
FROM (
    SELECT DISTINCT forecast_id, date_trunc('week', forecast_at)::DATE AS week_start, forecaster,
        exam_score - {known("forecast")} AS e
    FROM outside_forecasts JOIN exam_train USING (id)
) WHERE e IS NOT NULL GROUP BY week_start, forecaster
"""
