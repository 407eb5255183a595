"""DuckDB reference SQL for the holdout split in :mod:`foldwise.exams.evaluation`."""

from foldwise.exams.tables_sql import FOLD_HASH

HOLDOUT_SPLIT = f"""
SELECT id, IF({FOLD_HASH} % 5 = 0, 'validation', 'train') AS split_name, exam_score
FROM exam_train
"""
