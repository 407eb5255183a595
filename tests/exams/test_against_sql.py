"""Check that each query expressible in plain SQL matches its reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from foldwise.exams import (
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    forecasts,
    forecasts_sql,
    loading,
    loading_sql,
    profiling,
    profiling_sql,
    streams,
    streams_sql,
)
from tests.support import as_rows, assert_rows_equal, run_sql

SQL_BY_QUERY = {
    loading.parquet_scan: loading_sql.PARQUET_SCAN,
    loading.select_features: loading_sql.SELECT_FEATURES,
    loading.required_columns: loading_sql.REQUIRED_COLUMNS,
    loading.csv_type_inference: loading_sql.CSV_TYPE_INFERENCE,
    loading.csv_type_check: loading_sql.CSV_TYPE_CHECK,
    loading.csv_scan: loading_sql.CSV_SCAN,
    profiling.empty_columns: profiling_sql.EMPTY_COLUMNS,
    profiling.missing_percent: profiling_sql.MISSING_PERCENT,
    profiling.select_by_type: profiling_sql.SELECT_BY_TYPE,
    profiling.feature_correlations: profiling_sql.FEATURE_CORRELATIONS,
    exploration.target_distribution: exploration_sql.TARGET_DISTRIBUTION,
    exploration.numeric_summary: exploration_sql.NUMERIC_SUMMARY,
    exploration.category_frequencies: exploration_sql.CATEGORY_FREQUENCIES,
    exploration.unseen_categories: exploration_sql.UNSEEN_CATEGORIES,
    exploration.missing_patterns: exploration_sql.MISSING_PATTERNS,
    exploration.target_by_category: exploration_sql.TARGET_BY_CATEGORY,
    exploration.target_by_numeric_bin: exploration_sql.TARGET_BY_NUMERIC_BIN,
    features.impute_mean: features_sql.IMPUTE_MEAN,
    features.impute_median: features_sql.IMPUTE_MEDIAN,
    features.impute_mode: features_sql.IMPUTE_MODE,
    features.impute_constant: features_sql.IMPUTE_CONSTANT,
    features.impute_category: features_sql.IMPUTE_CATEGORY,
    features.standardize: features_sql.STANDARDIZE,
    features.one_hot: features_sql.ONE_HOT,
    features.one_hot_schools: features_sql.ONE_HOT_SCHOOLS,
    features.fit_preprocessor: features_sql.FIT_PREPROCESSOR,
    features.fit_preprocessor_wide: features_sql.FIT_PREPROCESSOR_WIDE,
    features.feature_matrix: features_sql.FEATURE_MATRIX,
    features.feature_matrix_listed: features_sql.FEATURE_MATRIX_LISTED,
    features.target_encode: features_sql.TARGET_ENCODE,
    features.target_encode_out_of_fold: features_sql.TARGET_ENCODE_OUT_OF_FOLD,
    evaluation.holdout_split: evaluation_sql.HOLDOUT_SPLIT,
    forecasts.evaluate_forecasts: forecasts_sql.EVALUATE_FORECASTS,
    forecasts.prediction_stats: forecasts_sql.PREDICTION_STATS,
    streams.stream_input_quality: streams_sql.STREAM_INPUT_QUALITY,
    streams.stream_evaluate: streams_sql.STREAM_EVALUATE,
}


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Return a future of (columns, rows) for each query.

    The queries run concurrently because a single query leaves most cores idle.
    """

    def run_query(query):
        result = query(spark, data_dir)
        return result.columns, as_rows(result)

    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(run_query, query) for query in SQL_BY_QUERY}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, data_dir, query):
    columns, rows = results[query].result()
    expected_columns, expected_rows = run_sql(data_dir, SQL_BY_QUERY[query])
    assert expected_rows
    assert columns == expected_columns
    assert_rows_equal(rows, expected_rows)
