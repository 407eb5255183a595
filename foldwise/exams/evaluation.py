"""Splits, cross-validation and error analysis for the exam and survey models."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from foldwise.exams.tables import (
    EXAM_FOLDS,
    GRADE_COLUMN,
    RESPONSE_FEATURES,
    RESPONSE_FOLDS,
    SCHOOL_COLUMN,
    SCORE_COLUMN,
    STANDARD_PREPROCESSOR,
    build_exam_training_set,
    load,
)
from foldwise.frames import aggregate, union_with_source
from foldwise.functions.metrics import metric_columns
from foldwise.operators.evaluation import cross_validation
from foldwise.operators.features.preprocessor import Preprocessor
from foldwise.operators.models.regressor import Regressor
from foldwise.operators.splitting import balanced_folds, hashed_folds, write_holdout
from foldwise.plans.selection import cross_validate_without_leakage, evaluate_on_holdout
from foldwise.plans.training import filter_labelled_rows
from foldwise.runtime import local_table, unique_shared_path


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row to one of five shuffled folds of exactly balanced size."""
    ids_df = load(spark, data_dir, "exam_train").select("id")
    return balanced_folds(ids_df, ["id"]).assign(ids_df)


def holdout_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training and validation splits, then read back each row's split assignment."""
    holdout_dir = output_dir or unique_shared_path(spark, "holdout")
    splits = write_holdout(load(spark, data_dir, "exam_train"), EXAM_FOLDS, holdout_dir)
    return union_with_source(splits, "split_name").select(
        "id", "split_name", SCORE_COLUMN
    )


def holdout_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation error, fitting features and model on the train split only."""
    preprocessor = replace(STANDARD_PREPROCESSOR, impute_strategy="mean")
    train_df = load(spark, data_dir, "exam_train")
    return evaluate_on_holdout(
        train_df, preprocessor, Regressor("lr"), SCORE_COLUMN, EXAM_FOLDS
    )


def cv_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the least-squares baseline on five folds and return per-fold metrics."""
    training_set = build_exam_training_set(spark, data_dir, folds=EXAM_FOLDS)
    return cross_validation.cross_validate(
        training_set, Regressor("lr"), ["rmse", "mae", "r2"]
    )


def cv_per_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a lightly regularized lasso on ten folds and return all metrics per fold."""
    training_set = build_exam_training_set(
        spark, data_dir, folds=hashed_folds(["id"], 10)
    )
    return cross_validation.cross_validate(training_set, Regressor("lasso", alpha=0.1))


def cv_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's fold scores for every scorer, with their mean, spread and range."""
    training_set = build_exam_training_set(spark, data_dir, folds=EXAM_FOLDS)
    scorings = list(cross_validation.SCORINGS)
    return cross_validation.cross_validation_scores(
        training_set, Regressor("lr"), scorings
    )


def cv_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate ridge on the survey, refitting imputation, scaling and encoding per fold."""
    labelled_df = filter_labelled_rows(
        load(spark, data_dir, "survey_responses"), GRADE_COLUMN
    )
    preprocessor = Preprocessor().with_kinds_detected(labelled_df, RESPONSE_FEATURES)
    scores, fold_features = cross_validate_without_leakage(
        labelled_df,
        preprocessor,
        Regressor("ridge"),
        GRADE_COLUMN,
        RESPONSE_FOLDS,
        ["rmse", "mae", "r2"],
    )
    return local_table(
        spark,
        [
            (s.fold, s.n_rows, f.width, s.rmse, s.mae, s.r2)
            for s, f in zip(scores.rows, fold_features)
        ],
        "fold int, n_rows bigint, n_features int, rmse double, mae double, r2 double",
    )


def _baseline_oof_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    training_set = build_exam_training_set(spark, data_dir, folds=EXAM_FOLDS)
    return cross_validation.out_of_fold_predictions(training_set, Regressor("lr"))


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's out-of-fold prediction for each training row."""
    return _baseline_oof_predictions(spark, data_dir).select(
        "id", "fold", SCORE_COLUMN, "prediction"
    )


def errors_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the baseline's out-of-fold error by school to show where it underperforms."""
    return aggregate(
        _baseline_oof_predictions(spark, data_dir),
        [SCHOOL_COLUMN],
        "count(*) AS n_rows",
        f"avg({SCORE_COLUMN}) AS mean_score",
        "avg(prediction) AS mean_prediction",
        *metric_columns(SCORE_COLUMN, "prediction", ["rmse", "mae"]),
    )
