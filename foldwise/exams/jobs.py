"""End-to-end runs of the training and scoring jobs."""

import functools
from dataclasses import replace
from typing import Any

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession

from foldwise.exams.loading import STUDENT_UPLOAD_LAYOUT
from foldwise.exams.own_models import BinnedMeanRegressor, Ridge, CorrelationSelector
from foldwise.exams.tables import (
    CATEGORICAL,
    EXAM_FOLDS,
    EXAM_ROLES,
    FEATURES,
    GRADE_COLUMN,
    NUMERICAL,
    RESPONSE_FEATURES,
    RESPONSE_ID,
    SCHOOL_COLUMN,
    SCORE_COLUMN,
    STANDARD_PREPROCESSOR,
    build_exam_training_set,
    load,
    load_train_and_test,
    load_or_fit_baseline,
    table_path,
)
from foldwise.frames import union_with_source
from foldwise.operators.evaluation.measures import evaluate_models
from foldwise.operators.lookup import lookup_join
from foldwise.operators.models.group_models import GroupModels
from foldwise.operators.models.regressor import Model, Regressor
from foldwise.plans.feature_tables import write_feature_tables
from foldwise.plans.retraining import (
    rows_after_merge,
    rows_before_merge,
    fit_current_and_candidate_features,
    retrain_and_select_model,
    upsert_latest_records,
)
from foldwise.plans.scoring import (
    find_mismatched_ids,
    score,
    score_uploads,
    write_predictions,
)
from foldwise.plans.training import prepare_training, train
from foldwise.runtime import (
    run_in_parallel,
    local_table,
    materialize,
    unique_shared_path,
)
from foldwise.sources.storage import read_json, overwrite_table
from foldwise.sources.uploads import load_uploads

HEADLINE_METRICS = ("rmse", "mae", "r2")
# For runs that only need the model: a linear fit yields these two metrics without an extra pass.
FIT_ONLY = {
    "training": {"cross_validate": False},
    "evaluation": {"metrics": ("rmse", "r2")},
}


def build_exam_config(
    data_dir: str, output_dir: str, **overrides: dict[str, Any]
) -> dict[str, Any]:
    """Build the baseline config for the exam tables, merging ``overrides`` by section."""
    baseline = {
        "data": {
            "train_path": table_path(data_dir, "exam_train"),
            "test_path": table_path(data_dir, "exam_test"),
            "feature_columns": FEATURES,
            "target_column": SCORE_COLUMN,
            "id_column": "id",
        },
        "evaluation": {"metrics": HEADLINE_METRICS},
        "output": {
            "artifacts_dir": f"{output_dir}/artifacts",
            "submission_file": f"{output_dir}/submission.csv",
        },
    }
    return {
        section: baseline.get(section, {}) | overrides.get(section, {})
        for section in baseline | overrides
    }


def full_run_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train ridge with default settings and return the saved CV summary with training metrics."""
    run_dir = output_dir or unique_shared_path(spark, "full-run")
    config = {
        "data": {
            "feature_columns": FEATURES,
            "target_column": SCORE_COLUMN,
            "id_column": "id",
        },
        "model": {"type": "ridge"},
    }
    run = train(
        spark,
        config,
        train_path=table_path(data_dir, "exam_train"),
        artifacts_dir=run_dir,
    )
    cv_summary = read_json(spark, f"{run_dir}/cv_summary.json")
    train_metrics = run.scores.on_all_rows
    rows = [
        (
            name,
            cv_summary["mean_metrics"][name],
            cv_summary["std_metrics"][name],
            train_metrics[name],
        )
        for name in run.scores.metrics
    ]
    schema = "metric string, cv_mean double, cv_std double, train_value double"
    return local_table(spark, rows, schema)


def survey_train_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train ridge on the survey, inferring feature types and quarantining unlabelled rows."""
    run_dir = output_dir or unique_shared_path(spark, "questionnaire-run")
    config = {
        "data": {
            "train_path": table_path(data_dir, "survey_responses"),
            "feature_columns": RESPONSE_FEATURES,
            "target_column": GRADE_COLUMN,
            "id_column": RESPONSE_ID,
        },
        "model": {"type": "ridge"},
        "evaluation": {"metrics": HEADLINE_METRICS},
        "output": {
            "artifacts_dir": f"{run_dir}/artifacts",
            "unlabelled_dir": f"{run_dir}/unlabelled",
        },
    }
    run = train(spark, config)
    n_features_expr = f"int({run.model.features.width}) AS n_features"
    return run.scores.table(spark).selectExpr(
        "fold", "n_rows", n_features_expr, *HEADLINE_METRICS
    )


def boosted_train_score_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train gradient-boosted trees and return the out-of-fold and written test predictions."""
    config = build_exam_config(
        data_dir,
        output_dir or unique_shared_path(spark, "boosted-run"),
        preprocessing={"scale_numerical": False},
        model={"type": "gbdt"},
    )
    oof_df = train(spark, config).out_of_fold().select("id", "fold", "prediction")
    scored_df = score(spark, config).predictions.withColumnRenamed(
        SCORE_COLUMN, "prediction"
    )
    return union_with_source({"train": oof_df, "test": scored_df}, "dataset")


def target_encoded_score_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and score with a leakage-free target encoding of the school as an extra feature."""
    config = build_exam_config(
        data_dir,
        output_dir or unique_shared_path(spark, "target-encoded-run"),
        preprocessing={"target_encoded_features": [SCHOOL_COLUMN]},
        **FIT_ONLY,
    )
    train(spark, config)
    return score(spark, config).predictions.withColumnRenamed(
        SCORE_COLUMN, "prediction"
    )


def submission_id_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return id mismatches between the baseline's predictions and the submission template."""
    config = build_exam_config(
        data_dir, output_dir or unique_shared_path(spark, "id-check"), **FIT_ONLY
    )
    train(spark, config)
    template_df = load(spark, data_dir, "sample_submission")
    return find_mismatched_ids(score(spark, config).predictions, template_df, "id")


def upload_score_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every valid record uploaded by schools with the saved baseline model."""
    run_dir = output_dir or unique_shared_path(spark, "upload-scores")
    model = load_or_fit_baseline(spark, data_dir, run_dir)
    return score_uploads(load(spark, data_dir, "csv_uploads"), model, "id", run_dir)


def custom_model_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the training job with a custom estimator, an ML pipeline and a prefitted model.

    Folds 1 to 5 hold CV metrics. Fold 0 is the model fitted on all rows, evaluated after reloading.
    """
    run_dir = output_dir or unique_shared_path(spark, "own-models")
    binned_regressor = BinnedMeanRegressor(
        feature=NUMERICAL.index("study_hours"), width=1.0
    )
    stages = [CorrelationSelector(count=10), Ridge(vector="strongest", alpha=1.0)]
    model_configs = {
        "own": {"type": binned_regressor, "params": {"width": 0.5}},
        "chain": {"type": Pipeline(stages=stages)},
        "prefitted": {
            "type": Regressor("ridge").fit(build_exam_training_set(spark, data_dir))
        },
    }
    base_config = build_exam_config(data_dir, run_dir, data={"test_path": None})
    prepared = prepare_training(
        spark, base_config, features=model_configs["prefitted"]["type"].features
    )
    prepared = replace(prepared, data=prepared.data.materialized())

    def train_and_reload(name: str) -> tuple[DataFrame, Model]:
        overrides = {"data": {"test_path": None}, "model": model_configs[name]}
        config = build_exam_config(data_dir, f"{run_dir}/{name}", **overrides)
        fold_metrics_df = (
            train(spark, config, prepared=prepared)
            .scores.table(spark)
            .filter("fold > 0")
        )
        return fold_metrics_df, Model.load(spark, config["output"]["artifacts_dir"])

    fold_metrics_dfs, models = zip(
        *run_in_parallel(
            spark, [functools.partial(train_and_reload, name) for name in model_configs]
        )
    )
    scored_df = load(spark, data_dir, "exam_train")
    for name, model in zip(model_configs, models):
        scored_df = model.predict(scored_df, name)
    train_metrics_df = evaluate_models(
        scored_df,
        SCORE_COLUMN,
        {name: name for name in model_configs},
        HEADLINE_METRICS,
    )
    cv_metrics_df = union_with_source(
        dict(zip(model_configs, fold_metrics_dfs)), "model_name"
    )
    return cv_metrics_df.unionByName(train_metrics_df.selectExpr("*", "0 AS fold"))


def feature_table_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write training and test tables with one named column per feature and return a summary."""
    tables = dict(zip(("train", "test"), load_train_and_test(spark, data_dir)))
    run_dir = output_dir or unique_shared_path(spark, "feature-tables")
    return write_feature_tables(
        STANDARD_PREPROCESSOR.fit(tables["train"]), tables, "id", SCORE_COLUMN, run_dir
    )


def retrain_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train ridge before and after upserting uploaded grades; keep the better model for scoring."""
    run_dir = output_dir or unique_shared_path(spark, "retraining")
    train_df = EXAM_ROLES.select(load(spark, data_dir, "exam_train"))
    uploads_df = load(spark, data_dir, "csv_uploads")
    records_df = load_uploads(
        uploads_df, replace(STUDENT_UPLOAD_LAYOUT, filled=["id", SCORE_COLUMN]), run_dir
    )
    updates_df = lookup_join(
        records_df, uploads_df.select("upload_id", "uploaded_at"), ["upload_id"]
    )
    order_columns = ["uploaded_at", "upload_id", "record_no"]
    history_df = upsert_latest_records(
        train_df, updates_df, "id", order_columns, with_history=True
    )
    # Both models read this table; materializing the fold column avoids rehashing ids on each pass.
    history_df = materialize(EXAM_FOLDS.assign(history_df, "fold"), "merge-history")
    folds = replace(EXAM_FOLDS, sql="fold")
    current_df = rows_before_merge(history_df)
    merged_df = rows_after_merge(history_df)
    overwrite_table(merged_df.drop("fold"), f"{run_dir}/merged")
    features = fit_current_and_candidate_features(
        history_df, STANDARD_PREPROCESSOR, folds
    )
    ridge = Regressor("ridge")
    return retrain_and_select_model(
        current_df,
        merged_df,
        STANDARD_PREPROCESSOR,
        ridge,
        SCORE_COLUMN,
        folds,
        run_dir,
        features,
    )


def school_models_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_rows: int = 100,
) -> DataFrame:
    """Score with per-school ridge models, using the global model for schools under ``min_rows``."""
    run_dir = output_dir or unique_shared_path(spark, "school-models")
    train_df, test_df = load_train_and_test(spark, data_dir)

    def fit_school_models() -> None:
        models = GroupModels.fit(
            train_df, SCHOOL_COLUMN, NUMERICAL, CATEGORICAL, SCORE_COLUMN, min_rows
        )
        models.save(spark, f"{run_dir}/schools")

    def fit_global_model() -> None:
        Regressor("ridge").fit(build_exam_training_set(spark, data_dir)).save(
            spark, f"{run_dir}/overall"
        )

    run_in_parallel(spark, [fit_school_models, fit_global_model])
    global_model = Model.load(spark, f"{run_dir}/overall")
    school_models = GroupModels.load(spark, f"{run_dir}/schools")
    scored_df = school_models.predict(
        global_model.predict(test_df, "overall"), "own", "n_own"
    ).selectExpr(
        "id",
        "IF(n_own IS NULL, 'overall', 'school') AS model_scope",
        f"coalesce(n_own, {global_model.metadata['n_samples']}) AS n_samples",
        "coalesce(own, overall) AS prediction",
    )
    scored_df = materialize(scored_df, "school-scores")
    write_predictions(
        scored_df.selectExpr("id", f"prediction AS {SCORE_COLUMN}"),
        f"{run_dir}/submission.csv",
    )
    return scored_df
