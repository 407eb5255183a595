"""The training job: load, validate, fit features, cross-validate, fit on all rows and save."""

import functools
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.sql import number
from foldwise.operators.evaluation.cross_validation import (
    CrossValidationResult,
    cross_validate_many,
    evaluate_on_all_rows,
    predict_with_fold_models,
)
from foldwise.operators.evaluation.fold_scores import FoldScores
from foldwise.operators.features.fitted import FittedFeatures
from foldwise.operators.models.regressor import Model
from foldwise.operators.models.training_set import TrainingSet
from foldwise.operators.splitting import NO_FOLDS, Folds, balanced_folds, hashed_folds
from foldwise.operators.validation import QualityReport, check_quality
from foldwise.plans.config import JobConfig, section
from foldwise.runtime import run_in_parallel
from foldwise.sources.storage import overwrite_table, write_json
from foldwise.sources.tables import Source, read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Preparation:
    """Model-independent training inputs and the ``settings`` used to build them."""

    settings: Mapping[str, Any]
    data: TrainingSet
    quality: Mapping[str, QualityReport]
    encoded_test: DataFrame | None
    id_type: str | None


@dataclass(frozen=True)
class TrainingRun:
    """The result of a training run. ``encoded_test`` is the transformed test table, if any."""

    model: Model
    scores: FoldScores
    quality: Mapping[str, QualityReport]
    data: TrainingSet
    fold_models: Sequence[Model]
    encoded_test: DataFrame | None

    def predict_test(self) -> DataFrame:
        """Return the test rows with the final model's ``prediction``."""
        if self.encoded_test is None:
            raise ValueError("This run had no test table")
        return self.model.features.without_encoding(
            self.model.predict_encoded(self.encoded_test)
        )

    def out_of_fold(self) -> DataFrame:
        """Return the training rows with their ``fold`` and out-of-fold ``prediction``."""
        if not self.fold_models:
            raise ValueError("This run did not cross-validate")
        return predict_with_fold_models(self.data, self.fold_models)


def train(
    spark: SparkSession,
    config: Mapping[str, Any],
    train_path: Source | None = None,
    test_path: Source | None = None,
    artifacts_dir: str | None = None,
    prepared: Preparation | None = None,
) -> TrainingRun:
    """Run the full training pipeline. Arguments override the configuration.

    The model, its features and metadata, the fold scores and their summary, and the data quality
    report are written to the artifacts directory, overwriting existing output. The test table, if
    any, is validated and transformed first to catch mismatches before any model is fitted.

    Runs that differ only in model, metrics or artifacts directory can share table scans: pass the
    same :func:`prepare_training` result to each as ``prepared``.
    """
    job = JobConfig.parse(config)
    if prepared is None:
        prepared = prepare_training(spark, config, train_path, test_path)
    elif prepared.settings != _preparation_settings(config, train_path, test_path):
        raise ValueError("The preparation was made for other tables, features or folds")
    data = prepared.data
    quality = prepared.quality
    encoded_test = prepared.encoded_test

    result = fit_and_evaluate(job, data)
    model = replace(
        result.model, metadata={**result.model.metadata, "id_type": prepared.id_type}
    )
    for row in result.scores.rows:
        log.info(
            "fold %d: %s", row.fold, {metric: row[metric] for metric in job.metrics}
        )

    output_dir = str(artifacts_dir or job.artifacts_dir)
    write_json(
        spark,
        f"{output_dir}/data_quality.json",
        {k: vars(v) for k, v in quality.items()},
    )
    result.scores.write(spark, output_dir)
    model.save(spark, output_dir)
    log.info("Saved the artifacts in %s", output_dir)
    return TrainingRun(
        model, result.scores, quality, data, result.fold_models, encoded_test
    )


def prepare_training(
    spark: SparkSession,
    config: Mapping[str, Any],
    train_path: Source | None = None,
    test_path: Source | None = None,
    features: FittedFeatures | None = None,
) -> Preparation:
    """Load and validate the tables, fit features and assign folds, for reuse across models.

    Pass ``features`` if the configured features have already been fitted on this training data.
    """
    job = JobConfig.parse(config)
    tables = load_tables(spark, job, train_path, test_path)
    train_df = tables["train"]
    data, quality = run_in_parallel(
        spark,
        [
            lambda: prepare_training_set(job, train_df, features),
            lambda: _check_quality(spark, job, tables),
        ],
    )
    encoded_test = data.features.encode(tables["test"]) if "test" in tables else None
    id_type = dict(train_df.dtypes).get(job.roles.id_column)
    settings = _preparation_settings(config, train_path, test_path)
    return Preparation(settings, data, quality, encoded_test, id_type)


def _preparation_settings(
    config: Mapping[str, Any], *paths: Source | None
) -> dict[str, Any]:
    settings = {
        name: section(config, name) for name in ("data", "preprocessing", "training")
    }
    return settings | {
        "paths": paths,
        "unlabelled": section(config, "output")["unlabelled_dir"],
    }


def load_tables(
    spark: SparkSession,
    job: JobConfig,
    train_path: Source | None = None,
    test_path: Source | None = None,
) -> dict[str, DataFrame]:
    """Load the ``train`` and optional ``test`` tables, raising if required columns are missing."""
    train_source = job.train_source if train_path is None else train_path
    test_source = job.test_source if test_path is None else test_path
    if train_source is None or not job.roles.target_column:
        raise ValueError("Training needs data.train_path and data.target_column")
    tables = {"train": read_table(spark, train_source, reread=True)}
    job.roles.require(tables["train"], has_target=True)
    if test_source is not None:
        tables["test"] = read_table(
            spark, test_source, _scoring_types(job, tables["train"])
        )
        job.roles.require(tables["test"], has_target=False)
    return tables


def _scoring_types(job: JobConfig, rows: DataFrame) -> dict[str, str]:
    """Return CSV column types for scoring: the training types, with numerical features as doubles."""
    feature_columns = [
        name for name in job.roles.features_of(rows) if name not in job.target_encoded
    ]
    preprocessor = job.preprocessor.with_kinds_detected(rows, feature_columns)
    train_types = dict(rows.dtypes)
    keys = [
        name
        for name in (job.roles.id_column, *job.target_encoded)
        if name in train_types
    ]
    return {name: train_types[name] for name in keys} | preprocessor.input_types(
        train_types
    )


def prepare_training_set(
    job: JobConfig, rows: DataFrame, features: FittedFeatures | None = None
) -> TrainingSet:
    """Fit the configured features, unless provided, and assign rows to folds.

    Unlabelled rows cause model fitting to fail unless a quarantine directory is configured.
    """
    label = job.roles.target_column
    if job.unlabelled_dir:
        overwrite_table(rows.filter(f"{number(label)} IS NULL"), job.unlabelled_dir)
        rows = filter_labelled_rows(rows, label)
    feature_columns = [
        name for name in job.roles.features_of(rows) if name not in job.target_encoded
    ]
    features = features or job.preprocessor.fit(rows, feature_columns)
    folds = _folds(job, rows)
    return TrainingSet(
        rows, features, label, folds, job.target_encoded, job.target_smoothing
    )


def filter_labelled_rows(rows: DataFrame, label: str) -> DataFrame:
    """Return the rows whose label is neither NULL nor NaN."""
    return rows.filter(f"{number(label)} IS NOT NULL")


def fit_and_evaluate(job: JobConfig, data: TrainingSet) -> CrossValidationResult:
    """Fit and evaluate the configured model on all rows, and cross-validate it if enabled."""
    if job.cross_validate:
        return cross_validate_many(
            data, [job.regressor], job.metrics, fit_all_rows=True
        )[0]
    model = job.regressor.fit(data)
    return CrossValidationResult(
        evaluate_on_all_rows(data, [model], job.metrics)[0], model
    )


def _folds(job: JobConfig, rows: DataFrame) -> Folds:
    if not job.cross_validate and not job.target_encoded:
        return NO_FOLDS
    keys = (
        [job.roles.id_column] if job.roles.id_column in rows.columns else rows.columns
    )
    if job.balanced_folds:
        return balanced_folds(rows, keys, job.n_folds, job.seed)
    return hashed_folds(keys, job.n_folds, job.seed)


def _check_quality(
    spark: SparkSession, job: JobConfig, tables: Mapping[str, DataFrame]
) -> dict[str, QualityReport]:
    if not job.validate:
        return {}
    checks = [functools.partial(check_quality, df, name) for name, df in tables.items()]
    return dict(zip(tables, run_in_parallel(spark, checks)))
