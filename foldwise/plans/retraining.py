"""Retrain on upserted records and promote the new model only if its validation RMSE is lower."""

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from foldwise.errors import EmptyFoldError
from foldwise.frames import aggregate, select, with_columns
from foldwise.functions.sql import quote
from foldwise.operators.evaluation.measures import evaluate_models
from foldwise.operators.features.fitted import FittedFeatures
from foldwise.operators.features.preprocessor import Preprocessor
from foldwise.operators.models.regressor import Model, Regressor
from foldwise.operators.models.training_set import TrainingSet
from foldwise.operators.splitting import Folds
from foldwise.runtime import run_in_parallel, local_table

_CHANGE = "__change"
_UNTOUCHED, _ADDED, _REPLACED = 0, 1, 2


def upsert_latest_records(
    target_df: DataFrame,
    updates_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    with_history: bool = False,
) -> DataFrame:
    """Upsert the latest record for each key in ``updates_df`` into ``target_df``.

    If ``with_history`` is set, retain the replaced rows and tag each row with its change type.
    Use :func:`rows_before_merge` and :func:`rows_after_merge` to extract the two snapshots.
    """
    columns_sql, order_sql = (
        ", ".join(map(quote, names)) for names in (target_df.columns, order_by)
    )
    latest_df = aggregate(
        updates_df,
        [key],
        f"max_by(struct({columns_sql}), struct({order_sql})) AS __newest",
    )
    update_keys_df = (
        select(updates_df, [key])
        .distinct()
        .selectExpr("*", f"{_REPLACED} AS {_CHANGE}")
    )
    joined_df = target_df.join(update_keys_df, key, "left")
    existing_df = with_columns(
        joined_df, {_CHANGE: f"coalesce({_CHANGE}, {_UNTOUCHED})"}
    )
    history_df = existing_df.unionByName(
        latest_df.selectExpr("__newest.*", f"{_ADDED} AS {_CHANGE}")
    )
    return history_df if with_history else rows_after_merge(history_df)


def rows_before_merge(history_df: DataFrame) -> DataFrame:
    """Return the table snapshot before the merge."""
    return history_df.filter(f"{_CHANGE} <> {_ADDED}").drop(_CHANGE)


def rows_after_merge(history_df: DataFrame) -> DataFrame:
    """Return the table snapshot after the merge."""
    return history_df.filter(f"{_CHANGE} <> {_REPLACED}").drop(_CHANGE)


def fit_current_and_candidate_features(
    history_df: DataFrame, preprocessor: Preprocessor, folds: Folds
) -> dict[str, FittedFeatures]:
    """Fit features for the ``current`` and ``candidate`` models, sharing the same table scans."""
    train_df = history_df.filter(f"NOT ({folds.held_out})")
    columns = history_df.drop(_CHANGE).columns
    # Treat added and replaced rows as two folds. Unchanged rows belong to neither fold, so both
    # fits include them.
    current, candidate = preprocessor.fit_without_each_fold(
        train_df, Folds(2, _CHANGE), columns
    )
    return {"current": current, "candidate": candidate}


def retrain_and_select_model(
    current_df: DataFrame,
    merged_df: DataFrame,
    preprocessor: Preprocessor,
    regressor: Regressor,
    label: str,
    folds: Folds,
    output_dir: str,
    features: Mapping[str, FittedFeatures] | None = None,
) -> DataFrame:
    """Fit on each table's training split and evaluate on the merged table's validation split.

    The models are saved to ``output_dir/current`` and ``output_dir/candidate``, then reloaded for
    evaluation. The model with the lower RMSE is saved to ``output_dir/model``; ties go to the
    current model. Pass ``features`` to reuse the result of
    :func:`fit_current_and_candidate_features`.
    """
    spark = current_df.sparkSession
    validation_df = merged_df.filter(folds.held_out)

    def fit_and_reload(name: str, df: DataFrame) -> Model:
        train_df = df.filter(f"NOT ({folds.held_out})")
        path = f"{output_dir}/{name}"
        fitted_features = features[name] if features else preprocessor.fit(train_df)
        regressor.fit(TrainingSet(train_df, fitted_features, label)).save(spark, path)
        return Model.load(spark, path)

    tables = {"current": current_df, "candidate": merged_df}
    fit_tasks = [functools.partial(fit_and_reload, *entry) for entry in tables.items()]
    models = dict(zip(tables, run_in_parallel(spark, fit_tasks)))
    prediction_columns = {name: f"__{name}" for name in models}
    for name, model in models.items():
        validation_df = model.predict(validation_df, prediction_columns[name])
    metrics_df = evaluate_models(
        validation_df, label, prediction_columns, ["rmse", "mae"]
    )
    metrics_by_model = {row.model_name: row for row in metrics_df.collect()}
    if not metrics_by_model:
        raise EmptyFoldError("The validation side has no rows")
    best_name = min(models, key=lambda name: metrics_by_model[name].rmse)
    models[best_name].save(spark, f"{output_dir}/model")
    sizes = {
        name: (fitted.metadata["n_samples"], fitted.features.width)
        for name, fitted in models.items()
    }
    return local_table(
        spark,
        [
            (name, *sizes[name], *metrics_by_model[name][1:], name == best_name)
            for name in models
        ],
        "model_name string, n_samples bigint, n_features int, n_validation bigint,"
        " rmse double, mae double, is_kept boolean",
    )
