"""Adapter for training a user-supplied estimator on this library's features.

The estimator must follow the convention of MLlib regressors and pipelines: ``fit`` takes a
DataFrame with a ``features`` vector column and a ``label`` column, and returns a model whose
``transform`` (or ``predict``, as a fallback) adds a ``prediction`` column.

An estimator or fitted model implemented in SQL or NumPy may set ``takes_arrays``; in a pipeline,
every stage must set it. ``features`` is then an array of doubles and row order is not guaranteed.
This avoids a shuffle, as well as converting each row to a vector and back on every pass.

If such an estimator can be fitted from sums over rows, all folds can share one pass over the data.
It must then implement ``sum_by_fold(rows, folds)``, which maps each of the ``folds`` in the
``fold`` column to its sums, and ``fit_sums(parts)``, which fits a model from a list of those sums.
``fit_sums`` only ever receives the sums of the training folds.
"""

import copy
import functools
import importlib
import pickle
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

import numpy as np
from pyspark import cloudpickle
from pyspark.ml import Pipeline, PipelineModel, regression
from pyspark.ml.param import Params
from pyspark.ml.util import DefaultParamsWritable, MLWritable
from pyspark.sql import DataFrame, SparkSession

from foldwise.frames import with_columns
from foldwise.functions.sql import quote
from foldwise.operators.features.fitted import FittedFeatures
from foldwise.operators.models.training_set import VECTOR, TrainingSet
from foldwise.runtime import local_table
from foldwise.sources.storage import ArtifactFolder, read_bytes, write_bytes

COLUMN_PARAMS = {
    "featuresCol": "features",
    "labelCol": "label",
    "predictionCol": "prediction",
}
IMPORTANCE_SCHEMA = "feature_index int, importance double"


def save_model_artifact(folder: ArtifactFolder, model: Any) -> dict:
    """Save a model in MLlib format, falling back to pickle, and return its artifact entry."""
    part = folder.new_part("model")
    if not _is_writable(model):
        write_bytes(folder.spark, folder.locate(part), cloudpickle.dumps(model))
        return {"class": None, "part": part}
    model.save(folder.locate(part))
    return {"class": f"{type(model).__module__}.{type(model).__name__}", "part": part}


def load_model_artifact(folder: ArtifactFolder, entry: dict) -> Any:
    """Load a model saved by :func:`save_model_artifact`. Only load from trusted folders."""
    path = folder.locate(entry["part"])
    if entry["class"] is None:
        return pickle.loads(read_bytes(folder.spark, path))
    module, _, name = entry["class"].rpartition(".")
    return getattr(importlib.import_module(module), name).load(path)


def _get_stages(model: Any) -> Sequence:
    return (
        model.getStages()
        if isinstance(model, Pipeline)
        else getattr(model, "stages", ())
    )


def _is_writable(model: Any) -> bool:
    return isinstance(model, MLWritable) and all(map(_is_writable, _get_stages(model)))


def _accepts_arrays(model: Any) -> bool:
    if isinstance(model, Pipeline | PipelineModel):
        return all(map(_accepts_arrays, _get_stages(model)))
    return getattr(model, "takes_arrays", False)


def _can_fit_from_sums(estimator: Any) -> bool:
    stages = estimator.getStages() if isinstance(estimator, Pipeline) else [estimator]
    return _accepts_arrays(estimator) and all(
        hasattr(stage, "sum_by_fold") for stage in stages
    )


def _fitted_state_key(model: Any) -> Hashable:
    """Return a cache key that matches only for fitted stages known to transform rows identically."""
    if isinstance(model, DefaultParamsWritable):
        return type(model), cloudpickle.dumps(_get_params(model))
    return object()


@dataclass(frozen=True)
class MLlibPredictor:
    """A fitted user-supplied model and the estimator needed to refit it."""

    kind: ClassVar[str] = "mllib"
    notes: ClassVar[tuple[str, ...]] = ()

    model: Any
    estimator: Any

    @property
    def n_trees(self) -> int:
        """The number of trees, or 0 if the model is not a tree ensemble."""
        return len(getattr(self.model, "treeWeights", ()))

    def predict(
        self, encoded: DataFrame, features: FittedFeatures, output: str
    ) -> DataFrame:
        """Add a prediction column to the encoded rows."""
        # Pack the input columns into a struct to avoid name collisions with the model's output.
        row_struct = f"struct({', '.join(map(quote, encoded.columns))}) AS __row"
        assemble_features = (
            features.with_array if _accepts_arrays(self.model) else features.with_vector
        )
        model_input = assemble_features(encoded, VECTOR).selectExpr(
            row_struct, f"{VECTOR} AS features"
        )
        predict_fn = getattr(self.model, "transform", None) or self.model.predict
        predicted = predict_fn(model_input).selectExpr(
            "__row.*", "double(prediction) AS __predicted"
        )
        return with_columns(predicted, {output: "__predicted"}).drop("__predicted")

    def importance(self, spark: SparkSession, features: FittedFeatures) -> DataFrame:
        """Return the absolute coefficient or MLlib tree importance for each ``feature_index``."""
        for name in ("coefficients", "featureImportances"):
            if hasattr(self.model, name):
                values = np.abs(getattr(self.model, name).toArray())
                return local_table(spark, enumerate(values), IMPORTANCE_SCHEMA)
        raise ValueError(
            f"{type(self.model).__name__} has neither coefficients nor importances"
        )

    def to_document(self, folder: ArtifactFolder) -> dict:
        """Serialize to a JSON-compatible dict, writing the model and estimator to ``folder``."""
        return {
            name: save_model_artifact(folder, value)
            for name, value in vars(self).items()
        }

    @staticmethod
    def from_document(document: dict, folder: ArtifactFolder) -> "MLlibPredictor":
        """Deserialize a predictor from the output of :meth:`to_document`."""
        model, estimator = (
            load_model_artifact(folder, document[name])
            for name in ("model", "estimator")
        )
        return MLlibPredictor(model, estimator)


@dataclass(frozen=True, eq=False)
class MLlibLearner:
    """Fits copies of an estimator without mutating the original."""

    estimator: Any

    @staticmethod
    def of(model: Any) -> "MLlibLearner":
        """Create a learner from an estimator, or one that refits a fitted MLlib regression model."""
        if hasattr(model, "fit"):
            return MLlibLearner(model)
        name = type(model).__name__.removesuffix("Model")
        for candidate in (name, name.replace("Regression", "Regressor")):
            if candidate in regression.__all__:
                return MLlibLearner(getattr(regression, candidate)()).changed(
                    _get_params(model)
                )
        raise ValueError(
            f"{model!r} is neither a model's name nor something that can fit"
        )

    def params(self) -> dict[str, Any]:
        """Return the estimator's parameters, keyed as ``stage<i>__name`` for pipeline stage ``i``."""
        return _get_params(self.estimator)

    def changed(self, params: Mapping[str, Any]) -> "MLlibLearner":
        """Return a learner for a copy of the estimator with ``params`` applied."""
        return MLlibLearner(_copy_with_params(self.estimator, params))

    def notes(self) -> list[str]:
        """Return metadata notes on how these settings are applied."""
        return []

    def fit(self, data: TrainingSet, held_out: int | None = None) -> MLlibPredictor:
        """Fit on all rows outside the fold ``held_out``."""
        supported_params = self.params()
        column_params = {
            name: column
            for name, column in COLUMN_PARAMS.items()
            if name in supported_params
        }
        estimator = _copy_with_params(self.estimator, column_params)
        if _can_fit_from_sums(estimator):
            return MLlibPredictor(
                self._fit_from_sums(estimator, data, held_out), self.estimator
            )
        rows = (
            data.arrays(held_out)
            if _accepts_arrays(estimator)
            else data.vectors(held_out)
        )
        fitted = estimator.fit(rows.toDF("features", "label"))
        return MLlibPredictor(estimator if fitted is None else fitted, self.estimator)

    def _fit_from_sums(
        self, estimator: Any, data: TrainingSet, held_out: int | None
    ) -> Any:
        """Fit each stage in order, reusing its sums across folds whose upstream fitted stages match."""
        rows = data.arrays(with_fold=True).toDF("features", "label", "fold")
        if not data.n_rows(held_out):
            raise ValueError("There are no rows to train on")
        folds = [fold for fold, size in enumerate(data.fold_sizes(), 1) if size]
        is_pipeline = isinstance(estimator, Pipeline)
        models = []
        for stage in estimator.getStages() if is_pipeline else [estimator]:
            if models:
                rows = models[-1].transform(rows)
            cache_key = self, *map(_fitted_state_key, models)
            sums = data.shared(
                cache_key, functools.partial(stage.sum_by_fold, rows, folds)
            )
            models.append(
                stage.fit_sums([sums[fold] for fold in folds if fold != held_out])
            )
        return PipelineModel(models) if is_pipeline else models[0]


def _get_params(estimator: Any) -> dict[str, Any]:
    if isinstance(estimator, Pipeline):
        stage_params = enumerate(map(_get_params, estimator.getStages()))
        return {
            f"stage{i}__{name}": value
            for i, params in stage_params
            for name, value in params.items()
        }
    if isinstance(estimator, Params):
        values = estimator.extractParamMap()
        return {param.name: values.get(param) for param in estimator.params}
    return dict(estimator.get_params()) if hasattr(estimator, "get_params") else {}


def _copy_with_params(estimator: Any, params: Mapping[str, Any]) -> Any:
    if isinstance(estimator, Pipeline):
        stage_params = {f"stage{i}": {} for i in range(len(estimator.getStages()))}
        for name, value in params.items():
            stage, _, param_name = name.partition("__")
            stage_params[stage][param_name] = value
        return Pipeline(
            stages=list(
                map(_copy_with_params, estimator.getStages(), stage_params.values())
            )
        )
    if isinstance(estimator, Params):
        overridden = [
            param for param in estimator.params if params.get(param.name) is not None
        ]
        return estimator.copy({param: params[param.name] for param in overridden})
    copied = copy.deepcopy(estimator)
    if params:
        copied.set_params(**params)
    return copied
