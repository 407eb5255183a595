"""Common interface to select, fit, apply, save and load regression models."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, fields, replace
from datetime import datetime, timezone
from typing import Any, NamedTuple, NoReturn, get_args

from pyspark.sql import DataFrame, SparkSession

from foldwise.errors import NotFittedError
from foldwise.operators.features.fitted import FEATURES_DOCUMENT, FittedFeatures
from foldwise.operators.models.boosted_trees import BoostedTrees
from foldwise.operators.models.boosting import BoostingLearner, StageMetrics
from foldwise.operators.models.linear import LinearLearner, LinearPredictor
from foldwise.operators.models.mllib import MLlibLearner, MLlibPredictor
from foldwise.operators.models.training_set import TrainingSet
from foldwise.runtime import local_table
from foldwise.sources.storage import ArtifactFolder

MODEL_DOCUMENT = "model.json"
METADATA_DOCUMENT = "metadata.json"

Learner = LinearLearner | BoostingLearner | MLlibLearner
Predictor = LinearPredictor | BoostedTrees | MLlibPredictor


class _ModelSpec(NamedTuple):
    """Default learner and supported parameters for a model type.

    Parameters in ``neutral`` are accepted only when set to their no-op value.
    """

    defaults: Learner
    parameters: tuple[str, ...]
    neutral: Mapping[str, Any]


def _linear_spec(*parameters: str, **defaults: Any) -> _ModelSpec:
    noop_params = {
        "solver": "auto",
        "positive": False,
        "selection": "cyclic",
        "warm_start": False,
    }
    return _ModelSpec(LinearLearner(**defaults), parameters, noop_params)


def _boosting_spec(**defaults: Any) -> _ModelSpec:
    noop_params = {
        "min_samples_split": 2,
        "min_impurity_decrease": 0,
        "min_weight_fraction_leaf": 0,
        "ccp_alpha": 0,
        "min_split_gain": 0,
        "gamma": 0,
        "reg_alpha": 0,
        "warm_start": False,
    }
    parameters = tuple(field.name for field in fields(BoostingLearner))
    return _ModelSpec(BoostingLearner(**defaults), parameters, noop_params)


_PENALIZED_PARAMETERS = ("alpha", "fit_intercept", "max_iter", "tol")

MODEL_TYPES: Mapping[str, _ModelSpec] = {
    "lr": _linear_spec("fit_intercept"),
    "ridge": _linear_spec(*_PENALIZED_PARAMETERS, alpha=1.0),
    "lasso": _linear_spec(*_PENALIZED_PARAMETERS, alpha=1.0, sparse=True),
    "gbdt": _boosting_spec(),
    "gbdt_leafwise": _boosting_spec(max_depth=None, num_leaves=31, min_samples_leaf=20),
    "gbdt_regularized": _boosting_spec(
        max_depth=6, learning_rate=0.3, reg_lambda=1.0, max_bin=256
    ),
}
LINEAR_TYPES = ("lr", "ridge", "lasso")

# Aliases for compatibility with configs written for single-node boosting libraries.
TYPE_ALIASES = {"lightgbm": "gbdt_leafwise", "xgboost": "gbdt_regularized"}
PARAMETER_ALIASES = {
    "min_child_samples": "min_samples_leaf",
    "min_child_weight": "min_samples_leaf",
    "max_leaf_nodes": "num_leaves",
    "colsample_bytree": "max_features",
    "objective": "loss",
}
LOSS_ALIASES = {
    "regression": "squared_error",
    "reg:squarederror": "squared_error",
    "regression_l1": "absolute_error",
    "reg:absoluteerror": "absolute_error",
}
# These are common in such configs but have no effect on a fit that does not use sampling.
IGNORED_PARAMETERS = ("n_jobs", "verbose", "verbosity", "random_state", "copy_X")

_PREDICTORS = {predictor.kind: predictor for predictor in get_args(Predictor)}


def _utc_now_iso() -> str:
    return datetime.now(timezone.utc).isoformat()


@dataclass(frozen=True)
class Model:
    """An immutable pair of fitted feature encodings and a predictor, used to score raw rows."""

    features: FittedFeatures
    predictor: Predictor
    metadata: Mapping[str, Any]

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add an unclipped prediction column to a raw batch or streaming DataFrame."""
        predictions_df = self.predict_encoded(self.features.encode(df), output_col)
        return self.features.without_encoding(predictions_df)

    def predict_encoded(
        self, encoded_df: DataFrame, output_col: str = "prediction"
    ) -> DataFrame:
        """Add a prediction column to a DataFrame already encoded with this model's features."""
        return self.predictor.predict(encoded_df, self.features, output_col)

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return a linear model's ``coefficient`` per ``feature_name``, including ``intercept``."""
        if not isinstance(self.predictor, LinearPredictor):
            raise ValueError(
                f"A {self.metadata['model_type']} model has no coefficients"
            )
        coefficients_df = self._named(
            spark, self.predictor.coefficients(spark, self.features)
        )
        schema = "feature_name string, coefficient double"
        intercept_df = local_table(
            spark, [("intercept", self.predictor.intercept)], schema
        )
        return coefficients_df.drop("feature_index").union(intercept_df)

    def feature_importance(self, spark: SparkSession) -> DataFrame:
        """Return each feature's share of the total split gain, or its absolute coefficient."""
        return self._named(spark, self.predictor.importance(spark, self.features))

    def tree_nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per boosted tree node, with its training row count in ``n_rows``.

        Trees and nodes are numbered from 1. Node ``k`` routes rows whose ``feature_name`` value is
        at most ``threshold`` to node ``2k`` and the rest to ``2k + 1``. A prediction is the sum of
        the ``leaf_value`` that a row reaches in each tree.
        """
        if not isinstance(self.predictor, BoostedTrees):
            raise ValueError(
                f"A {self.metadata['model_type']} model has no boosted trees"
            )
        names_df = self.features.catalog(spark).select("feature_index", "feature_name")
        nodes_df = self.predictor.nodes(spark).join(names_df, "feature_index", "left")
        columns = (
            "tree_no",
            "node_no",
            "feature_name",
            "threshold",
            "leaf_value",
            "n_rows",
        )
        return nodes_df.select(*columns)

    def _named(self, spark: SparkSession, indexed_df: DataFrame) -> DataFrame:
        names_df = self.features.catalog(spark).select("feature_index", "feature_name")
        return names_df.join(indexed_df, "feature_index")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a folder, overwriting any existing model.

        The model document is self-contained and written last, so loading never combines one
        run's features with another run's predictor.
        """
        folder = ArtifactFolder(spark, path)
        document = {
            "metadata": dict(self.metadata),
            "features": self.features.to_document(folder),
            "predictor": {
                "kind": self.predictor.kind,
                **self.predictor.to_document(folder),
            },
        }
        folder.put_document(FEATURES_DOCUMENT, document["features"])
        folder.put_document(METADATA_DOCUMENT, document["metadata"])
        folder.publish(MODEL_DOCUMENT, document)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Model":
        """Load a saved model; no training data is needed."""
        folder = ArtifactFolder(spark, path)
        document = folder.get_document(MODEL_DOCUMENT)
        predictor_doc = document["predictor"]
        return Model(
            FittedFeatures.from_document(document["features"], folder),
            _PREDICTORS[predictor_doc["kind"]].from_document(predictor_doc, folder),
            document["metadata"],
        )


class Regressor:
    """An estimator defined by a model type and parameters. Each fit returns a new :class:`Model`.

    ``model_type`` is a name from :data:`MODEL_TYPES`, an estimator as described in
    :mod:`foldwise.operators.models.mllib`, or a fitted model, whose type and parameters are reused
    without modifying it.
    """

    def __init__(self, model_type: Any = "lr", **params: Any):
        if isinstance(model_type, Model) and isinstance(
            model_type.predictor, MLlibPredictor
        ):
            model_type = model_type.predictor.estimator
        elif isinstance(model_type, Model):
            params = {**model_type.metadata["model_params"], **params}
            model_type = model_type.metadata["model_type"]
        if isinstance(model_type, str):
            spec = MODEL_TYPES.get(TYPE_ALIASES.get(model_type, model_type))
        else:
            learner = MLlibLearner.of(model_type)
            spec = _ModelSpec(learner, tuple(learner.params()), {})
            model_type = type(learner.estimator).__name__
        if spec is None:
            known_types = [*MODEL_TYPES, *TYPE_ALIASES]
            raise ValueError(
                f"Unknown model type {model_type!r}; the known ones are {known_types}"
            )
        self.model_type = model_type
        self.learner = spec.defaults
        self._kind, self._given_neutral = spec, {}
        self._created_at = _utc_now_iso()
        self.set_params(**params)

    def get_params(self) -> dict[str, Any]:
        """Return the current parameter values, including defaults."""
        if isinstance(self.learner, MLlibLearner):
            return self.learner.params()
        learner_params = {
            name: getattr(self.learner, name) for name in self._kind.parameters
        }
        return learner_params | self._given_neutral

    def set_params(self, **params: Any) -> "Regressor":
        """Set parameters for subsequent fits.

        Unknown names and invalid or unsupported values raise an error.
        """
        if isinstance(self.learner, MLlibLearner):
            self._refuse_unknown(params)
            self.learner = self.learner.changed(params)
            return self
        if "colsample_bytree" in params:
            # colsample_bytree is always a fraction, but max_features treats an integer as a count.
            params["colsample_bytree"] = float(params["colsample_bytree"])
        updates = {
            PARAMETER_ALIASES.get(name, name): value for name, value in params.items()
        }
        defaults, parameters, noop_params = self._kind
        self._refuse_unknown(updates.keys() - {*noop_params, *IGNORED_PARAMETERS})
        allowed = {name: [value] for name, value in noop_params.items()}
        allowed["reg_lambda"] = sorted({0.0, getattr(defaults, "reg_lambda", 0.0)})
        for name, value in updates.items():
            if value not in allowed.get(name, [value]):
                raise ValueError(
                    f"{name}={value!r} cannot be honoured; use one of {allowed[name]}"
                )
        if "loss" in updates:
            updates["loss"] = LOSS_ALIASES.get(updates["loss"], updates["loss"])
        learner_params = {
            name: value for name, value in updates.items() if name in parameters
        }
        self.learner = replace(self.learner, **learner_params)
        self._given_neutral |= {
            key: value for key, value in updates.items() if key in noop_params
        }
        return self

    def _refuse_unknown(self, names: Iterable[str]) -> None:
        unknown = sorted(set(names).difference(self._kind.parameters))
        if unknown:
            raise ValueError(
                f"Unknown parameters {unknown} for {self.model_type};"
                f" the known ones are {list(self._kind.parameters)}"
            )

    def fit(self, data: TrainingSet, held_out: int | None = None) -> Model:
        """Fit a model, excluding the ``held_out`` fold if one is given."""
        predictor = self.learner.fit(data, held_out)
        return self.assemble(data.features, predictor, data.n_rows(held_out))

    def fit_with_early_stopping(
        self, data: TrainingSet, held_out: int, patience: int = 10
    ) -> tuple[Model, list[StageMetrics]]:
        """Boost until the ``held_out`` fold's error stops improving; keep the best iteration."""
        if not isinstance(self.learner, BoostingLearner):
            raise ValueError(
                f"Early stopping needs boosted trees, not {self.model_type}"
            )
        predictor, stage_metrics = self.learner.fit_until_stalled(
            data, held_out, patience
        )
        return (
            self.assemble(data.features, predictor, data.n_rows(held_out)),
            stage_metrics,
        )

    def assemble(
        self, features: FittedFeatures, predictor: Predictor, n_samples: int
    ) -> Model:
        """Build a :class:`Model` and its metadata from a predictor fitted with these parameters."""
        metadata = {
            "model_type": self.model_type,
            "model_params": json.loads(json.dumps(self.get_params(), default=repr)),
            "created_at": self._created_at,
            "fitted_at": _utc_now_iso(),
            "n_features": features.width,
            "n_samples": n_samples,
            "n_trees": predictor.n_trees,
            "notes": [*self.learner.notes(), *predictor.notes],
        }
        return Model(features, predictor, metadata)

    def _refuse(self, *_args, **_kwargs) -> NoReturn:
        """Raise ``NotFittedError``; use the model returned by :meth:`fit` instead."""
        raise NotFittedError(
            f"The {self.model_type} model is not fitted; use the result of fit()"
        )

    predict = save = feature_importance = _refuse
