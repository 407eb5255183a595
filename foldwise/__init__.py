"""Regression on large tables with Spark: validate, encode, cross-validate, train and score."""

from foldwise.errors import EmptyFoldError, NotFittedError
from foldwise.operators.evaluation.cross_validation import (
    cross_validate,
    cross_validation_scores,
    out_of_fold_predictions,
)
from foldwise.operators.evaluation.measures import evaluate
from foldwise.operators.features.fitted import FittedFeatures
from foldwise.operators.features.ml_stage import FeatureEncoder
from foldwise.operators.features.preprocessor import Preprocessor
from foldwise.operators.models.regressor import Model, Regressor
from foldwise.operators.models.training_set import TrainingSet
from foldwise.operators.splitting import balanced_folds, hashed_folds
from foldwise.operators.validation import ColumnRoles, check_quality, profile
from foldwise.plans.config import load_config
from foldwise.plans.scoring import score
from foldwise.plans.training import prepare_training, train
from foldwise.session import build_session

__all__ = [
    "ColumnRoles",
    "EmptyFoldError",
    "FeatureEncoder",
    "FittedFeatures",
    "Model",
    "NotFittedError",
    "Preprocessor",
    "Regressor",
    "TrainingSet",
    "balanced_folds",
    "build_session",
    "check_quality",
    "cross_validate",
    "cross_validation_scores",
    "evaluate",
    "hashed_folds",
    "load_config",
    "out_of_fold_predictions",
    "prepare_training",
    "profile",
    "score",
    "train",
]
