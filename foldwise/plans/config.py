"""Shared configuration for training and scoring, validated before any data is read."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from foldwise.functions.metrics import metric_names
from foldwise.operators.features.preprocessor import Preprocessor
from foldwise.operators.features.target_encoding import DEFAULT_SMOOTHING
from foldwise.operators.models.regressor import Regressor
from foldwise.operators.splitting import (
    DEFAULT_FOLDS,
    DEFAULT_SEED,
    validate_fold_count,
)
from foldwise.operators.validation import ColumnRoles
from foldwise.sources.tables import Source

# All supported settings, with the defaults used when they are missing or null.
DEFAULTS: Mapping[str, Mapping[str, Any]] = {
    "data": {
        "train_path": None,
        "test_path": None,
        "sample_submission_path": None,
        "feature_columns": None,
        "target_column": None,
        "id_column": None,
        "validate_schema": True,
    },
    "preprocessing": {
        **vars(Preprocessor()),
        "target_encoded_features": (),
        "target_smoothing": DEFAULT_SMOOTHING,
    },
    "model": {"type": "lr", "params": {}},
    "training": {
        "cross_validate": True,
        "cv_folds": DEFAULT_FOLDS,
        "balanced_folds": False,
        "random_state": DEFAULT_SEED,
    },
    "evaluation": {"metrics": None},
    "output": {
        "artifacts_dir": "./artifacts",
        "submission_file": "submission.csv",
        "unlabelled_dir": None,
    },
    "logging": {"level": "INFO", "log_file": None},
}


def section(config: Mapping[str, Any], name: str) -> dict[str, Any]:
    """Return a config section with defaults applied. Unknown keys raise ``ValueError``."""
    overrides = config.get(name) or {}
    _refuse_unknown(overrides, DEFAULTS[name], f"settings in {name!r}")
    return {
        key: default if overrides.get(key) is None else overrides[key]
        for key, default in DEFAULTS[name].items()
    }


def _refuse_unknown(config: Mapping, allowed: Mapping, description: str) -> None:
    unknown = [key for key in config if key not in allowed]
    if unknown:
        raise ValueError(
            f"Unknown {description}: {unknown}; the known ones are {list(allowed)}"
        )


def load_config(path: str | Path) -> dict[str, Any]:
    """Read a configuration from a JSON file, or from a YAML file if PyYAML is installed."""
    text = Path(path).read_text(encoding="utf-8")
    if Path(path).suffix == ".json":
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "Reading YAML needs PyYAML; a .json file works without it"
        ) from error
    return yaml.safe_load(text) or {}


@dataclass(frozen=True)
class JobConfig:
    """A validated job configuration with defaults applied."""

    train_source: Source | None
    test_source: Source | None
    sample_source: Source | None
    roles: ColumnRoles
    validate: bool
    preprocessor: Preprocessor
    target_encoded: Sequence[str]
    target_smoothing: float
    regressor: Regressor
    cross_validate: bool
    n_folds: int
    balanced_folds: bool
    seed: int
    metrics: Sequence[str]
    artifacts_dir: str
    submission_file: str
    unlabelled_dir: str | None

    @staticmethod
    def parse(config: Mapping[str, Any]) -> "JobConfig":
        """Validate and parse a nested mapping structured like :data:`DEFAULTS`."""
        _refuse_unknown(config, DEFAULTS, "sections")
        data = section(config, "data")
        model = section(config, "model")
        training = section(config, "training")
        output = section(config, "output")
        preprocessing = section(config, "preprocessing")
        target_encoded = tuple(preprocessing.pop("target_encoded_features"))
        target_smoothing = preprocessing.pop("target_smoothing")
        validate_fold_count(training["cv_folds"])
        return JobConfig(
            train_source=data["train_path"],
            test_source=data["test_path"],
            sample_source=data["sample_submission_path"],
            roles=ColumnRoles(
                data["feature_columns"], data["target_column"], data["id_column"]
            ),
            validate=data["validate_schema"],
            preprocessor=Preprocessor(**preprocessing),
            target_encoded=target_encoded,
            target_smoothing=target_smoothing,
            regressor=Regressor(model["type"], **model["params"]),
            cross_validate=training["cross_validate"],
            n_folds=training["cv_folds"],
            balanced_folds=training["balanced_folds"],
            seed=training["random_state"],
            metrics=metric_names(section(config, "evaluation")["metrics"]),
            artifacts_dir=str(output["artifacts_dir"]),
            submission_file=str(output["submission_file"]),
            unlabelled_dir=output["unlabelled_dir"],
        )
