"""Cross-validate a table of user-defined linear model configurations, skipping invalid ones.

Features are fitted once per batch of runs. Runs whose fold counts have a small common multiple also
share one fitting pass and one scoring pass, because their folds are unions of the finer folds.
"""

import functools
import itertools
import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from foldwise.frames import aggregate, melt
from foldwise.functions.metrics import METRICS
from foldwise.functions.sql import literal_at
from foldwise.operators.evaluation.fold_scores import FoldScores
from foldwise.operators.evaluation.trials import Trial, run_trials
from foldwise.operators.features.preprocessor import fit_preprocessors
from foldwise.operators.models.regressor import LINEAR_TYPES
from foldwise.operators.splitting import hashed_folds, key_hash_sql
from foldwise.operators.validation import ColumnRoles
from foldwise.plans.config import JobConfig
from foldwise.runtime import run_in_parallel, local_table
from foldwise.sources.storage import write_report

RUNS_AT_A_TIME = 500
MAX_SHARED_FOLDS = 120


@dataclass(frozen=True)
class SweepResult:
    """Fold scores for accepted runs and reasons for rejected runs, keyed by run name."""

    scores: dict[str, FoldScores]
    rejected: dict[str, str]


def sweep_linear_configs(
    rows: DataFrame, roles: ColumnRoles, configs_df: DataFrame, output_dir: str
) -> DataFrame:
    """Run the sweep and return one row per run and metric, or one ``rejected`` row per invalid run.

    ``configs_df`` has the columns ``run_name``, ``model_type``, ``alpha``, ``impute_strategy``,
    ``scale_numerical``, ``cv_folds`` and ``metric_names``; NULL selects the default. Fold scores
    are written to ``output_dir/cv_results.csv`` and rejection reasons to
    ``output_dir/rejected_runs.csv``.
    """
    spark = rows.sparkSession
    sweep = run_sweep(rows, roles, configs_df)
    fold_rows = (
        [
            name,
            *(row[metric] if metric in scores.metrics else None for metric in METRICS),
            row.fold,
        ]
        for name, scores in sweep.scores.items()
        for row in scores.rows
    )
    write_report(
        spark, f"{output_dir}/cv_results.csv", ["run_name", *METRICS, "fold"], fold_rows
    )
    reasons = sweep.rejected.items()
    write_report(
        spark, f"{output_dir}/rejected_runs.csv", ["run_name", "reason"], reasons
    )

    summary = [
        (name, metric, scores.mean(metric), scores.std(metric))
        for name, scores in sweep.scores.items()
        for metric in scores.metrics
    ]
    summary += [(name, "rejected", None, None) for name in sweep.rejected]
    schema = "run_name string, metric string, cv_mean double, cv_std double"
    return local_table(spark, summary, schema)


def run_sweep(
    rows: DataFrame, roles: ColumnRoles, configs_df: DataFrame
) -> SweepResult:
    """Validate the configurations in batches and cross-validate the valid ones."""
    config_iter = configs_df.orderBy("run_name").toLocalIterator()
    sweep = SweepResult({}, {})
    while batch := list(itertools.islice(config_iter, RUNS_AT_A_TIME)):
        batch_result = _run_configs(rows, roles, batch)
        sweep.scores.update(batch_result.scores)
        sweep.rejected.update(batch_result.rejected)
    return sweep


def _run_configs(
    rows: DataFrame, roles: ColumnRoles, configs: Sequence[Row]
) -> SweepResult:
    jobs, rejected = {}, {}
    for config in configs:
        try:
            jobs[config.run_name] = _parse_job_config(config)
        except ValueError as error:
            rejected[config.run_name] = str(error)
    if not jobs:
        return SweepResult({}, rejected)

    keys = [roles.id_column]
    fold_counts = sorted({job.n_folds for job in jobs.values()})
    preprocessors = [job.preprocessor for job in jobs.values()]
    fitted_features, valid_counts = run_in_parallel(
        rows.sparkSession,
        [
            lambda: fit_preprocessors(rows, preprocessors, roles.features_of(rows)),
            lambda: _valid_fold_counts(rows, keys, fold_counts),
        ],
    )
    trials = {}
    for (name, job), features in zip(jobs.items(), fitted_features):
        if job.n_folds in valid_counts:
            trials[name] = Trial(job.regressor, [features] * job.n_folds)
        else:
            rejected[name] = f"At least one of the {job.n_folds} folds has no rows"

    def run_group(counts: Collection[int]) -> dict[str, FoldScores]:
        group_trials = {
            name: trial for name, trial in trials.items() if trial.n_folds in counts
        }
        folds = hashed_folds(keys, math.lcm(*counts))
        group_scores = run_trials(
            rows, roles.target_column, folds, list(group_trials.values())
        )
        return {
            name: FoldScores(jobs[name].metrics, s.rows)
            for name, s in zip(group_trials, group_scores)
        }

    tasks = [
        functools.partial(run_group, counts)
        for counts in _group_compatible_fold_counts(valid_counts)
    ]
    results = run_in_parallel(rows.sparkSession, tasks)
    return SweepResult(
        {name: scores for result in results for name, scores in result.items()},
        rejected,
    )


def _parse_job_config(config: Row) -> JobConfig:
    model_type = "lr" if config.model_type is None else config.model_type
    if model_type not in LINEAR_TYPES:
        raise ValueError(
            f"Model type {model_type!r} is not one of {list(LINEAR_TYPES)}"
        )
    if config.alpha is not None and not config.alpha >= 0:
        raise ValueError(f"alpha must be zero or more, not {config.alpha!r}")
    params = (
        {} if model_type == "lr" or config.alpha is None else {"alpha": config.alpha}
    )
    return JobConfig.parse(
        {
            "preprocessing": {
                "impute_strategy": config.impute_strategy,
                "scale_numerical": config.scale_numerical,
            },
            "model": {"type": model_type, "params": params},
            "training": {"cv_folds": config.cv_folds},
            "evaluation": {"metrics": config.metric_names},
        }
    )


def _valid_fold_counts(
    rows: DataFrame, keys: Sequence[str], counts: Sequence[int]
) -> list[int]:
    hashed_df = rows.selectExpr(f"{key_hash_sql(keys)} AS hash")
    folds_df = melt(hashed_df, [f"hash % {count}" for count in counts]).distinct()
    valid_df = aggregate(folds_df, ["place"], "count(*) AS n").filter(
        f"n = {literal_at(counts, 'place')}"
    )
    return sorted(row.n for row in valid_df.collect())


def _group_compatible_fold_counts(counts: Sequence[int]) -> list[list[int]]:
    groups = []
    for count in counts:
        compatible_group = next(
            (g for g in groups if math.lcm(count, *g) <= MAX_SHARED_FOLDS), None
        )
        if compatible_group is None:
            groups.append([count])
        else:
            compatible_group.append(count)
    return groups
