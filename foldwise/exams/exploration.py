"""Exploratory analysis of score and feature distributions, and of train/test differences."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.exams.tables import (
    CATEGORICAL,
    FEATURES,
    NUMERICAL,
    SCHOOL_COLUMN,
    SCORE_COLUMN,
    load,
    load_train_and_test,
)
from foldwise.frames import union_with_source
from foldwise.operators.stats import exploration
from foldwise.runtime import run_in_parallel

SCORE_BIN_WIDTH = 5

_SCORE_COLUMN_RENAMES = {
    f"{stat}_label": f"{stat}_score" for stat in ("mean", "std", "median")
}


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of scores in five-point bins, which shows spikes at 0 and 100."""
    return exploration.histogram(
        load(spark, data_dir, "exam_train"), SCORE_COLUMN, SCORE_BIN_WIDTH
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return moments, range and exact quartiles of the numeric training and test columns."""

    def describe(table: str, columns: tuple[str, ...]) -> DataFrame:
        return exploration.describe_numeric_columns(
            load(spark, data_dir, table), columns
        )

    train_stats_df, test_stats_df = run_in_parallel(
        spark,
        [
            lambda: describe("exam_train", (*NUMERICAL, SCORE_COLUMN)),
            lambda: describe("exam_test", NUMERICAL),
        ],
    )
    return union_with_source(
        {"train": train_stats_df, "test": test_stats_df}, "dataset"
    )


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category frequencies between the training and test sets."""
    return exploration.compare_categories(
        *load_train_and_test(spark, data_dir), CATEGORICAL
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report categories and schools unseen in training, which would be encoded as all zeros."""
    return exploration.find_unseen_categories(
        *load_train_and_test(spark, data_dir), [*CATEGORICAL, SCHOOL_COLUMN]
    )


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and mean score of each missing-value pattern."""
    patterns_df = exploration.missing_value_patterns(
        load(spark, data_dir, "exam_train"), FEATURES, SCORE_COLUMN
    )
    return patterns_df.withColumnsRenamed(_SCORE_COLUMN_RENAMES)


def target_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score's mean, standard deviation and median per categorical feature value."""
    stats_df = exploration.label_by_category(
        load(spark, data_dir, "exam_train"), CATEGORICAL, SCORE_COLUMN
    )
    return stats_df.withColumnsRenamed(_SCORE_COLUMN_RENAMES)


def target_by_numeric_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score per decile of each numerical feature to reveal nonlinear effects."""
    bins_df = exploration.label_by_quantile(
        load(spark, data_dir, "exam_train"), NUMERICAL, SCORE_COLUMN, 10
    )
    return bins_df.withColumnsRenamed({"bin": "decile", **_SCORE_COLUMN_RENAMES})
