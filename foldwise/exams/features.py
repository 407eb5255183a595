"""Individual preprocessing steps, fitted on the training set and applied to the test set."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from foldwise.exams.tables import (
    CATEGORICAL,
    EXAM_FOLDS,
    NUMERICAL,
    RESPONSE_FEATURES,
    SCHOOL_COLUMN,
    SCORE_COLUMN,
    STANDARD_PREPROCESSOR,
    UNSCALED_PREPROCESSOR,
    load,
    load_train_and_test,
)
from foldwise.frames import select, union_with_source
from foldwise.operators.features.fitted import FittedFeatures, impute_numeric_columns
from foldwise.operators.features.preprocessor import CONSTANT_FILL, Preprocessor
from foldwise.operators.features.target_encoding import (
    DEFAULT_SMOOTHING,
    TargetStatistics,
)
from foldwise.operators.features.vocabulary import Vocabulary
from foldwise.runtime import unique_shared_path


def _null_if_out_of_range(column: str, low: int, high: int) -> str:
    """Build SQL that nulls NaN and out-of-range values so they cannot corrupt derived features."""
    return f"(CASE WHEN {column} >= {low} AND {column} <= {high} THEN {column} END)"


_STUDY = _null_if_out_of_range("study_hours", 0, 24)
_SLEEP = _null_if_out_of_range("sleep_hours", 1, 24)
_ATTENDANCE = _null_if_out_of_range("class_attendance", 0, 100)

DERIVED_NUMERICAL_FEATURES = {
    "engaged_hours": f"{_STUDY} * {_ATTENDANCE} / 100",
    "study_sleep_ratio": f"{_STUDY} / {_SLEEP}",
    "sleep_debt": f"CASE WHEN {_SLEEP} >= 8 THEN 0 ELSE 8 - {_SLEEP} END",
    "restful_sleep": (
        f"{_SLEEP} * CASE sleep_quality WHEN 'poor' THEN 2 WHEN 'average' THEN 3"
        " WHEN 'good' THEN 4 END / 4"
    ),
}
DERIVED_CATEGORICAL_FEATURES = {
    "attendance_band": (
        f"CASE WHEN {_ATTENDANCE} < 60 THEN 'low' WHEN {_ATTENDANCE} < 85 THEN 'regular'"
        f" WHEN {_ATTENDANCE} >= 85 THEN 'high' END"
    ),
}


def _clean_test_data(
    spark: SparkSession, data_dir: str, preprocessor: Preprocessor
) -> DataFrame:
    train_df, test_df = load_train_and_test(spark, data_dir)
    columns = [*preprocessor.numerical_features, *preprocessor.categorical_features]
    return select(preprocessor.fit(train_df).clean(test_df), ["id", *columns])


def _make_imputer(strategy: str) -> Preprocessor:
    return Preprocessor(NUMERICAL, scale_numerical=False, impute_strategy=strategy)


def _save_and_reload(
    spark: SparkSession, features: FittedFeatures, output_dir: str | None
) -> FittedFeatures:
    """Save fitted features and reload them as a downstream job would."""
    features_dir = output_dir or unique_shared_path(spark, "features")
    features.save(spark, features_dir)
    return FittedFeatures.load(spark, features_dir)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numerical values with training means."""
    return _clean_test_data(spark, data_dir, _make_imputer("mean"))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numerical values with exact training medians."""
    return _clean_test_data(spark, data_dir, _make_imputer("median"))


def impute_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numerical values with approximate medians (0.1% rank error, fewer passes)."""
    return _clean_test_data(
        spark, data_dir, replace(_make_imputer("median"), median_rank_error=0.001)
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numerical values with the most frequent training value."""
    return _clean_test_data(spark, data_dir, _make_imputer("most_frequent"))


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numerical values with zero, which requires no training data."""
    test_df = select(load(spark, data_dir, "exam_test"), ["id", *NUMERICAL])
    return impute_numeric_columns(test_df, dict.fromkeys(NUMERICAL, CONSTANT_FILL))


def impute_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical values with the most frequent training category."""
    return _clean_test_data(
        spark, data_dir, Preprocessor(categorical_features=CATEGORICAL)
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardize the numerical features of both datasets using training statistics."""
    train_df, test_df = load_train_and_test(spark, data_dir)
    combined_df = union_with_source({"train": train_df, "test": test_df}, "dataset")
    return select(
        Preprocessor(NUMERICAL).fit(train_df).clean(combined_df),
        ["dataset", "id", *NUMERICAL],
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot index of each categorical feature, or null for an unseen value."""
    train_df, test_df = load_train_and_test(spark, data_dir)
    features = Preprocessor(categorical_features=CATEGORICAL).fit(train_df)
    index_columns = [f"{name}_slot" for name in CATEGORICAL]
    for vocabulary, column in zip(features.categorical, index_columns):
        test_df = vocabulary.with_slot(test_df, column)
    cast_exprs = [f"int({column}) AS {column}" for column in index_columns]
    return test_df.selectExpr(
        "id", *cast_exprs, f"int({features.width}) AS n_indicators"
    )


def one_hot_schools(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index each student's school using the saved vocabulary, which grows with the table."""
    train_df, test_df = load_train_and_test(spark, data_dir)
    vocabulary = Vocabulary.from_rows(train_df, SCHOOL_COLUMN)
    features = FittedFeatures(
        input_types={SCHOOL_COLUMN: vocabulary.data_type}, categorical=[vocabulary]
    )
    (loaded_vocabulary,) = _save_and_reload(spark, features, output_dir).categorical
    return loaded_vocabulary.with_slot(test_df, "slot").selectExpr(
        "id",
        f"{loaded_vocabulary.filled} AS {SCHOOL_COLUMN}",
        "slot",
        f"bigint({loaded_vocabulary.size}) AS n_indicators",
    )


def fit_preprocessor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the standard features; return their names, fill values and scaling stats."""
    features = STANDARD_PREPROCESSOR.fit(load(spark, data_dir, "exam_train"))
    return _save_and_reload(spark, features, output_dir).catalog(spark)


def fit_preprocessor_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like :func:`fit_preprocessor` for the survey, inferring feature types from the schema."""
    features = Preprocessor().fit(
        load(spark, data_dir, "survey_responses"), RESPONSE_FEATURES
    )
    return _save_and_reload(spark, features, output_dir).catalog(spark)


def feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the test feature matrix in long format from saved and reloaded features."""
    train_df, test_df = load_train_and_test(spark, data_dir)
    return _save_and_reload(
        spark, STANDARD_PREPROCESSOR.fit(train_df), output_dir
    ).matrix(test_df, "id")


def feature_matrix_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the matrix from explicit feature lists: mean imputation, unscaled, categorical age."""
    train_df, test_df = load_train_and_test(spark, data_dir)
    preprocessor = Preprocessor(
        numerical_features=["sleep_hours", "study_hours"],
        categorical_features=["course", "age"],
        scale_numerical=False,
        impute_strategy="mean",
    )
    return preprocessor.fit(train_df).matrix(test_df, "id")


def domain_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive study, attendance and sleep features for both datasets from saved expressions.

    A derived feature with missing or invalid inputs is imputed with its training median or mode.
    """
    train_df, test_df = load_train_and_test(spark, data_dir)
    preprocessor = replace(
        UNSCALED_PREPROCESSOR,
        numerical_features=[*NUMERICAL, *DERIVED_NUMERICAL_FEATURES],
        categorical_features=[*CATEGORICAL, *DERIVED_CATEGORICAL_FEATURES],
        derived_features={**DERIVED_NUMERICAL_FEATURES, **DERIVED_CATEGORICAL_FEATURES},
    )
    features = _save_and_reload(spark, preprocessor.fit(train_df), output_dir)
    combined_df = union_with_source({"train": train_df, "test": test_df}, "dataset")
    return select(features.clean(combined_df), ["dataset", "id", *features.derived])


def target_encode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    smoothing: float = DEFAULT_SMOOTHING,
) -> DataFrame:
    """Target-encode each test row's school as its smoothed mean score, using saved encodings."""
    train_df, test_df = load_train_and_test(spark, data_dir)
    encoding = TargetStatistics(
        train_df, SCHOOL_COLUMN, SCORE_COLUMN, smoothing=smoothing
    ).encoding()
    features = FittedFeatures(
        input_types={SCHOOL_COLUMN: "bigint"}, target_encodings=[encoding]
    )
    (loaded_encoding,) = _save_and_reload(spark, features, output_dir).target_encodings
    encoded_df = loaded_encoding.encode(test_df, "school_encoded", "school_rows")
    return encoded_df.select("id", "school_rows", "school_encoded")


def target_encode_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each training row's school from the other folds to avoid target leakage."""
    train_df = load(spark, data_dir, "exam_train")
    target_stats = TargetStatistics(train_df, SCHOOL_COLUMN, SCORE_COLUMN, EXAM_FOLDS)
    with_folds_df = EXAM_FOLDS.assign(train_df)
    encoded_df = target_stats.encode_out_of_fold(
        with_folds_df, "school_encoded", "school_rows"
    )
    return encoded_df.select("id", "fold", "school_rows", "school_encoded")
