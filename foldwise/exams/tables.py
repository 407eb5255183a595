"""The application's table schemas, loaders and default training setup."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators.features.preprocessor import Preprocessor
from foldwise.operators.models.regressor import MODEL_DOCUMENT, Model, Regressor
from foldwise.operators.models.training_set import TrainingSet
from foldwise.operators.splitting import NO_FOLDS, Folds, hashed_folds
from foldwise.operators.validation import ColumnRoles
from foldwise.runtime import run_in_parallel
from foldwise.sources.storage import exists

# exam_train (labeled) and exam_test (to be scored) each have one row per student.
FEATURE_TYPES = {
    "age": "bigint",
    "gender": "string",
    "course": "string",
    "study_hours": "double",
    "class_attendance": "double",
    "internet_access": "string",
    "sleep_hours": "double",
    "sleep_quality": "string",
    "study_method": "string",
    "facility_rating": "string",
    "exam_difficulty": "string",
}
FEATURES = tuple(FEATURE_TYPES)
NUMERICAL = tuple(
    name for name, data_type in FEATURE_TYPES.items() if data_type != "string"
)
CATEGORICAL = tuple(
    name for name, data_type in FEATURE_TYPES.items() if data_type == "string"
)
SCORE_COLUMN = "exam_score"
SCHOOL_COLUMN = "school_id"
EXAM_ROLES = ColumnRoles(FEATURES, SCORE_COLUMN, "id")
EXAM_FOLDS = hashed_folds(["id"])
STANDARD_PREPROCESSOR = Preprocessor(NUMERICAL, CATEGORICAL)
UNSCALED_PREPROCESSOR = Preprocessor(NUMERICAL, CATEGORICAL, scale_numerical=False)

# survey_responses is a wide table with mixed column types; its label is the final grade.
RESPONSE_FEATURES = (
    "form_year",
    "siblings",
    "credits",
    "portal_seconds",
    "prior_grade",
    "commute_km",
    "screen_hours",
    "fee_paid",
    *(f"q{number:02}" for number in range(1, 25)),
    "home_region",
    "home_language",
    "housing",
    "form_variant",
)
GRADE_COLUMN = "final_grade"
RESPONSE_ID = "response_id"
RESPONSE_FOLDS = hashed_folds([RESPONSE_ID])


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the named table."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table."""
    return spark.read.parquet(table_path(data_dir, name))


def load_train_and_test(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the exam training and test tables in parallel."""
    return run_in_parallel(
        spark,
        [
            lambda: load(spark, data_dir, "exam_train"),
            lambda: load(spark, data_dir, "exam_test"),
        ],
    )


def build_exam_training_set(
    spark: SparkSession,
    data_dir: str,
    preprocessor: Preprocessor = STANDARD_PREPROCESSOR,
    folds: Folds = NO_FOLDS,
) -> TrainingSet:
    """Build a training set from ``exam_train``, fitting the preprocessor on all rows."""
    train_df = load(spark, data_dir, "exam_train")
    return TrainingSet(train_df, preprocessor.fit(train_df), SCORE_COLUMN, folds)


def load_or_fit_baseline(spark: SparkSession, data_dir: str, output_dir: str) -> Model:
    """Load the OLS model from ``output_dir/model``, fitting and saving it first if it is missing.

    This ensures that a resumed job uses the same model that produced its earlier output.
    """
    path = f"{output_dir}/model"
    if not exists(spark, f"{path}/{MODEL_DOCUMENT}"):
        Regressor("lr").fit(build_exam_training_set(spark, data_dir)).save(spark, path)
    return Model.load(spark, path)
