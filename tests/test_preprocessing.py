import math
import re
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from foldwise import FittedFeatures, NotFittedError, Preprocessor, hashed_folds
from foldwise.operators.features.target_encoding import TargetStatistics
from foldwise.operators.lookup import lookup_join
from tests import brute_force
from tests.support import assert_rows_equal, column, get_physical_plan, setting

NO_BROADCAST = ("spark.sql.autoBroadcastJoinThreshold", "-1")


def vectors(features, df):
    return np.array(
        [row.features.toArray() for row in features.transform(df).collect()]
    )


@pytest.mark.parametrize(
    ("strategy", "values", "fill"),
    [
        ("mean", [1, 2, 3, 10], 4.0),
        ("median", [1, 2, 3, 10], 2.5),
        ("most_frequent", [2, 2, 1, 1, 3], 1.0),
        ("constant", [], 0.0),
    ],
)
def test_imputes_nulls_and_nans(table, strategy, values, fill):
    df = table([(value,) for value in [*values, None, *[math.nan] * 3]], "x double")
    features = Preprocessor(impute_strategy=strategy, scale_numerical=False).fit(df)
    assert column(features.clean(df), "x") == [*values, *[fill] * 4]


def test_integer_median_is_not_truncated(table):
    assert (
        Preprocessor().fit(table([(1,), (2,), (None,)], "x int")).numerical[0].fill
        == 1.5
    )


def test_scaling_uses_population_stddev(table):
    df = table([(1,), (2,), (3,), (4,)], "x int")
    expected = np.array([-1.5, -0.5, 0.5, 1.5]) / math.sqrt(1.25)
    assert column(Preprocessor().fit(df).clean(df), "x") == pytest.approx(expected)


def test_constant_column_is_centered_but_not_scaled(table):
    features = Preprocessor().fit(table([(0.1,)] * 7 + [(None,)], "x double"))
    assert column(features.clean(table([(0.1,), (2.1,)], "x double")), "x") == [
        0.0,
        2.0,
    ]


def test_one_hot_imputes_mode_and_encodes_unseen_categories_as_zeros(table):
    features = Preprocessor().fit(
        table([("ba",), ("b.sc",), ("b.sc",)], "`my.course` string")
    )
    test_df = table([("ba",), ("phd",), (None,)], "`my.course` string")
    assert features.feature_names() == ["my.course_b.sc", "my.course_ba"]
    assert vectors(features, test_df).tolist() == [[0, 1], [0, 0], [1, 0]]


def test_infers_feature_types_only_when_no_features_are_listed(table):
    df = table(
        [(1, Decimal("2.50"), "a", True, date(2025, 1, 1), [1])],
        "small tinyint, price decimal(5,2), word string, flag boolean, day date, list array<int>",
    )
    assert Preprocessor().fit(df).feature_names() == ["small", "price", "word_a"]
    assert Preprocessor(["price"]).fit(df).feature_names() == ["price"]
    explicit_features = Preprocessor(categorical_features=["flag", "day", "price"]).fit(
        df
    )
    assert explicit_features.feature_names() == [
        "flag_true",
        "day_2025-01-01",
        "price_2.50",
    ]
    assert vectors(explicit_features, df).tolist() == [[1, 1, 1]]
    with pytest.raises(ValueError, match="list"):
        Preprocessor(categorical_features=["list"]).fit(df)


def test_numeric_categories_sort_by_value(table):
    df = table([(17.0,), (9.0,), (-1.0,), (math.nan,)], "age double")
    features = Preprocessor(categorical_features=["age"]).fit(df)
    assert features.feature_names() == ["age_-1.0", "age_9.0", "age_17.0"]
    assert vectors(features, df).argmax(axis=1).tolist() == [2, 1, 0, 0]


@pytest.mark.parametrize("data_type", ["double", "string"])
@pytest.mark.parametrize("values", [[], [(None,)]])
def test_error_names_feature_without_training_values(table, data_type, values):
    with pytest.raises(ValueError, match="'blank' has no training value"):
        Preprocessor().fit(table(values, f"blank {data_type}"))


def test_error_names_missing_columns(table):
    df = table([(1, 2)], "a int, b int")
    with pytest.raises(ValueError, match="'c'"):
        Preprocessor(["a", "c"]).fit(df)
    with pytest.raises(ValueError, match="'b'"):
        Preprocessor().fit(df).transform(df.drop("b"))


def test_rejects_unknown_strategy_and_use_before_fit(spark, tmp_path):
    with pytest.raises(ValueError, match="nearest"):
        Preprocessor(impute_strategy="nearest")
    with pytest.raises(NotFittedError):
        Preprocessor().transform(spark.range(1))
    with pytest.raises(NotFittedError):
        Preprocessor().save(spark, str(tmp_path))


def test_derived_features_require_only_referenced_columns(table):
    df = table([(6, 2, 0), (8, 0, 0), (5, 1, 0)], "a int, b int, unused int")
    preprocessor = Preprocessor(
        ["ratio"], scale_numerical=False, derived_features={"ratio": "try_divide(a, b)"}
    )
    features = preprocessor.fit(df)
    assert list(features.input_types) == ["a", "b"]
    assert column(features.clean(df.drop("unused")), "ratio") == [3, 4, 5]


def test_interactions_are_products_of_preprocessed_numerical_features(table):
    df = table([(2, 3, "x")], "a int, b int, c string")
    features = Preprocessor(scale_numerical=False, interactions=True).fit(df)
    assert features.feature_names() == ["a", "b", "a*a", "a*b", "b*b", "c_x"]
    assert vectors(features, df).tolist() == [[2, 3, 4, 6, 9, 1]]


def test_large_vocabularies_reload_as_tables_and_match_reference(
    spark, sample, sample_rows, tmp_path
):
    feature_lists = (["hours"], ["shop", "kind", "clerk"])
    Preprocessor(*feature_lists).fit(sample_rows.where("id < 800")).save(
        spark, str(tmp_path)
    )
    FittedFeatures.load(spark, str(tmp_path)).save(spark, str(tmp_path))
    features = FittedFeatures.load(spark, str(tmp_path))
    assert [vocabulary.column for vocabulary in features.tabled] == ["shop", "clerk"]

    encoder = brute_force.Encoder(sample[:800], *feature_lists)
    expected = encoder(sample)
    catalog_df = features.catalog(spark).select("feature_index", "feature_name")
    assert_rows_equal(catalog_df, enumerate(encoder.names))
    actual = features.transform(sample_rows).orderBy("id").collect()
    np.testing.assert_allclose(
        [row.features.toArray() for row in actual], expected, atol=1e-12
    )
    entries = [
        (i, j, encoder.names[j], expected[i, j]) for i, j in zip(*np.nonzero(expected))
    ]
    assert_rows_equal(features.matrix(sample_rows, "id"), entries)


@pytest.mark.parametrize("strategy", ["median", "mean", "most_frequent"])
def test_fit_without_each_fold_matches_separate_fits(spark, sample_rows, strategy):
    preprocessor = Preprocessor(["hours", "level"], ["kind"], impute_strategy=strategy)
    folds = hashed_folds(["id"], 2)
    for fold, actual in enumerate(
        preprocessor.fit_without_each_fold(sample_rows, folds), 1
    ):
        expected = preprocessor.fit(sample_rows.where(f"{folds.sql} <> {fold}"))
        assert_rows_equal(
            actual.catalog(spark), expected.catalog(spark), tolerance=1e-12
        )


def test_out_of_fold_target_encoding_does_not_leak_labels(sample_rows):
    folds = hashed_folds(["id"])

    def encode_held_out_fold(df):
        encoded_df = TargetStatistics(df, "shop", "y", folds).encode_out_of_fold(
            df, "mean"
        )
        return encoded_df.where(folds.held_out).select("id", "mean")

    perturbed_df = sample_rows.selectExpr(
        "id", "shop", f"IF({folds.held_out}, 1e15, y) AS y"
    )
    assert_rows_equal(
        encode_held_out_fold(perturbed_df),
        encode_held_out_fold(sample_rows),
        tolerance=1e-13,
    )


def test_target_encoding_without_other_folds_is_null(table):
    df = table([(1, 5, 2.0)], "id int, shop int, y double")
    statistics = TargetStatistics(df, "shop", "y", hashed_folds(["id"]))
    assert_rows_equal(
        statistics.encode_out_of_fold(df, "mean", "n").select("n", "mean"), [(0, None)]
    )


def test_non_broadcast_lookup_join_spreads_skewed_keys_across_partitions(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id END AS key"
    df = spark.range(0, 24_000, numPartitions=8).selectExpr("id", key_expr)
    lookup_df = spark.range(12_000).selectExpr("id AS key", "id * 2 AS value")
    with setting(spark, *NO_BROADCAST), setting(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        joined_df = lookup_join(df, lookup_df, ["key"])
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert_rows_equal(joined_df, df.join(lookup_df, "key", "left"))
        tasks = joined_df.selectExpr("key", "spark_partition_id() AS task").toPandas()
    assert (
        tasks[tasks.key == 1].task.nunique() > 3
        and tasks[tasks.key.isna()].task.nunique() > 3
    )


def test_large_lookup_table_is_semi_joined_instead_of_broadcast(spark):
    df = spark.range(-2, 3).toDF("key")
    keys_df = spark.range(10).toDF("key")
    with setting(spark, NO_BROADCAST[0], "10k"):
        small_df = lookup_join(df, keys_df.selectExpr("key", "'x' AS v"), ["key"])
        large_df = lookup_join(
            df, keys_df.selectExpr("key", "repeat('x', 5000) AS v"), ["key"]
        )
        assert re.findall(
            r"BroadcastHashJoin .*(Left\w+)", get_physical_plan(small_df)
        ) == ["LeftOuter"]
        assert re.findall(
            r"BroadcastHashJoin .*(Left\w+)", get_physical_plan(large_df)
        ) == ["LeftSemi"]
        expected = [(key, 5000 if key >= 0 else None) for key in range(-2, 3)]
        assert_rows_equal(large_df.selectExpr("key", "length(v)"), expected)
