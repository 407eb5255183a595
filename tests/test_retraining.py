"""Tests for upserting records and selecting between the current and candidate models."""

import pytest

from foldwise import (
    EmptyFoldError,
    Model,
    Preprocessor,
    Regressor,
    evaluate,
    hashed_folds,
)
from foldwise.operators.evaluation import measures
from foldwise.operators.splitting import Folds
from foldwise.plans.retraining import (
    rows_after_merge,
    rows_before_merge,
    fit_current_and_candidate_features,
    retrain_and_select_model,
    upsert_latest_records,
)
from tests.support import assert_rows_equal, record_calls, get_physical_plan

FOLDS = hashed_folds(["id"])
PREPROCESSOR = Preprocessor(["hours", "level"], ["kind"])


def test_upsert_handles_null_keys_duplicate_keys_and_empty_inputs(table):
    existing = [(1, "a"), (1, "b"), (2, "c"), (2, "c"), (None, "d"), (3, None)]
    updates = [
        (1, "e", 1),
        (1, None, 2),
        (4, "f", 1),
        (4, "f", 1),
        (None, "g", 1),
        (None, "h", 2),
    ]
    existing_df = table(existing, "id int, v string")
    updates_df = table(updates, "id int, v string, day int")
    latest = [(1, None), (4, "f"), (None, "h")]
    for target_df, source_df, expected in [
        (existing_df, updates_df, existing[2:] + latest),
        (existing_df, updates_df.limit(0), existing),
        (existing_df.limit(0), updates_df, latest),
    ]:
        assert_rows_equal(
            upsert_latest_records(target_df, source_df, "id", ["day"]), expected
        )
        history_df = upsert_latest_records(
            target_df, source_df, "id", ["day"], with_history=True
        )
        assert_rows_equal(rows_before_merge(history_df), target_df)
        assert_rows_equal(rows_after_merge(history_df), expected)


@pytest.mark.parametrize("changed", ["id % 3 = 0", "true", "false"])
def test_features_from_shared_scans_match_separate_fits(spark, sample_rows, changed):
    df = sample_rows.selectExpr(
        "id", "hours", "IF(id % 6 = 0, 'old', kind) AS kind", "clerk"
    )
    updates_df = df.filter(changed).selectExpr(
        "id", "hours + 9 AS hours", "'new' AS kind", "upper(clerk) AS clerk", "1 AS day"
    )
    preprocessor = Preprocessor(["hours"], ["kind", "clerk"])
    history_df = upsert_latest_records(df, updates_df, "id", ["day"], with_history=True)
    actual = fit_current_and_candidate_features(history_df, preprocessor, FOLDS)
    tables = {
        "current": df,
        "candidate": upsert_latest_records(df, updates_df, "id", ["day"]),
    }
    for name, table_df in tables.items():
        expected = preprocessor.fit(table_df.filter(f"NOT ({FOLDS.held_out})"))
        assert_rows_equal(actual[name].catalog(spark), expected.catalog(spark), 1e-12)
        assert actual[name].input_types == expected.input_types


def test_empty_validation_fold_raises_without_saving_model(sample_rows, tmp_path):
    no_holdout_folds = Folds(2, "2")
    ridge = Regressor("ridge")
    with pytest.raises(EmptyFoldError):
        retrain_and_select_model(
            sample_rows,
            sample_rows,
            PREPROCESSOR,
            ridge,
            "y",
            no_holdout_folds,
            tmp_path,
        )
    assert not (tmp_path / "model").exists()


def test_both_models_are_validated_in_one_scan(
    spark, sample_rows, tmp_path, monkeypatch
):
    aggregate_calls = record_calls(monkeypatch, measures, "aggregate")
    small_df = sample_rows.filter("id < 20")
    result_df = retrain_and_select_model(
        small_df, sample_rows, PREPROCESSOR, Regressor("ridge"), "y", FOLDS, tmp_path
    )
    assert [get_physical_plan(df).count("FileScan") for df, *_ in aggregate_calls] == [
        1
    ]

    validation_df = sample_rows.filter(FOLDS.held_out)
    expected = []
    for name in ("current", "candidate"):
        predictions_df = Model.load(spark, str(tmp_path / name)).predict(validation_df)
        metrics = evaluate(predictions_df, "y", metrics=["rmse", "mae"]).first()
        expected.append((name, *metrics, name == "candidate"))
    assert_rows_equal(result_df.drop("n_samples", "n_features"), expected)


def test_current_model_is_kept_on_tie(sample_rows, tmp_path):
    df = sample_rows.selectExpr("id", "hours", "clerk", "0D AS y")
    preprocessor = Preprocessor(["hours"], ["clerk"])
    result_df = retrain_and_select_model(
        df, df, preprocessor, Regressor("ridge"), "y", FOLDS, tmp_path
    )
    expected = [("current", 0.0, True), ("candidate", 0.0, False)]
    assert_rows_equal(result_df.select("model_name", "rmse", "is_kept"), expected)


@pytest.mark.parametrize(
    "row", [(None, 1.0, 1.0), (1.0, 1.0, None), (1.0, float("nan"), 1.0)]
)
def test_validation_fails_on_missing_label_or_prediction(table, row):
    df = table([(1.0, 2.0, 3.0), row], "y double, a double, b double")
    with pytest.raises(Exception, match="has missing values"):
        measures.evaluate_models(df, "y", {"first": "a", "second": "b"}).collect()
