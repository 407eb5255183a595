"""Correctness and efficiency tests for gradient-boosted trees trained on binned rows."""

import gc
import uuid
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.regression import GBTRegressor

from foldwise import (
    Model,
    Preprocessor,
    Regressor,
    TrainingSet,
    cross_validate,
    hashed_folds,
)
from foldwise.operators.models import boosting, residuals
from foldwise.operators.models import training_set as training_sets
from foldwise.operators.models.boosted_trees import BoostedTrees
from foldwise.operators.models.mllib import save_model_artifact
from foldwise.operators.models.training_set import LABEL, VECTOR
from foldwise.operators.models.tree_bins import Bins, cut_points
from foldwise.plans.selection import select_by_holdout
from foldwise.sources.storage import ArtifactFolder
from tests import brute_force as bf
from tests.support import column, get_physical_plan

FEATURE_COLUMNS = (["hours", "level"], ["kind"])


def make_training_set(df, feature_cols=FEATURE_COLUMNS):
    features = Preprocessor(*feature_cols, scale_numerical=False).fit(df)
    return TrainingSet(df, features, "y", hashed_folds(["id"], 3))


def collect_predictions(predictions_df):
    return np.array(column(predictions_df.orderBy("id"), "prediction"))


def record_calls(monkeypatch, target, name):
    calls, original = [], getattr(target, name)

    def spy(*args):
        calls.append(args)
        return original(*args)

    monkeypatch.setattr(target, name, spy)
    return calls


def test_binned_rows_store_one_compact_code_and_a_label(sample_rows):
    data = make_training_set(sample_rows)
    blocks = residuals.BinnedRows.of(
        data.rows, data.features, LABEL, 900, 64
    ).blocks.collect()
    assert sum(block.codes.nbytes + block.values.nbytes for block in blocks) == 900 * (
        2 + 8
    )


def test_deep_trees_count_all_rows_across_tasks_and_passes(
    spark, sample, sample_rows, monkeypatch
):
    feature_cols = ["hours", "level"], ["clerk", "kind"]
    regressor = Regressor("gbdt", n_estimators=1, max_depth=8)
    single_task_model = regressor.fit(make_training_set(sample_rows, feature_cols))
    monkeypatch.setattr(residuals, "MIN_ROWS_PER_TASK", 200)
    monkeypatch.setattr(residuals, "MAX_SUMS_PER_PASS", 50_000)
    monkeypatch.setattr(residuals, "MAX_SUMS_COLLECTED", 1)
    model = regressor.fit(make_training_set(sample_rows.repartition(5), feature_cols))
    assert model.predictor == single_task_model.predictor

    encoder = bf.Encoder(sample, *feature_cols, scale=False)
    nodes = model.tree_nodes(spark).toPandas()
    expected, rows_per_node = bf.predict_with_trees(
        nodes, encoder(sample), encoder.names
    )
    assert nodes.leaf_value.count() > 64
    assert rows_per_node == dict(zip(zip(nodes.tree_no, nodes.node_no), nodes.n_rows))
    assert collect_predictions(model.predict(sample_rows)) == pytest.approx(expected)
    assert model.predict(sample_rows).columns == [*sample_rows.columns, "prediction"]


def test_bins_are_equal_frequency_and_separate_frequent_values(spark):
    df = spark.range(100_000).selectExpr("2e9 + id AS far", "double(id % 3) AS few")
    columns = ["far", "few", "1D", "IF(few = 0, double('inf'), 0D)"]
    large_value_cuts, *other_cuts = cut_points(df, columns, 100_000, 4)
    assert np.array(large_value_cuts) - 2e9 == pytest.approx(
        [25_000, 50_000, 75_000], abs=2_000
    )
    assert other_cuts == [[0.5, 1.5], [], [0.0]]


@pytest.mark.parametrize("categorical", [["kind"], ["kind", "clerk"]])
def test_fitted_and_imported_trees_match_mllib_predictions(
    spark, sample_rows, tmp_path, categorical
):
    data = make_training_set(sample_rows, (FEATURE_COLUMNS[0], categorical))
    params = {"maxIter": 5, "maxDepth": 3, "stepSize": 0.25, "maxBins": 255}
    model = GBTRegressor(featuresCol=VECTOR, labelCol=LABEL, **params).fit(
        data.vectors()
    )
    expected = collect_predictions(
        model.transform(data.features.with_vector(data.rows, VECTOR))
    )
    folder = ArtifactFolder(spark, str(tmp_path))
    metadata = {
        "model": save_model_artifact(folder, model),
        "center": 0.0,
        "scale": 1.0,
    }
    fitted = Regressor("gbdt", n_estimators=5, learning_rate=0.5).fit(data).predictor
    for trees in (fitted, BoostedTrees.from_document(metadata, folder)):
        actual = collect_predictions(
            trees.predict(data.rows, data.features, "prediction")
        )
        assert actual == pytest.approx(expected, rel=1e-9)


def test_model_selection_bins_once_for_candidates_and_once_for_refit(
    sample_rows, tmp_path, monkeypatch
):
    calls = record_calls(monkeypatch, residuals, "cut_points")
    candidates = [
        Regressor("gbdt", n_estimators=1, max_depth=depth) for depth in (1, 2, 3)
    ]
    scores = select_by_holdout(
        make_training_set(sample_rows), candidates, str(tmp_path)
    )
    assert len(calls) == 2 and [score.is_best for score in scores] == [
        False,
        False,
        True,
    ]


def test_cross_validation_reuses_encoded_rows_across_folds(sample_rows, monkeypatch):
    calls = record_calls(monkeypatch, residuals, "cut_points")
    cross_validate(
        make_training_set(sample_rows), Regressor("gbdt", n_estimators=1, max_depth=1)
    )
    assert (
        len(calls) == 3 and len({frozenset(df.inputFiles()) for df, *_ in calls}) == 1
    )
    assert not any("md5" in get_physical_plan(df) for df, *_ in calls)


def test_early_stopping_grows_each_tree_once(sample, sample_rows, monkeypatch):
    data = make_training_set(sample_rows)
    passes = record_calls(monkeypatch, residuals.Residuals, "sums")
    regressor = Regressor("gbdt", n_estimators=25, max_depth=1)
    model, stages = regressor.fit_with_early_stopping(data, held_out=1, patience=3)
    assert len(passes) == len(stages) == 25
    predictions = collect_predictions(model.predict(sample_rows))
    is_holdout = bf.assign_folds(sample.id, 3) == 1
    errors = [
        bf.rmse(sample.y[mask], predictions[mask]) for mask in (~is_holdout, is_holdout)
    ]
    assert stages[-1] == pytest.approx((25, *errors), rel=1e-9)


def test_folds_are_fitted_sequentially_when_table_exceeds_cache_limit(
    sample_rows, monkeypatch
):
    monkeypatch.setattr(boosting, "MAX_CACHED_ROWS_PER_CORE", 1)
    passes = record_calls(monkeypatch, residuals.Residuals, "sums")
    cross_validate(make_training_set(sample_rows), Regressor("gbdt", n_estimators=1))
    instances = [instance for instance, *_ in passes]
    assert len(set(instances)) == 3 and instances == [
        instance for instance in instances[::3] for _ in range(3)
    ]


def test_absolute_error_computes_quartiles_from_materialized_rows(
    sample_rows, monkeypatch
):
    data = make_training_set(sample_rows)
    calls = record_calls(monkeypatch, boosting, "histograms")
    Regressor("gbdt", loss="absolute_error", n_estimators=2, max_depth=1).fit(
        data, held_out=1
    )
    assert [set(df.inputFiles()) for df, _ in calls] == [
        set(data.stored().inputFiles())
    ]


def test_model_types_with_same_max_bin_reuse_bins(sample_rows, monkeypatch):
    data = make_training_set(sample_rows)
    calls = record_calls(monkeypatch, residuals, "cut_points")
    for model_type in ("gbdt", "gbdt_leafwise", "gbdt_regularized"):
        Regressor(model_type, n_estimators=1, max_depth=1).fit(data)
    assert [max_bin for *_, max_bin in calls] == [255, 256]


def test_each_level_below_root_takes_one_pass_over_at_most_half_the_rows(
    sample_rows, monkeypatch
):
    passes = record_calls(monkeypatch, residuals.Residuals, "sums")
    model = Regressor("gbdt_leafwise", n_estimators=1).fit(
        make_training_set(sample_rows)
    )
    (tree,) = model.predictor.trees
    rows_per_pass = [
        sum(tree[node_id].n_rows for node_id in node_ids)
        for _, _, node_ids, *_ in passes
    ]
    assert (
        len(rows_per_pass) == 5
        and rows_per_pass[0] == 900
        and max(rows_per_pass[1:]) <= 450
    )


def test_long_fit_truncates_lineage_and_unpersists_rdds(sample_rows, monkeypatch):
    monkeypatch.setattr(residuals, "TREES_PER_LINEAGE", 2 * residuals.TREES_PER_COPY)
    data = make_training_set(sample_rows)
    persist_calls = record_calls(monkeypatch, RDD, "persist")
    Regressor("gbdt", n_estimators=13, max_depth=1).fit(data)
    lineage_depths = [
        rdd.toDebugString().count(b"PythonRDD[") for rdd, _ in persist_calls
    ]
    assert lineage_depths == [1, 2, 1, 2, 1] and not any(
        rdd.is_cached for rdd, _ in persist_calls
    )


@contextmanager
def no_jobs(spark):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert not sc.statusTracker().getJobIdsForGroup(job_group)


def test_feature_importance_triggers_no_spark_jobs(spark, sample_rows):
    model = Regressor("gbdt", n_estimators=1).fit(make_training_set(sample_rows))
    with no_jobs(spark):
        importance_df = model.feature_importance(spark)
    assert sum(column(importance_df, "importance")) == pytest.approx(1)


def test_saving_loading_and_listing_trees_trigger_no_spark_jobs(
    spark, sample_rows, tmp_path
):
    model = Regressor("gbdt", n_estimators=1, max_depth=2).fit(
        make_training_set(sample_rows)
    )
    with no_jobs(spark):
        model.save(spark, str(tmp_path))
        loaded = Model.load(spark, str(tmp_path))
        nodes_df = loaded.tree_nodes(spark)
    assert loaded.predictor == model.predictor and nodes_df.count() == 7


def test_early_stopping_evaluates_each_tree_in_first_pass_of_next_tree(
    sample, sample_rows, monkeypatch
):
    data = make_training_set(sample_rows)
    passes = record_calls(monkeypatch, RDD, "reduce")
    regressor = Regressor("gbdt", n_estimators=5, max_depth=2)
    model, stages = regressor.fit_with_early_stopping(data, held_out=1)
    assert len(passes) == 5 * 2 + 1 and len(stages) == model.predictor.n_trees == 5
    is_holdout = bf.assign_folds(sample.id, 3) == 1
    for n_trees, *errors in stages:
        partial_ensemble = BoostedTrees(model.predictor.trees[:n_trees])
        predictions = collect_predictions(
            partial_ensemble.predict(data.rows, data.features, "prediction")
        )
        expected = [
            bf.rmse(sample.y[mask], predictions[mask])
            for mask in (~is_holdout, is_holdout)
        ]
        assert errors == pytest.approx(expected, rel=1e-9)


def test_workers_freeze_gc_to_avoid_rescanning_modules_after_each_pass(sample_rows):
    def is_gc_frozen(values):
        return np.full(len(values), gc.get_freeze_count() > len(gc.get_objects()))

    data = make_training_set(sample_rows)
    residual_rows = residuals.Residuals(
        residuals.BinnedRows.of(data.rows, data.features, LABEL, 900, 64), np.copy
    )
    (sums,) = residual_rows.sums({}, [1], is_gc_frozen, 1.0, [0])
    residual_rows.close()
    assert sums[-1] == 900 + 900j


def test_multiple_models_share_one_arrow_transfer(sample_rows):
    data = make_training_set(sample_rows)
    models = [
        Regressor("gbdt", n_estimators=1, max_depth=depth).fit(data)
        for depth in (1, 2, 3)
    ]
    scored_df = data.rows
    for i, model in enumerate(models):
        scored_df = model.predict_encoded(scored_df, f"model{i}")
    assert get_physical_plan(scored_df).count("ArrowEvalPython") == 1
    for i, model in enumerate(models):
        assert column(scored_df.orderBy("id"), f"model{i}") == list(
            collect_predictions(model.predict(sample_rows))
        )


def test_level_pass_applies_latest_trees_only_to_aggregated_rows(
    sample_rows, monkeypatch
):
    calls = record_calls(monkeypatch, RDD, "mapPartitions")
    model = Regressor("gbdt_leafwise", n_estimators=2, num_leaves=4).fit(
        make_training_set(sample_rows)
    )
    source_rdd, run_last_pass = [
        call for call in calls if getattr(call[1], "__name__", "") == "run"
    ][-1]
    blocks, scored_counts = source_rdd.collect(), []

    def fake_scorer(codes):
        scored_counts.append(codes.shape[1])
        return np.zeros(codes.shape[1])

    monkeypatch.setattr(Bins, "scorer", lambda *_: fake_scorer)
    monkeypatch.setattr(gc, "freeze", lambda: None)
    run_last_pass(iter(blocks))
    tree = model.predictor.trees[1]
    assert sum(scored_counts) == min(tree[2].n_rows, tree[3].n_rows)


def test_rows_without_folds_are_binned_without_a_copy(sample_rows, monkeypatch):
    data_with_folds = make_training_set(sample_rows)
    regressor = Regressor("gbdt", n_estimators=2)
    expected = regressor.fit(data_with_folds)
    calls = record_calls(monkeypatch, residuals, "cut_points")
    model = regressor.fit(TrainingSet(sample_rows, data_with_folds.features, "y"))
    assert [set(df.inputFiles()) for df, *_ in calls] == [set(sample_rows.inputFiles())]
    assert model.predictor == expected.predictor


def test_fit_with_holdout_hashes_keys_once(sample_rows, monkeypatch):
    data = make_training_set(sample_rows)
    calls = record_calls(monkeypatch, training_sets, "summarize")
    Regressor("gbdt", n_estimators=1, max_depth=1).fit(data, held_out=1)
    assert ["md5" in get_physical_plan(df) for df, *_ in calls] == [False]


@pytest.mark.parametrize("n_edges", [1, 2, 7, 8, 254, 255, 256, 70_000])
def test_numeric_binning_matches_searchsorted_without_calling_it(n_edges):
    class NoSearchsortedArray(np.ndarray):
        searchsorted = None

    edges = np.append(
        -np.inf, np.sort(np.random.default_rng(5).normal(size=n_edges - 1))
    )
    adjacent_values = [
        np.nextafter(edges, direction) for direction in (-np.inf, np.inf)
    ]
    values = np.concatenate([edges, *adjacent_values, [np.nan, np.inf, -0.0, 0.0]])
    bins = Bins([edges], [], [])
    bins.edges = [edges.view(NoSearchsortedArray)]
    assert np.array_equal(bins.encode(values[None]), [edges.searchsorted(values)])
