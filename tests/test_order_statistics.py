"""Tests for exact quantiles, group medians, running totals and folds; all must avoid a global sort."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise import balanced_folds, hashed_folds
from foldwise.functions.sql import number
from foldwise.operators import splitting
from foldwise.operators.ranking import with_running_total
from foldwise.operators.stats import quantiles as exact
from foldwise.operators.stats.group_medians import summarize_groups
from foldwise.runtime import local_table
from tests import brute_force
from tests.support import assert_rows_equal, column, get_physical_plan

FRACTIONS = [0, 0.01, 0.25, 0.5, 0.9, 1]


@pytest.fixture(scope="module")
def hard_columns():
    rng, n_rows = np.random.default_rng(0), 20_000
    return pd.DataFrame(
        {
            "smooth": rng.normal(0, 1, n_rows),
            "far_from_zero": 1.7e9 + rng.normal(0, 1, n_rows),
            "long_tail": rng.lognormal(0, 12, n_rows),
            "tiny": rng.normal(0, 1e-30, n_rows),
            "huge": rng.uniform(1e100, 1e101, n_rows),
            "hot_value": np.where(rng.random(n_rows) < 1 / 3, 0.5, rng.random(n_rows)),
            "two_clusters": rng.normal(0, 1e-9, n_rows) + np.arange(n_rows) % 2 * 1e6,
        }
    )


def compute_quantiles(df, probabilities, rank_error=0.0):
    histograms = exact.histograms(df, [number(name) for name in df.columns])
    return exact.quantiles(df, histograms, probabilities, rank_error)


@pytest.mark.parametrize("cells", [16, exact.MAX_CELLS_PER_BRACKET])
def test_quantiles_are_exact_regardless_of_pass_count(
    spark, hard_columns, monkeypatch, cells
):
    monkeypatch.setattr(exact, "MAX_CELLS_PER_BRACKET", cells)
    df = spark.createDataFrame(pa.Table.from_pandas(hard_columns)).checkpoint()
    expected = np.quantile(hard_columns, FRACTIONS, axis=0).T
    np.testing.assert_allclose(compute_quantiles(df, FRACTIONS), expected, rtol=1e-12)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.floats(-1e150, 1e150) | st.floats(1, 1.001), min_size=1, max_size=60)
)
def test_median_of_arbitrary_values(spark, values):
    df = local_table(spark, [(value,) for value in [*values, None, np.nan]], "x double")
    assert compute_quantiles(df, [0.5]) == [
        [pytest.approx(np.median(values), rel=1e-12, abs=1e-300)]
    ]


def test_approximate_quantiles_stay_within_rank_error(spark, hard_columns):
    df = spark.createDataFrame(pa.Table.from_pandas(hard_columns)).checkpoint()
    for name, (median,) in zip(
        hard_columns, compute_quantiles(df, [0.5], rank_error=0.01)
    ):
        values = hard_columns[name]
        assert max((values < median).mean(), (values > median).mean()) <= 0.51


def test_quantiles_are_none_for_empty_or_all_missing_columns(table):
    assert compute_quantiles(table([(None,), (np.nan,)], "x double"), [0.5]) == [[None]]
    assert compute_quantiles(table([], "x double"), [0.25, 0.5]) == [[None, None]]


def test_quantiles_reject_infinite_values(table):
    with pytest.raises(ValueError, match="infinite"):
        compute_quantiles(table([(1.0,), (np.inf,)], "x double"), [0.5])


def test_group_medians_of_continuous_values(spark, hard_columns):
    pdf = hard_columns.melt(var_name="key")
    pdf = pd.concat(
        [pdf, pd.DataFrame({"key": ["one", "two", "two"], "value": [1, 2, 4.0]})]
    )
    expected = [
        (key, len(v), v.mean(), v.std() if len(v) > 1 else None, v.median())
        for key, v in pdf.groupby("key").value
    ]
    df = spark.createDataFrame(
        pa.Table.from_pandas(pdf, preserve_index=False)
    ).checkpoint()
    result = summarize_groups(df, ["key"])
    assert_rows_equal(result, expected, tolerance=1e-6)
    assert dict(result.select("key", "median").collect()) == {
        row[0]: row[4] for row in expected
    }


def test_running_totals_span_partitions(spark, table):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        totals_df = with_running_total(
            spark.range(500).repartition(5), "id", "id", "total"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_rows_equal(totals_df, [(n, n * (n + 1) // 2) for n in range(500)])
    assert "SinglePartition" not in get_physical_plan(totals_df)
    assert with_running_total(table([], "id bigint"), "id", "1", "total").isEmpty()


def test_hashed_folds_depend_only_on_key_and_seed(table):
    keys = [0, 1, -7, 2**63 - 1, *range(100, 150)]
    assigned_df = hashed_folds(["id"]).assign(
        table([(key,) for key in keys], "id bigint")
    )
    assert column(assigned_df, "fold") == list(brute_force.assign_folds(keys))
    assert hashed_folds(["id"], seed=1) != hashed_folds(["id"])


@pytest.mark.parametrize(
    ("n_rows", "sizes"),
    [(5, [1] * 5), (9, [2, 2, 2, 2, 1]), (50_002, [10_001] * 2 + [10_000] * 3)],
)
def test_balanced_folds_have_exact_sizes(spark, monkeypatch, n_rows, sizes):
    monkeypatch.setattr(splitting, "MAX_KEYS_SORTED_PER_CUT", 10)
    df = spark.range(n_rows)
    assigned_df = balanced_folds(df, ["id"]).assign(df)
    assert_rows_equal(assigned_df.groupBy("fold").count(), enumerate(sizes, 1))
    assert "Exchange" not in get_physical_plan(assigned_df)


def test_balanced_folds_ignore_partitioning_and_keep_duplicate_keys_together(spark):
    df = spark.range(900).selectExpr("concat('k', IF(id < 300, 0, id)) AS key")
    folds = balanced_folds(df, ["key"], 3)
    assert folds == balanced_folds(df.repartition(7), ["key"], 3)
    assert folds.assign(df).distinct().count() == 601


@pytest.mark.parametrize("count", [1, 0, 2.5, 10])
def test_invalid_fold_counts_are_rejected(spark, count):
    with pytest.raises(ValueError, match="folds"):
        balanced_folds(spark.range(9), ["id"], count)


def test_write_holdout_overwrites_previous_split(spark, tmp_path):
    splitting.write_holdout(spark.range(500), hashed_folds(["id"]), str(tmp_path))
    splits = splitting.write_holdout(
        spark.range(100), hashed_folds(["id"]), str(tmp_path)
    )
    holdout_mask = brute_force.assign_folds(range(100)) == 1
    assert sorted(column(splits["validation"], "id")) == list(
        np.flatnonzero(holdout_mask)
    )
    assert sorted(column(splits["train"], "id")) == list(np.flatnonzero(~holdout_mask))
