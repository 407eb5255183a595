import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise import evaluate
from foldwise.functions import metrics
from foldwise.functions.sql import chain, literal, quote, round_to_significant_bits
from foldwise.operators.evaluation.measures import (
    evaluate_complete_pairs,
    prediction_stats,
)
from foldwise.runtime import local_table
from tests.support import assert_rows_equal, column

PREDICTION_SCHEMA = "y double, prediction double"


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text() | st.floats(allow_nan=False), min_size=1, max_size=40))
def test_literals_round_trip(spark, values):
    values = [
        *values,
        "it's \\ ${env:HOME}",
        "",
        0.1,
        5e-324,
        -math.inf,
        2**62,
        True,
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_quote_escapes_special_characters_in_column_names(spark):
    df = spark.range(1).toDF("a.b `c`")
    assert df.selectExpr(f"{quote('a.b `c`')} + 1").first()[0] == 1


def test_long_operator_chain_does_not_overflow_stack(spark):
    assert spark.range(1, 2).selectExpr(chain("+", ["id"] * 2000)).first()[0] == 2000


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.floats(allow_nan=False), min_size=2, max_size=200), st.integers(2, 40)
)
def test_round_to_significant_bits_is_monotonic(spark, values, bits):
    values += [math.nextafter(value, 0) for value in values]
    df = local_table(spark, [(value,) for value in sorted(values)], "x double")
    rounded = column(
        df.selectExpr(f"{round_to_significant_bits('x', bits)} AS cell"), "cell"
    )
    assert rounded == sorted(rounded)


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(0, 1), (2, 1), (4, 6)], (3, math.sqrt(2), 4 / 3, 0.25, 0.5)),
        ([(5, 5), (5, 5)], (2, 0.0, 0.0, 1.0, 0.0)),
        ([(5, 4), (5, 5)], (2, math.sqrt(0.5), 0.5, 0.0, 0.1)),
        ([(0, 1), (0, 1)], (2, 1.0, 1.0, 0.0, math.inf)),
        ([(1e-300, 1)], (1, 1.0, 1.0, math.nan, 2.0**52)),
        ([], (0, None, None, None, None)),
    ],
)
def test_metric_edge_cases(table, pairs, expected):
    assert_rows_equal(evaluate(table(pairs, PREDICTION_SCHEMA), "y"), [expected])


def test_metrics_are_returned_in_requested_order(table):
    result_df = evaluate(
        table([(1, 2)], PREDICTION_SCHEMA), "y", metrics=["mae", "rmse", "mae"]
    )
    assert result_df.columns == ["n_rows", "mae", "rmse"]


@pytest.mark.parametrize("names", [["rmse", "accuracy"], ["RMSE"], []])
def test_rejects_unknown_or_empty_metrics(names):
    with pytest.raises(ValueError, match="etrics"):
        metrics.metric_names(names)


def test_missing_values_fail_evaluation_unless_skipped(spark):
    df = spark.range(3).selectExpr(
        "IF(id = 0, double('NaN'), id) AS y", "1D AS prediction"
    )
    with pytest.raises(Exception, match="y has missing values"):
        evaluate(df, "y").collect()
    assert_rows_equal(
        evaluate_complete_pairs(df, "y", "prediction", ["mae"]), [(2, 1, 0.5)]
    )


@pytest.mark.parametrize(
    ("metric", "pairs", "expected"),
    [
        (metrics.explained_variance, [(5, 3), (5, 3)], 1.0),
        (metrics.explained_variance, [(5, 3), (5, 4)], 0.0),
        (metrics.explained_variance, [(1, 11), (3, 13)], 1.0),
        (metrics.mean_squared_log_error, [(1, 1), (1, -1)], math.nan),
        (metrics.mean_relative_error, [(0, 1)], 2.0**52),
    ],
)
def test_additional_metric_edge_cases(table, metric, pairs, expected):
    assert_rows_equal(
        table(pairs, PREDICTION_SCHEMA).selectExpr(metric("y", "prediction")),
        [(expected,)],
    )


def test_constant_predictions_have_exactly_zero_stddev(table):
    df = table([(0.1,)] * 37 + [(math.nan,), (None,)], "prediction double")
    stats = prediction_stats(df).first()
    assert (stats.n_values, stats.n_missing, stats.std_prediction) == (37, 2, 0.0)
