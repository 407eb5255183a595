"""Tests for exploratory statistics, using inputs small enough to verify by hand."""

import math

import pytest

from foldwise.operators.stats import exploration
from foldwise.operators.stats.correlation import pairwise_correlations
from foldwise.operators.stats.exploration import (
    find_unseen_categories,
    label_by_quantile,
)
from tests.support import assert_rows_equal


def test_correlations_use_pairwise_complete_rows(table):
    rows = [
        (1, 1.0, 7),
        (2, 3.0, 7),
        (3, 2.0, None),
        (9, math.nan, 5),
        (None, 8.0, None),
    ]
    actual = pairwise_correlations(
        table(rows, "a int, b double, c int"), ["a", "b", "c"]
    )
    assert_rows_equal(
        actual, [("a", "b", 3, 0.5), ("a", "c", 3, -30 / 912**0.5), ("b", "c", 2, None)]
    )


@pytest.mark.parametrize("max_listed_bins", [2, 3])
def test_cumulative_fractions_are_independent_of_bin_limit(
    table, monkeypatch, max_listed_bins
):
    monkeypatch.setattr(exploration, "MAX_LISTED_BINS", max_listed_bins)
    actual = exploration.histogram(
        table([(100.0,), (5.0,), (-0.5,), (9.9,)], "y double"), "y", 5
    )
    assert_rows_equal(
        actual, [(-5, 1, 0.25, 0.25), (5, 2, 0.5, 0.75), (100, 1, 0.25, 1.0)]
    )
    assert exploration.histogram(table([], "y double"), "y", 5).isEmpty()


def test_ties_share_a_bin_and_missing_values_are_binned_separately(table):
    rows = [(1.0, 10.0), (1.0, 20.0), (1.0, 60.0), (2.0, 5.0), (3.0, 7.0), (None, 1.0)]
    actual = label_by_quantile(
        table([*rows, (math.nan, 3.0)], "x double, y double"), ["x"], "y", 2
    )
    expected = [(0, 2, None, None, 2.0), (1, 3, 1.0, 1.0, 30.0), (2, 2, 2.0, 3.0, 6.0)]
    assert_rows_equal(actual, [("x", *row) for row in expected])


def test_unseen_categories_use_exact_match_and_break_ties_lexicographically(table):
    train_df = table(
        [("a", 1, "x"), (None, 2, "x")], "word string, code int, same string"
    )
    test_df = table(
        [("A", 9, "x"), ("a ", 10, None), ("a ", 1, "x"), (None, None, "x")],
        train_df.schema,
    )
    expected = [("word", 3, 2, "a "), ("code", 2, 2, "10"), ("same", 0, 0, None)]
    assert_rows_equal(
        find_unseen_categories(train_df, test_df, train_df.columns), expected
    )
