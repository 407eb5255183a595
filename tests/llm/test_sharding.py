import math
from collections import Counter

import numpy as np
import pytest

from foldwise.llm import sharding
from foldwise.llm.sharding import sample_communication_matrix, shuffle_into_shards
from tests.llm.samples import EDGE_CASE_ROWS
from tests.support import assert_rows_equal, get_physical_plan


def places(n_rows, n_shards):
    return [(i % n_shards, i // n_shards) for i in range(n_rows)]


@pytest.mark.parametrize("n_shards", [1, 7, 40])
def test_shards_have_exact_sizes_and_contiguous_slots(spark, monkeypatch, n_shards):
    monkeypatch.setattr(sharding, "MIN_PARTITION_ROWS", 50)
    sharded_df = shuffle_into_shards(spark.range(1003), n_shards, ["id"])
    assert_rows_equal(sharded_df.select("shard", "slot"), places(1003, n_shards))
    assert sorted(row.id for row in sharded_df.collect()) == list(range(1003))
    assert_rows_equal(
        shuffle_into_shards(spark.range(1003).repartition(3), n_shards, ["id"]),
        sharded_df,
    )
    assert not any(
        keyword in get_physical_plan(sharded_df)
        for keyword in ("Python", "RDD", "SinglePartition")
    )


def test_row_order_is_random_and_depends_on_seed(spark):
    first_pdf, second_pdf = (
        shuffle_into_shards(spark.range(8000), 4, ["id"], seed)
        .toPandas()
        .sort_values("id")
        for seed in (1, 2)
    )
    series = [
        first_pdf.id,
        first_pdf.shard,
        first_pdf.slot,
        second_pdf.shard,
        second_pdf.slot,
    ]
    assert np.abs(np.corrcoef(series) - np.eye(5)).max() < 0.05


@pytest.mark.parametrize("key", ["id DIV 2", "IF(id % 3 = 0, 0, id)"])
def test_duplicate_rows_are_distributed_uniformly(spark, key):
    sharded_df = shuffle_into_shards(
        spark.range(9000).selectExpr(f"{key} AS id"), 3, ["id"]
    )
    assert_rows_equal(sharded_df.select("shard", "slot"), places(9000, 3))
    ids = sharded_df.toPandas().sort_values(["shard", "slot"]).id
    expected_adjacent_duplicates = sum(n * (n - 1) for n in ids.value_counts()) / 9000
    assert (ids.diff() == 0).sum() == pytest.approx(
        expected_adjacent_duplicates, rel=0.08, abs=5
    )


def test_communication_matrix_follows_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    sent = np.array([5, 4, 3])
    received = np.array([2, 6, 4])
    observed = Counter(
        sample_communication_matrix(sent, received, rng)[1, 1] for _ in range(4000)
    )
    for k in range(5):
        expected_probability = math.comb(6, k) * math.comb(6, 4 - k) / math.comb(12, 4)
        assert observed[k] / 4000 == pytest.approx(expected_probability, abs=0.025)


def test_communication_matrix_has_exact_marginals_for_a_trillion_rows():
    sent = np.full(8, 125 * 10**9)
    received = np.array([0, 10**12 - 3, 3])
    matrix = sample_communication_matrix(sent, received, np.random.default_rng(0))
    assert (matrix >= 0).all()
    assert (matrix.sum(axis=1) == sent).all() and (matrix.sum(axis=0) == received).all()


@pytest.mark.parametrize("n_shards", [4, 40])
def test_every_edge_case_row_is_assigned_a_slot(odd_documents, n_shards):
    sharded_df = shuffle_into_shards(odd_documents, n_shards)
    assert_rows_equal(
        sharded_df.select("shard", "slot"), places(len(EDGE_CASE_ROWS), n_shards)
    )
    assert_rows_equal(
        sharded_df.drop("shard", "slot"), odd_documents.drop("shard", "slot")
    )


def test_empty_table_has_no_shards(no_documents):
    assert shuffle_into_shards(no_documents, 3).count() == 0
