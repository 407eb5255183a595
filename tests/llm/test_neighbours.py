import math

import numpy as np
import pytest

from foldwise.llm import neighbours
from foldwise.llm.hnsw import NO_NODE, Graph
from foldwise.llm.neighbours import VectorIndex
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_rows_equal

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def unit_vectors(rng, n_rows):
    vectors = rng.normal(size=(n_rows, 48))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def uneven_norms(rng, n_rows):
    return unit_vectors(rng, n_rows) * rng.lognormal(0, 0.7, (n_rows, 1))


def a_third_near_copies(rng, n_rows):
    vectors = unit_vectors(rng, n_rows)
    vectors[::3] = vectors[0] + rng.normal(0, 0.005, vectors[::3].shape)
    return vectors


def far_clusters(rng, n_rows):
    centroids = unit_vectors(rng, 12)[rng.integers(0, 12, n_rows)]
    return centroids + 0.1 * unit_vectors(rng, n_rows)


@pytest.mark.parametrize(
    "make", [unit_vectors, uneven_norms, a_third_near_copies, far_clusters]
)
def test_hnsw_graph_finds_neighbours_of_unseen_queries(make):
    vectors = make(np.random.default_rng(0), 2600).astype(np.float32)
    queries, vectors = vectors[:100], vectors[100:]
    graph = Graph.build(vectors, degree=16, beam_width=64)
    assert [layer.shape for layer in graph.layers] == [(2500, 32), (156, 16), (9, 16)]
    assert all(
        NO_NODE <= layer.min() and layer.max() < len(layer) for layer in graph.layers
    )
    expected = np.argsort(-queries @ vectors.T, axis=1)[:, :10]
    actual = graph.search(queries, 128)[:, :10]
    assert np.mean([len(set(a) & set(b)) for a, b in zip(actual, expected)]) >= 9


def test_beam_width_increases_when_recall_is_below_target(table):
    vectors = unit_vectors(np.random.default_rng(2), 6000)
    df = table(enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = VectorIndex.build(df, degree=6)
    query_df = df.where("vec_id % 50 = 0")
    narrow_beam_params = {"k": 10, "beam_width": 11, "skip_own_id": True}
    assert index.recall(query_df, **narrow_beam_params, target_recall=0) < 0.8
    assert index.recall(query_df, **narrow_beam_params) > 0.9


def test_float32_vectors_are_stored_as_float32_and_scored_as_float64(table):
    vectors = uneven_norms(np.random.default_rng(3), 300).astype(np.float32)
    df = table(enumerate(vectors.tolist()), "vec_id long, embedding array<float>")
    index = VectorIndex.build(df)
    assert index.shards.selectExpr("sum(length(vectors))").first()[0] == vectors.nbytes
    result = index.search(df, 3).toPandas()
    terms = vectors[result.query_id].astype(float) * vectors[result.vec_id]
    assert len(result) == 900 and (result.score == terms.cumsum(axis=1)[:, -1]).all()


def test_sharded_search_meets_target_recall_with_exact_scores(
    spark, table, monkeypatch, tmp_path
):
    monkeypatch.setattr(neighbours, "VALUES_PER_QUERY_BLOCK", 5000)
    vectors = a_third_near_copies(np.random.default_rng(1), 6000)
    df = table(enumerate(vectors.tolist()), VECTOR_SCHEMA)
    VectorIndex.build(df, str(tmp_path / "index"))
    index = VectorIndex.load(spark, str(tmp_path / "index"))
    assert index.shards.selectExpr("sum(size(ids))").first()[0] == 6000
    result = index.search(df.where("vec_id % 50 = 0"), 20, skip_own_id=True).toPandas()
    dot_products = vectors[::50] @ vectors.T
    assert np.allclose(
        result.score, dot_products[result.query_id // 50, result.vec_id], atol=1e-14
    )
    dot_products[range(120), range(0, 6000, 50)] = -np.inf
    expected = {
        (50 * q, v)
        for q, top_ids in enumerate(np.argsort(-dot_products)[:, :20])
        for v in top_ids
    }
    assert len(result) == len(expected)
    recall = len(expected & set(zip(result.query_id, result.vec_id))) / len(expected)
    assert (
        index.recall(df.where("vec_id % 50 = 0"), 20, skip_own_id=True)
        == recall
        >= 0.95
    )


def test_ties_between_duplicates_are_broken_by_smallest_id(table):
    df = table(
        [(n, [1.0, 2.0] if n % 3 else [0.5, n / 1000]) for n in range(900)],
        VECTOR_SCHEMA,
    )
    result = VectorIndex.build(df).search(df.where("vec_id = 2"), 4, skip_own_id=True)
    assert_rows_equal(
        result, [(2, rank, vec_id, 5.0) for rank, vec_id in enumerate([1, 4, 5, 7], 1)]
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-1e100, 1.0]),
        *[(3, [2.0, 2.0])] * 2,
        (3, [1.0, 9.0]),
    ]
    data = [
        *enumerate(invalid_vectors, 10),
        *valid_rows,
        (None, [9.0, 9.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    data = with_conflicting_columns(table(data, VECTOR_SCHEMA))
    result = VectorIndex.build(data).search(
        data.where("vec_id NOT IN (2, 3)"), 5, skip_own_id=True
    )
    assert_rows_equal(result, [(1, 1, 3, 2.0), (1, 2, 2, -1e100)])


def test_empty_tables(table):
    empty_df = table([], VECTOR_SCHEMA)
    single_row_df = table([(1, [1.0])], VECTOR_SCHEMA)
    assert VectorIndex.build(empty_df).search(single_row_df, 3).count() == 0
    assert VectorIndex.build(single_row_df).search(empty_df, 3).count() == 0
