"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard.

Rows are hash-partitioned into shards of bounded size, so dense clusters are spread across all of
them. Each shard is stored as one row of flat arrays. Queries are partitioned into blocks, each task
searches one shard for one block, and only the per-shard top-k results are shuffled and merged.

The required beam width grows with the graph size and the spread of the vectors. Each task therefore
checks ``N_PROBES`` of its queries against brute-force search first, and widens its beam as needed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.hnsw import BATCH_ROWS, NO_NODE, Graph
from foldwise.llm.rows import column, group_by_partition_id
from foldwise.llm.texts import lengths_to_offsets, ranges
from foldwise.runtime import unique_shared_path
from foldwise.workers import ship_package

VALUES_PER_SHARD = 1 << 22
VALUES_PER_QUERY_BLOCK = 1 << 22
ROW_OVERHEAD_VALUES = 16
MIN_SHARDS = 6
N_PROBES = 64

_SHARD_SCHEMA = (
    "shard int, dimensions int, vectors binary, neighbours array<array<int>>, "
    "degrees array<long>, ids array<long>, n_copies array<long>"
)
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class VectorIndex:
    """Sharded index with one row per graph. Duplicate vectors share a node that lists their ids."""

    shards: DataFrame

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        path: str | None = None,
        degree: int = 16,
        beam_width: int = 64,
        seed: int = 42,
        id_column: str = "vec_id",
        vector: str = "embedding",
    ) -> "VectorIndex":
        """Index all valid rows and write the index to ``path`` or the shared directory.

        A row is skipped if its integer id is null, or its vector is null, empty, zero or has a
        null or non-finite component. Duplicate rows count once. Vectors of different dimensions get
        separate graphs. Other columns are ignored. Empty input produces an empty index.
        """
        if degree < 2 or beam_width < 1:
            raise ValueError(
                "The degree must be at least 2, and the beam at least 1 wide"
            )
        spark = rows.sparkSession
        ship_package(spark)
        valid_rows = _select_valid_vectors(rows, id_column, vector)
        n_shards = max(
            _required_partition_count(valid_rows, VALUES_PER_SHARD), MIN_SHARDS
        )

        def build_shard(group: pa.Table) -> pa.Table:
            shard = {"shard": np.int32(group["shard"][0].as_py())}
            graphs = (
                _build_shard_index(*dim_group, degree, beam_width, seed)
                for dim_group in _group_by_dimension(group)
            )
            return pa.Table.from_pylist([shard | graph for graph in graphs])

        path = path or unique_shared_path(spark, "vector-index")
        shards = group_by_partition_id(
            valid_rows, "shard", _hash_partition_id(n_shards), n_shards
        )
        shards.applyInArrow(build_shard, _SHARD_SCHEMA).write.parquet(path)
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorIndex":
        """Load the index that :meth:`build` wrote to ``path``."""
        return cls(spark.read.schema(_SHARD_SCHEMA).parquet(path))

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam_width: int | None = 160,
        skip_own_id: bool = False,
        id_column: str = "vec_id",
        vector: str = "embedding",
        target_recall: float = 0.95,
    ) -> DataFrame:
        """Return each query's top ``k`` hits as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        The score is the inner product of the original vectors in double precision. Ranks start at
        1, with ties broken by the smaller id. The beam starts at ``beam_width`` and grows by up to
        16x in shards whose probe queries miss ``target_recall``; ``beam_width=None`` runs an exact
        search. Invalid queries (see :meth:`build`) produce no rows. Queries are only compared with
        vectors of the same dimension. If an id has several vectors, its highest score is used.
        """
        if k < 1:
            raise ValueError(f"A search needs at least one neighbour, not {k}")
        ship_package(queries.sparkSession)
        valid_queries = _select_valid_vectors(queries, id_column, vector)
        n_blocks = _required_partition_count(valid_queries, VALUES_PER_QUERY_BLOCK)
        n_shards = (self.shards.agg(F.max("shard")).first()[0] or 0) + 1
        n_tasks = n_blocks * n_shards
        first_task = _hash_partition_id(n_blocks) * n_shards
        shard_task_ids = F.explode(
            F.sequence("shard", F.lit(n_tasks - 1), F.lit(n_shards))
        )
        query_task_ids = F.explode(F.sequence(first_task, first_task + n_shards - 1))
        shards = group_by_partition_id(self.shards, "task", shard_task_ids, n_tasks)
        blocks = group_by_partition_id(valid_queries, "task", query_task_ids, n_tasks)

        # Rows are hash-partitioned, so a shard rarely holds more than twice its share of the top k.
        probe_k = min(k, 2 * -(-k // n_shards)) + skip_own_id

        def search_shard(graphs: pa.Table, block: pa.Table) -> pa.Table:
            results = [_SEARCH_RESULT_SCHEMA.empty_table()]
            for ids, vectors in _group_by_dimension(block):
                graph_row = graphs.filter(
                    graphs["dimensions"].to_numpy() == vectors.shape[1]
                )
                if len(graph_row):
                    shard, width = _Shard(graph_row), beam_width
                    if width is not None:
                        width = shard.beam_for(
                            vectors, probe_k, max(width, k + 1), target_recall
                        )
                    results.append(shard.search(ids, vectors, k, width, skip_own_id))
            return pa.concat_tables(results)

        schema = "query_id long, vec_id long, score double"
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (
            shards.cogroup(blocks)
            .applyInArrow(search_shard, schema)
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .where(F.col("rank") <= k)
        )

    def recall(self, queries: DataFrame, k: int, **kwargs) -> float | None:
        """Return recall@k for :meth:`search`, or None if exact search finds no neighbours."""
        exact = self.search(queries, k, **{**kwargs, "beam_width": None}).drop("rank")
        joined = exact.join(
            self.search(queries, k, **kwargs), ["query_id", "vec_id"], "left"
        )
        return joined.agg(F.try_divide(F.count("rank"), F.count("*"))).first()[0]


def _select_valid_vectors(rows: DataFrame, id_column: str, vector: str) -> DataFrame:
    """Select valid ids and vectors. Float32 input stays float32 to halve shuffle and storage."""
    is_float32 = rows.select(column(vector)).dtypes[0][1] == "array<float>"
    max_abs = F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector")))
    # A null component makes array_contains return null instead of false, so it is filtered out too.
    is_complete = ~F.array_contains("vector", F.lit(math.nan).cast("float"))
    return rows.select(
        column(id_column).cast("long").alias("id"),
        column(vector)
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
    ).where(F.isnotnull("id") & (max_abs > 0) & (max_abs < math.inf) & is_complete)


def _required_partition_count(df: DataFrame, values_per_partition: int) -> int:
    n_values = df.agg(F.sum(F.size("vector") + ROW_OVERHEAD_VALUES)).first()[0]
    return -(-(n_values or 1) // values_per_partition)


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_partitions)).cast("int")


def _group_by_dimension(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(ids, vectors)`` for each vector dimension, sorted by ascending id."""
    rows = rows.sort_by("id")
    lengths = rows["vector"].combine_chunks().value_lengths().to_numpy()
    for length in np.unique(lengths):
        group = rows.filter(lengths == length)
        vectors = (
            group["vector"].combine_chunks().flatten().to_numpy().reshape(-1, length)
        )
        yield group["id"].to_numpy(), vectors


def _scale_to_float32(vectors: np.ndarray, axis: int | None) -> np.ndarray:
    """Rescale and cast to float32 so inner products cannot overflow, preserving neighbour order."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _build_shard_index(
    ids: np.ndarray, vectors: np.ndarray, degree: int, beam_width: int, seed: int
) -> dict:
    unique_vectors, nodes = np.unique(vectors, axis=0, return_inverse=True)
    order = np.random.default_rng(seed).permutation(len(unique_vectors))
    unique_vectors = unique_vectors[order]
    nodes = np.argsort(order)[nodes]
    graph = Graph.build(_scale_to_float32(unique_vectors, None), degree, beam_width)
    nodes, ids = np.unique(np.stack([nodes, ids]), axis=1).copy()
    return {
        "dimensions": np.int32(vectors.shape[1]),
        "vectors": unique_vectors.tobytes(),
        "neighbours": [layer.ravel() for layer in graph.layers],
        "degrees": [layer.shape[1] for layer in graph.layers],
        "ids": ids,
        "n_copies": np.bincount(nodes),
    }


class _Shard:
    """A deserialized graph, with its original vectors and the ids for each node."""

    def __init__(self, graph_row: pa.Table):
        columns = ("degrees", "ids", "n_copies")
        degrees, self.ids, self.n_copies = (
            graph_row[name][0].values.to_numpy() for name in columns
        )
        self.first_ids = lengths_to_offsets(self.n_copies)
        shape = len(self.n_copies), graph_row["dimensions"][0].as_py()
        buffer = graph_row["vectors"][0].as_py()
        self.vectors = np.frombuffer(
            buffer, f"f{len(buffer) // math.prod(shape)}"
        ).reshape(shape)
        flat_layers = (layer.values.to_numpy() for layer in graph_row["neighbours"][0])
        layers = [
            layer.reshape(-1, degree) for layer, degree in zip(flat_layers, degrees)
        ]
        self.graph = Graph(_scale_to_float32(self.vectors, None), layers)

    def beam_for(
        self, queries: np.ndarray, k: int, beam_width: int, target_recall: float
    ) -> int:
        probes = _scale_to_float32(queries[:: -(-len(queries) // N_PROBES)], 1)
        return self.graph.sufficient_beam(probes, k, beam_width, target_recall)

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        beam_width: int | None,
        skip_own_id: bool,
    ) -> pa.Table:
        results = []
        for start in range(0, len(queries), BATCH_ROWS):
            batch = queries[start : start + BATCH_ROWS].astype(np.float64)
            # Over-fetch by 2x and rerank exactly, since float32 scores can misorder candidates.
            candidates = self._candidates(batch, 2 * k + 1, beam_width)
            query_indices, nodes = (
                np.nonzero(candidates != NO_NODE)[0],
                candidates[candidates != NO_NODE],
            )
            scores = sum(
                q[query_indices] * v[nodes] for q, v in zip(batch.T, self.vectors.T)
            )
            ids_per_node = np.minimum(self.n_copies[nodes], k + 1)
            hits = pd.DataFrame(
                {
                    "query_id": np.repeat(
                        query_ids[start + query_indices], ids_per_node
                    ),
                    "vec_id": self.ids[ranges(self.first_ids[nodes], ids_per_node)],
                    "score": np.repeat(scores, ids_per_node),
                }
            )
            results.append(
                _nearest(hits[hits.query_id != hits.vec_id] if skip_own_id else hits, k)
            )
        return pa.Table.from_pandas(
            _nearest(pd.concat(results), k), _SEARCH_RESULT_SCHEMA, preserve_index=False
        )

    def _candidates(
        self, queries: np.ndarray, count: int, beam_width: int | None
    ) -> np.ndarray:
        if beam_width is None:
            return np.argsort(-queries @ self.vectors.T, axis=1)[:, :count]
        return self.graph.search(_scale_to_float32(queries, 1), beam_width)[:, :count]


def _nearest(hits: pd.DataFrame, k: int) -> pd.DataFrame:
    hits = hits.sort_values(["score", "vec_id"], ascending=[False, True])
    return hits.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)
