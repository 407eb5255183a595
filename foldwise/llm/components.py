"""Connected components by iterative local contraction (Łącki, Mirrokni and Włodarczyk 2018)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.runtime import materialize
from foldwise.workers import ship_package

MAX_TASK_LINKS = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the edge list ``(a, b)`` with the ``root`` of its component.

    Each iteration merges every node into the neighbour ranked first in a new random ordering, which
    shrinks the graph by a constant factor. The neighbour is selected by partial aggregation, so a
    high-degree node costs no more than its edges. Once at most ``MAX_TASK_LINKS`` edges remain, a
    single task resolves them. Every iteration is materialized to shared storage, so losing an
    executor only requires recomputing part of one iteration.
    """
    ship_package(edges.sparkSession)
    edges = materialize(edges.filter("a <> b"), "links")
    merge_maps = []
    while edges.count() > MAX_TASK_LINKS:
        merge_maps.append(
            materialize(_select_merge_targets(edges, seed=len(merge_maps)), "merges")
        )
        edges = materialize(_contract_edges(edges, merge_maps[-1]), "links")
    roots = materialize(
        edges.repartition(1).mapInArrow(
            _compute_local_components, "node long, root long"
        ),
        "roots",
    )
    for merge_map in reversed(merge_maps):
        joined = merge_map.join(roots.toDF("into", "root"), "into", "left")
        roots = materialize(
            joined.selectExpr("node", "coalesce(root, `into`) AS root"), "roots"
        )
    return roots


def spanning_edges(edge_arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Reduce edge arrays of shape ``(2, n)`` to star edges ``(a, b)``, preserving connectivity.

    For a dense component, a task then emits one edge per node instead of one per pair.
    """
    buffer, n_buffered = [], 0
    for edges in edge_arrays:
        buffer.append(edges)
        n_buffered += edges.shape[1] + 1
        if n_buffered >= MAX_TASK_LINKS:
            yield _to_star_edges(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if buffer:
        yield _to_star_edges(np.hstack(buffer))


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    a_is_first = F.xxhash64(F.lit(seed), "a") <= F.xxhash64(F.lit(seed), "b")
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(a_is_first, F.col("a")).otherwise(F.col("b")).alias("into"),
    )
    target = F.min_by("into", F.xxhash64(F.lit(seed), "into"))
    return candidates.groupBy("node").agg(target.alias("into"))


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    return (
        edges.join(merge_map.toDF("a", "new_a"), "a")
        .join(merge_map.toDF("b", "new_b"), "b")
        .filter("new_a <> new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [np.stack([batch["a"], batch["b"]]) for batch in batches]
    if edges:
        yield pa.record_batch(
            [*_find_component_roots(np.hstack(edges))], ["node", "root"]
        )


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, roots = _find_component_roots(edges)
    return pa.record_batch([nodes[nodes != roots], roots[nodes != roots]], ["a", "b"])


def _find_component_roots(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link each root to its smallest neighbour and compress paths until no edge joins two trees."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        endpoints = parents[endpoints]
    return nodes, nodes[parents]
