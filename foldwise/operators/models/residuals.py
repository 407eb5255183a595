"""Binned rows and their boosting residuals, cached on the executors.

Each task aggregates its own row blocks. Only the aggregates, whose size is independent of the row
count, are collected to the driver.
"""

import functools
import math
import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, TaskContext
from pyspark.sql import DataFrame, Row

from foldwise.operators.features.fitted import FittedFeatures
from foldwise.operators.models.tree_bins import (
    NODES_PER_LOOKUP,
    Bins,
    Tree,
    unpack_columns,
    pack_columns_sql,
    cut_points,
)
from foldwise.workers import prepare_for_short_tasks, ship_package

ROWS_PER_BLOCK = 30_000
# A fit runs hundreds of short stages, so use one task per core unless tasks get too small or large.
MIN_ROWS_PER_TASK = 150_000
MAX_CODES_PER_TASK = 32_000_000
MAX_SUMS_PER_PASS = 2**20
MAX_SUMS_COLLECTED = 2**22
# Each pass applies new trees on the fly until there are enough to justify refreshing the cache.
TREES_PER_COPY = 3
# Each cached RDD derives from the last; periodically rebuild from the labels to keep lineage short.
TREES_PER_LINEAGE = 7 * TREES_PER_COPY


class Block(NamedTuple):
    """A row batch with one array of bin codes per column group and a label or residual per row."""

    block_no: int
    is_held_out: bool
    codes: np.ndarray
    values: np.ndarray


# Maps a batch's bin codes and cached values to its residuals after applying all trees.
ResidualUpdate = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class BinnedRows:
    """Blocks of binned, labelled rows, distributed evenly across partitions."""

    bins: Broadcast
    blocks: RDD

    @staticmethod
    def of(
        encoded_df: DataFrame,
        features: FittedFeatures,
        label: str,
        n_rows: int,
        max_bin: int,
        held_out: str = "false",
    ) -> "BinnedRows":
        """Bin encoded rows, computing bin edges from the training rows only.

        The training rows are the ``n_rows`` rows for which the SQL predicate ``held_out`` is false.
        """
        sc = encoded_df.sparkSession.sparkContext
        ship_package(encoded_df.sparkSession)
        train_df = encoded_df.filter(f"NOT ({held_out})")
        cuts = cut_points(train_df, features.design.numbers, n_rows, max_bin)
        bins = Bins(
            cuts,
            [range(cat.size) for cat in features.categorical],
            features.block_starts,
        )
        broadcast_bins = sc.broadcast(bins)
        n_groups = len(bins.groups)
        code_dtype = np.min_scalar_type(max(bins.n_codes) - 1)

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            prepare_for_short_tasks()
            first_block_no = TaskContext.get().partitionId() << 32
            for block_no, table in enumerate(
                _batches_to_tables(batches), first_block_no
            ):
                column_values = unpack_columns(table.column(0).combine_chunks())
                codes = broadcast_bins.value.encode(column_values[:-2]).astype(
                    code_dtype
                )
                labels = column_values[-2]
                held_out_flags = column_values[-1] > 0
                for is_held_out in np.unique(held_out_flags).tolist():
                    mask = held_out_flags == is_held_out
                    arrays = codes.compress(mask, axis=1), labels[mask]
                    block = Block(
                        block_no, is_held_out, *(array.tobytes() for array in arrays)
                    )
                    yield pa.RecordBatch.from_pylist([block._asdict()])

        def deserialize_block(row: Row) -> Block:
            codes = np.frombuffer(row.codes, code_dtype).reshape(n_groups, -1)
            return Block(
                row.block_no, row.is_held_out, codes, np.frombuffer(row.values)
            )

        compact_df, columns = features.with_compact_columns(encoded_df)
        schema = "block_no bigint, is_held_out boolean, codes binary, values binary"
        arrays_df = compact_df.selectExpr(
            f"{pack_columns_sql([*columns, label, held_out])} AS row"
        )
        blocks_df = arrays_df.mapInArrow(serialize_blocks, schema)
        n_cores = sc.defaultParallelism
        tasks_per_core = math.ceil(n_rows * n_groups / (n_cores * MAX_CODES_PER_TASK))
        n_tasks = min(math.ceil(n_rows / MIN_ROWS_PER_TASK), tasks_per_core * n_cores)
        return BinnedRows(
            broadcast_bins, blocks_df.repartition(n_tasks).rdd.map(deserialize_block)
        )


def _batches_to_tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= ROWS_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


class Residuals:
    """Boosting residuals: ``start(label)`` minus the predictions of ``trees``.

    The caller appends each new tree to ``trees``. Residuals stay cached until :meth:`close`.
    """

    def __init__(self, rows: BinnedRows, start: Callable[[np.ndarray], np.ndarray]):
        self.trees: list[Tree] = []
        self.bins: Bins = rows.bins.value
        max_nodes = MAX_SUMS_PER_PASS // sum(self.bins.n_codes)
        self.nodes_per_pass = max(1, min(max_nodes, NODES_PER_LOOKUP))
        self._shared = rows.bins
        self._source = rows.blocks.map(
            lambda block: block._replace(values=start(block.values))
        )
        self._copies: list[RDD] = []
        self._n_applied = 0
        self._errors_after: dict[int, np.ndarray] = {}

    def sums(
        self,
        tree: Tree,
        node_nos: Sequence[int],
        gradient: Callable[[np.ndarray], np.ndarray],
        sample_fraction: float,
        seed: Sequence[int],
    ) -> np.ndarray:
        """Compute :meth:`Bins.left_sums` per node over a ``sample_fraction`` of the training rows.

        Real parts hold the summed ``gradient`` of the residuals and imaginary parts hold the row
        count, so one addition updates both. The root pass also computes :meth:`squared_errors`.
        """
        broadcast_bins = self._shared
        n_nodes = len(node_nos)
        is_root = not tree

        def sum_gradients(
            blocks: Iterator[Block], update: ResidualUpdate
        ) -> np.ndarray:
            bins = broadcast_bins.value
            locate = bins.locator(tree, node_nos)
            histograms = [
                np.zeros((n_nodes, n_codes), complex) for n_codes in bins.n_codes
            ]
            errors = [], []
            for block_no, is_held_out, codes, values in blocks:
                if is_root:
                    values = update(codes, values)
                    errors[is_held_out].append(np.square(values).sum())
                if is_held_out:
                    continue
                node_idx = locate(codes)
                mask = node_idx < n_nodes
                if sample_fraction < 1:
                    draws = np.random.default_rng([*seed, block_no]).random(len(values))
                    mask &= draws < sample_fraction
                if not mask.all():
                    row_idx = np.flatnonzero(mask)
                    node_idx = node_idx.take(row_idx)
                    values = values.take(row_idx)
                    codes = codes.take(row_idx, axis=1, mode="wrap")
                if not is_root:
                    values = update(codes, values)
                gradient_stats = gradient(values) + 1j
                node_idx = node_idx.astype(np.intp)
                for hist, bin_codes in zip(histograms, codes):
                    flat_idx = (
                        bin_codes + node_idx * hist.shape[1]
                        if n_nodes > 1
                        else bin_codes
                    )
                    np.add.at(hist.ravel(), flat_idx, gradient_stats)
            return np.append(bins.left_sums(histograms), list(map(math.fsum, errors)))

        total = self._total(
            sum_gradients, n_nodes * sum(map(len, self.bins.edges)), is_root
        )
        if is_root:
            self._errors_after[len(self.trees)] = total[-2:].real.copy()
        return total[:-2].reshape(n_nodes, -1)

    def squared_errors(self) -> np.ndarray:
        """Return the sums of squared residuals for the training rows and the held-out rows."""
        if len(self.trees) in self._errors_after:
            return self._errors_after[len(self.trees)]

        def sum_squared_errors(
            blocks: Iterator[Block], update: ResidualUpdate
        ) -> np.ndarray:
            errors = [], []
            for block in blocks:
                errors[block.is_held_out].append(
                    np.square(update(block.codes, block.values)).sum()
                )
            return np.array([math.fsum(block_errors) for block_errors in errors])

        return self._total(sum_squared_errors, 2, with_held_out=True)

    def close(self) -> None:
        """Unpersist the cached residuals to free executor memory."""
        while self._copies:
            self._copies.pop().unpersist()

    def _total(
        self,
        aggregate_blocks: Callable[[Iterator[Block], ResidualUpdate], np.ndarray],
        n_sums: int,
        with_held_out: bool,
    ) -> np.ndarray:
        if not self._copies or len(self.trees) >= self._n_applied + TREES_PER_COPY:
            self._copy()
        broadcast_bins = self._shared
        new_trees = self.trees[self._n_applied :]

        def aggregate_partition(blocks: Iterator[Block]) -> list[np.ndarray]:
            prepare_for_short_tasks()
            blocks = (
                block for block in blocks if with_held_out or not block.is_held_out
            )
            # Upcast the codes once; NumPy would otherwise cast them on every lookup.
            upcast = (
                block._replace(codes=block.codes.astype(np.intp)) for block in blocks
            )
            return [
                aggregate_blocks(
                    upcast, _make_residual_update(broadcast_bins.value, new_trees)
                )
            ]

        sums_rdd = self._copies[-1].mapPartitions(aggregate_partition)
        is_small = n_sums * self._source.getNumPartitions() <= MAX_SUMS_COLLECTED
        total = (
            sums_rdd.reduce(operator.add)
            if is_small
            else sums_rdd.treeReduce(operator.add, depth=3)
        )
        while len(self._copies) > 1:
            self._copies.pop(0).unpersist()
        return total

    def _copy(self) -> None:
        parent_rdd, first_tree = self._source, 0
        if self._copies and len(self.trees) % TREES_PER_LINEAGE:
            parent_rdd = self._copies[-1]
            first_tree = self._n_applied
        blocks = parent_rdd.mapPartitions(
            functools.partial(
                _subtract_tree_predictions, self._shared, self.trees[first_tree:]
            )
        )
        self._copies.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        self._n_applied = len(self.trees)


def _make_residual_update(bins: Bins, trees: Sequence[Tree]) -> ResidualUpdate:
    if not trees:
        return lambda _, values: values
    score = bins.scorer(trees)
    return lambda codes, values: values - score(codes.astype(np.intp, copy=False))


def _subtract_tree_predictions(
    bins: Broadcast, trees: Sequence[Tree], blocks: Iterator[Block]
) -> Iterator[Block]:
    update = _make_residual_update(bins.value, trees)
    return (
        block._replace(values=update(block.codes, block.values)) for block in blocks
    )
