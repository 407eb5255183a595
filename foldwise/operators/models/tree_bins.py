"""Feature binning for tree training and scoring.

A categorical feature stays a single column regardless of its one-hot width, and the bin indices of
several columns are packed into one small integer code. Routing a row therefore takes only a few
table lookups, regardless of tree depth.
"""

import bisect
import functools
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.frames import aggregate, melt
from foldwise.functions.sql import array, literal
from foldwise.runtime import collect_via_arrow

MAX_SHARED_CODES = 4096
NODES_PER_LOOKUP = 64
MIN_CUT_CANDIDATES = 10_000
INDICATOR_THRESHOLD = 0.5


class Node(NamedTuple):
    """A leaf or split node. Splits route values up to ``threshold`` to node ``2 * node_no``."""

    tree_no: int
    node_no: int
    feature_index: int | None
    threshold: float | None
    leaf_value: float | None
    n_rows: int
    gain: float | None


Tree = Mapping[int, Node]
Lookup = Callable[[np.ndarray], np.ndarray]


def pack_columns_sql(columns: Iterable[str]) -> str:
    """Build a SQL expression that packs columns into an array of doubles.

    Spark converts a single array column to Arrow faster than separate columns.
    """
    return array(f"double({column})" for column in columns)


def unpack_columns(rows: pa.ListArray) -> np.ndarray:
    """Unpack :func:`pack_columns_sql` output into a (columns, rows) array, with NULL as NaN."""
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1).T


def cut_points(
    df: DataFrame, numeric_cols: Sequence[str], n_rows: int, max_bin: int
) -> list[list[float]]:
    """Compute thresholds for at most ``max_bin`` approximately equal-frequency bins per column.

    All values are counted. For large tables, rare values are then hash-sampled and reweighted to
    give about ``max_bin^2`` candidates per column, so the result is independent of row order.
    """
    if not numeric_cols:
        return []

    def compute_cuts(counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("value")
        cuts = _equal_frequency_cuts(
            counts["value"].to_pylist(), counts["n"].to_pylist(), max_bin
        )
        return pa.table(
            [counts["place"][:1], pa.array([cuts], pa.list_(pa.float64()))], col_names
        )

    col_names = ["place", "cuts"]
    min_weight = literal(max(1.0, n_rows / max(max_bin**2, MIN_CUT_CANDIDATES)))
    candidates_df = (
        aggregate(melt(df, numeric_cols), ["place", "value"], "count(*) AS n")
        .filter(
            f"NOT isnan(value) AND pmod(xxhash64(value), {2**40}) / {2**40} * {min_weight} < n"
        )
        .selectExpr("place", "value", f"greatest(double(n), {min_weight}) AS n")
    )
    cuts_df = candidates_df.groupBy("place").applyInArrow(
        compute_cuts, "place int, cuts array<double>"
    )
    cuts_by_column = dict(collect_via_arrow(cuts_df))
    return [cuts_by_column.get(column, []) for column in range(len(numeric_cols))]


def _equal_frequency_cuts(
    values: Sequence[float], counts: Sequence[float], max_bin: int
) -> list[float]:
    rows_per_bin = sum(counts) / max_bin
    cuts = []
    cum_count = counts[0]
    target_count = rows_per_bin
    for low, high, count in zip(values, values[1:], counts[1:]):
        if len(values) <= max_bin or abs(cum_count - target_count) < abs(
            cum_count + count - target_count
        ):
            midpoint = low / 2 + high / 2
            cuts.append(midpoint if low <= midpoint < high else low)
            target_count += rows_per_bin
        cum_count += count
    return cuts


class Bins:
    """Candidate tree splits: numeric thresholds (``cuts``) and category indices (``slots``).

    ``block_starts`` holds the feature index of each categorical column's first one-hot indicator.
    """

    def __init__(
        self,
        cuts: Sequence[Sequence[float]],
        slots: Sequence[Sequence[int]],
        block_starts: Sequence[int],
    ):
        self.n_numbers = len(cuts)
        self.block_starts = list(block_starts)
        self.edges = [np.array(edges, float) for edges in cuts] + [
            np.array(ids, int) for ids in slots
        ]
        self.groups: list[list[int]] = []
        self.n_codes: list[int] = []
        for column in sorted(range(len(self.edges)), key=self._width, reverse=True):
            max_codes = MAX_SHARED_CODES // self._width(column)
            group_idx = next(
                (i for i, n in enumerate(self.n_codes) if n <= max_codes),
                len(self.groups),
            )
            if group_idx == len(self.groups):
                self.groups.append([])
                self.n_codes.append(1)
            if self._width(column) > 1:
                self.groups[group_idx].append(column)
                self.n_codes[group_idx] *= self._width(column)

    @staticmethod
    def used_by(
        nodes: Iterable[Node], n_numeric: int, block_starts: Sequence[int]
    ) -> "Bins":
        """Build bins from only the splits used by ``nodes``."""
        edges = [set() for _ in range(n_numeric + len(block_starts))]
        for node in nodes:
            if node.feature_index is not None:
                column, edge = _resolve_split(node, n_numeric, block_starts)
                edges[column].add(edge)
        sorted_edges = list(map(sorted, edges))
        return Bins(sorted_edges[:n_numeric], sorted_edges[n_numeric:], block_starts)

    def _width(self, column: int) -> int:
        return len(self.edges[column]) + 1

    def splits(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature index and threshold of every candidate split, in feature order."""
        cuts = self.edges[: self.n_numbers]
        slots = self.edges[self.n_numbers :]
        feature_indices = [
            np.full(len(edges), column) for column, edges in enumerate(cuts)
        ]
        feature_indices += [start + ids for start, ids in zip(self.block_starts, slots)]
        thresholds = [*cuts, np.full(sum(map(len, slots)), INDICATOR_THRESHOLD)]
        return np.concatenate(feature_indices), np.concatenate(thresholds)

    def encode(self, columns: np.ndarray) -> np.ndarray:
        """Return one array of packed bin codes per column group.

        ``columns`` holds the numeric values followed by the category indices (-1 if unseen).
        """
        codes = np.zeros((len(self.groups), len(columns[0])), np.intp)
        for bin_codes, group in zip(codes, self.groups):
            for column in group:
                edges = self.edges[column]
                values = columns[column]
                bin_codes *= self._width(column)
                if column < self.n_numbers:
                    bin_codes += _count_edges_below(edges, values)
                else:
                    bin_lookup = np.full(edges[-1] + 3, len(edges))
                    bin_lookup[edges + 1] = np.arange(len(edges))
                    bin_codes += bin_lookup.take(
                        values.astype(np.intp) + 1, mode="clip"
                    )
        return codes

    def locator(self, tree: Tree, node_nos: Sequence[int]) -> Lookup:
        """Build a function that maps bin codes to the index of each row's node in ``node_nos``.

        Unmatched rows get an out-of-range index. No listed node may be a descendant of another.

        Each node has one bit in a mask, which its ancestor splits clear for bins routed elsewhere.
        A row belongs to the node whose bit remains set across all of the row's columns.
        """
        full_mask = 2 ** len(node_nos) - 1
        mask_type = np.min_scalar_type(full_mask).type
        bin_masks = {}
        subtree_masks: dict[int, int] = {}
        for i, node_no in enumerate(node_nos):
            for shift in range(node_no.bit_length() - 1):
                subtree_masks[node_no >> shift] = (
                    subtree_masks.get(node_no >> shift, 0) | 1 << i
                )

        def get_bin_masks(column: int) -> np.ndarray:
            return bin_masks.setdefault(
                column, np.full(self._width(column), full_mask, mask_type)
            )

        for node_no, subtree_mask in subtree_masks.items():
            column, edge = _resolve_split(
                tree[node_no // 2], self.n_numbers, self.block_starts
            )
            bin_idx = np.arange(self._width(column))
            edge_idx = self.edges[column].searchsorted(edge)
            goes_right = (
                bin_idx > edge_idx if column < self.n_numbers else bin_idx == edge_idx
            )
            get_bin_masks(column)[goes_right != node_no % 2] &= mask_type(
                full_mask ^ subtree_mask
            )
        lookup_tables = [
            (
                group_idx,
                functools.reduce(
                    np.bitwise_and.outer, map(get_bin_masks, group)
                ).ravel(),
            )
            for group_idx, group in enumerate(self.groups)
            if any(column in bin_masks for column in group)
        ]

        def locate(codes: np.ndarray) -> np.ndarray:
            row_masks = np.full(codes.shape[1], full_mask, mask_type)
            for group_idx, table in lookup_tables:
                row_masks &= table.take(codes[group_idx], mode="wrap")
            return np.bitwise_count(row_masks - mask_type(1))

        return locate

    def scorer(self, trees: Iterable[Tree]) -> Lookup:
        """Build a function that maps bin codes to each row's sum of leaf values over ``trees``."""
        leaf_lookups = []
        for tree in trees:
            leaves = [node for node in tree.values() if node.feature_index is None]
            for start in range(0, len(leaves), NODES_PER_LOOKUP):
                batch = leaves[start : start + NODES_PER_LOOKUP]
                values = np.zeros(NODES_PER_LOOKUP + 1)
                values[: len(batch)] = [leaf.leaf_value for leaf in batch]
                leaf_lookups.append(
                    (self.locator(tree, [leaf.node_no for leaf in batch]), values)
                )

        def score(codes: np.ndarray) -> np.ndarray:
            total = np.zeros(codes.shape[1])
            for locate, values in leaf_lookups:
                total += values.take(locate(codes), mode="wrap")
            return total

        return score

    def left_sums(self, histograms: Sequence[np.ndarray]) -> np.ndarray:
        """Return each node's left-child sum for every candidate split, followed by its total.

        ``histograms`` holds one array of sums per column group, indexed by node and bin code.
        """
        totals = histograms[0].sum(axis=1, keepdims=True)
        sums_by_column = {}
        for group, hist in zip(self.groups, histograms):
            n_bins = list(map(self._width, group))
            for i, column in enumerate(group):
                shape = len(hist), math.prod(n_bins[:i]), n_bins[i], -1
                bin_sums = np.einsum("nabc->nb", hist.reshape(shape))[:, :-1]
                is_numeric = column < self.n_numbers
                sums_by_column[column] = (
                    bin_sums.cumsum(axis=1) if is_numeric else totals - bin_sums
                )
        return np.hstack([*map(sums_by_column.get, sorted(sums_by_column)), totals])


def _count_edges_below(edges: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Compute ``edges.searchsorted(values)`` with a vectorized, branchless binary search.

    Searching one value at a time causes half of the branches to be mispredicted.
    """
    n_steps = len(edges).bit_length()
    values = np.ascontiguousarray(values)
    padded_edges = np.full(2**n_steps, np.inf)
    padded_edges[: len(edges)] = edges
    indices = np.zeros(len(values), np.min_scalar_type(len(padded_edges) - 1))
    for bit in reversed(range(n_steps)):
        pivots = padded_edges[2**bit - 1 :].take(indices, mode="wrap")
        indices += ~(values <= pivots) * indices.dtype.type(2**bit)
    return np.minimum(indices, len(edges))


def _resolve_split(
    node: Node, n_numeric: int, block_starts: Sequence[int]
) -> tuple[int, float]:
    """Return a split's column index and its numeric threshold or category index."""
    if node.feature_index < n_numeric:
        return node.feature_index, node.threshold
    block_idx = bisect.bisect_right(block_starts, node.feature_index) - 1
    return n_numeric + block_idx, node.feature_index - block_starts[block_idx]
