"""Gradient-boosted trees (Friedman 2001), grown from histograms aggregated in Spark.

Each tree level takes one pass, which aggregates only the smaller child of each split. Its sibling
is derived by histogram subtraction. Boosting is initialized with a full-weight tree rather than a
constant, and the learning rate applies from the second tree onward.
"""

import functools
import math
import threading
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from foldwise.errors import EmptyFoldError
from foldwise.operators.models.boosted_trees import BoostedTrees
from foldwise.operators.models.residuals import BinnedRows, Residuals
from foldwise.operators.models.training_set import FOLD, LABEL, TrainingSet
from foldwise.operators.models.tree_bins import Node, Tree
from foldwise.operators.stats.quantiles import histograms, quantiles

LOSSES = ("squared_error", "absolute_error")
MAX_DEPTH = 30
# Fits on the same table run concurrently while their cached rows fit this limit; the rest wait.
MAX_CACHED_ROWS_PER_CORE = 10_000_000
_FEATURE_COUNTS = {
    "all": float,
    "auto": float,
    "sqrt": math.sqrt,
    "log2": math.log2,
    "onethird": lambda width: width / 3,
}


class StageMetrics(NamedTuple):
    """Training and validation RMSE after the first ``n_trees`` trees."""

    n_trees: int
    train_rmse: float
    validation_rmse: float


class _QuantizedTarget(NamedTuple):
    """The training target: labels minus ``center``, quantized to multiples of a small ``unit``.

    Quantized sums are exact in any order, so the trees do not depend on file or cluster layout.
    With absolute error loss, the first tree fits centered labels clipped at ``reach``, and later
    trees fit the sign of each residual times ``step``.
    """

    center: float
    unit: float
    step: float | None = None
    reach: float | None = None

    def rounded(self, values: np.ndarray | float) -> np.ndarray:
        return np.rint(values / self.unit) * self.unit

    def start(self, labels: np.ndarray) -> np.ndarray:
        return self.rounded(labels - self.center)

    def gradient(self, tree_no: int, residuals: np.ndarray) -> np.ndarray:
        if self.step is None:
            return residuals
        if tree_no == 1:
            return self.rounded(residuals.clip(-self.reach, self.reach))
        return ((residuals >= 0) - 0.5) * (2 * self.rounded(self.step))

    def model(self, trees: Sequence[Tree]) -> BoostedTrees:
        first_tree = dict(trees[0])
        for node_no, node in trees[0].items():
            if node.leaf_value is not None:
                first_tree[node_no] = node._replace(
                    leaf_value=node.leaf_value + self.center
                )
        return BoostedTrees([first_tree, *trees[1:]])


def _quantization_step(size: float, n_rows: int) -> float:
    """Return a power-of-two step at which up to a billion values of this magnitude sum exactly."""
    return math.ldexp(1.0, math.frexp(size)[1] + min(n_rows.bit_length(), 30) - 51)


@dataclass(frozen=True)
class BoostingLearner:
    """A gradient boosting learner with conventional hyperparameter names.

    Trees grow level-wise, so ``num_leaves`` is converted to the depth needed for that many leaves.
    ``max_features`` (a count, a fraction, ``sqrt`` or ``log2``) controls per-node feature sampling.
    """

    n_estimators: int = 100
    learning_rate: float = 0.1
    max_depth: int | None = 3
    num_leaves: int | None = None
    min_samples_leaf: int = 1
    subsample: float = 1.0
    max_features: int | float | str | None = None
    max_bin: int = 255
    loss: str = "squared_error"
    reg_lambda: float = 0.0
    random_state: int = 42

    def __post_init__(self) -> None:
        if self.loss not in LOSSES:
            raise ValueError(
                f"Unknown loss {self.loss!r}; the known ones are {list(LOSSES)}"
            )
        if not 0 < self.learning_rate <= 1 or not 0 < self.subsample <= 1:
            raise ValueError(
                "learning_rate and subsample must be above 0 and at most 1"
            )
        if min(self.n_estimators, self.min_samples_leaf, self.depth) < 1:
            raise ValueError(
                "n_estimators, min_samples_leaf and the depth must be at least 1"
            )
        if self.max_bin < 2 or self.depth > MAX_DEPTH:
            raise ValueError(
                f"max_bin must be at least 2, and the depth at most {MAX_DEPTH}"
            )

    @property
    def depth(self) -> int:
        """The effective depth limit from ``max_depth`` and ``num_leaves``; 0 if neither is set."""
        limits = [math.ceil(math.log2(self.num_leaves))] if self.num_leaves else []
        if self.max_depth is not None and self.max_depth > 0:
            limits.append(self.max_depth)
        return min(limits, default=0)

    def notes(self) -> list[str]:
        """Return metadata notes describing how the hyperparameters are applied."""
        notes = [
            "The first tree is the starting estimate, so no learning rate applies to it"
        ]
        if self.num_leaves:
            notes.append(
                f"num_leaves={self.num_leaves} is applied as a depth of {self.depth}"
            )
        if self.reg_lambda:
            notes.append(f"The leaf penalty of {self.reg_lambda} is left out")
        return notes

    def fit(self, data: TrainingSet, held_out: int | None = None) -> BoostedTrees:
        """Fit on all rows outside the fold ``held_out``."""
        target = self._target(data, held_out)
        with self._residuals(data, target, held_out) as rows:
            for _ in range(self.n_estimators):
                rows.trees.append(self._grow(rows, target, data.features.width))
        return target.model(rows.trees)

    def fit_until_stalled(
        self, data: TrainingSet, held_out: int, patience: int
    ) -> tuple[BoostedTrees, list[StageMetrics]]:
        """Fit with early stopping after ``patience`` rounds without improvement on ``held_out``.

        Returns the model truncated to the best iteration, and the metrics for every iteration run.
        """
        row_counts = data.n_rows(held_out), data.fold_sizes()[held_out - 1]
        if not row_counts[1]:
            raise EmptyFoldError("Early stopping needs validation rows")
        target = self._target(data, held_out)
        stages = []
        root_sums = None
        with self._residuals(data, target, held_out, with_held_out=True) as rows:
            for n_trees in range(1, self.n_estimators + 1):
                rows.trees.append(
                    self._grow(rows, target, data.features.width, root_sums)
                )
                if n_trees < self.n_estimators:
                    # The pass that aggregates the next tree's root also evaluates this tree.
                    (root_sums,) = self._sums(rows, target, {}, [1])
                stages.append(
                    StageMetrics(
                        n_trees, *np.sqrt(rows.squared_errors() / row_counts).tolist()
                    )
                )
                best_stage = min(stages, key=lambda stage: stage.validation_rmse)
                if n_trees == best_stage.n_trees + patience:
                    break
        return target.model(rows.trees[: best_stage.n_trees]), stages

    @contextmanager
    def _residuals(
        self,
        data: TrainingSet,
        target: _QuantizedTarget,
        held_out: int | None,
        with_held_out: bool = False,
    ) -> Iterator[Residuals]:
        max_cached_rows = (
            MAX_CACHED_ROWS_PER_CORE * data.spark.sparkContext.defaultParallelism
        )
        semaphore = data.shared(
            Residuals,
            lambda: threading.Semaphore(max_cached_rows // data.n_rows() or 1),
        )
        with semaphore:
            binned = self._binned(data, held_out, with_held_out)
            with closing(Residuals(binned, target.start)) as rows:
                yield rows

    def _binned(
        self, data: TrainingSet, held_out: int | None, with_held_out: bool
    ) -> BinnedRows:
        """Return the binned rows, shared by all candidates with the same data split and bins."""
        is_subsampled = self.subsample < 1
        n_rows = data.n_rows(held_out)

        def build_binned_rows() -> BinnedRows:
            # Only subsampling depends on row positions, which the snapshot keeps stable.
            source = data.snapshot if is_subsampled else data.rereadable
            df = source(None if with_held_out else held_out)
            is_held_out_sql = f"{FOLD} = {held_out}" if with_held_out else "false"
            return BinnedRows.of(
                df, data.features, LABEL, n_rows, self.max_bin, is_held_out_sql
            )

        return data.shared(
            (BinnedRows, held_out, with_held_out, self.max_bin, is_subsampled),
            build_binned_rows,
        )

    def _target(self, data: TrainingSet, held_out: int | None) -> _QuantizedTarget:
        if self.subsample == 1:
            # Materialize any copy needed for binning first, so the labels are read from it too.
            data.rereadable()
        label_stats = data.labels(held_out)
        stddev = label_stats.deviation() or 1.0
        if self.loss == "squared_error":
            if not math.isfinite(label_stats.mean + stddev):
                raise ValueError("The label has infinite values")
            # Round the mean because its least significant digits depend on row order.
            rounding_step = math.ldexp(1.0, math.frexp(stddev)[1])
            center = np.clip(
                round(label_stats.mean / rounding_step) * rounding_step,
                label_stats.minimum,
                label_stats.maximum,
            )
            return _QuantizedTarget(
                float(center), _quantization_step(stddev, label_stats.n_values)
            )
        df = data.stored(held_out)
        (quartiles,) = quantiles(
            df, histograms(df, [LABEL]), [0.25, 0.5, 0.75], rank_error=0.02
        )
        step = (quartiles[2] - quartiles[0]) / 2 or stddev
        # Clip labels beyond the combined range of all steps so outliers don't skew the first tree.
        clip_limit = 2 * step * (1 + self.n_estimators * self.learning_rate)
        return _QuantizedTarget(
            quartiles[1],
            _quantization_step(clip_limit, label_stats.n_values),
            step,
            clip_limit,
        )

    def _seed(self, tree_no: int) -> tuple[int, int]:
        return (self.random_state or 0) % 2**64, tree_no

    def _sums(
        self,
        rows: Residuals,
        target: _QuantizedTarget,
        tree: Tree,
        node_nos: Sequence[int],
    ) -> np.ndarray:
        tree_no = len(rows.trees) + 1
        gradient_fn = functools.partial(target.gradient, tree_no)
        return rows.sums(
            tree, node_nos, gradient_fn, self.subsample, self._seed(tree_no)
        )

    def _grow(
        self,
        rows: Residuals,
        target: _QuantizedTarget,
        width: int,
        root_sums: np.ndarray | None = None,
    ) -> Tree:
        """Grow the next tree, reusing ``root_sums`` if provided.

        Nodes awaiting aggregation are tracked together with their parent's sums.
        """
        tree_no = len(rows.trees) + 1
        tree = {}
        pending = []
        seed = self._seed(tree_no)
        (features, thresholds), n_sampled = rows.bins.splits(), self._n_features_drawn(
            width
        )
        shrinkage = gain_scale = 1.0
        if tree_no > 1:
            # With shrinkage, a tree reduces the error by only this fraction of its gain.
            shrinkage = self.learning_rate
            gain_scale = shrinkage * (
                (2 if self.loss == "squared_error" else 1) - shrinkage
            )

        def add_leaf(node_no: int, total: complex) -> None:
            value = float(target.rounded(shrinkage * total.real / max(total.imag, 1)))
            tree[node_no] = Node(
                tree_no, node_no, None, None, value, int(total.imag), None
            )

        def add_node(node_no: int, sums: np.ndarray) -> None:
            gains = _split_gains(sums, self.min_samples_leaf)
            total = sums[-1]
            if n_sampled < width:
                sampled_features = np.random.default_rng([*seed, node_no]).choice(
                    width, n_sampled, False
                )
                gains[~np.isin(features, sampled_features)] = 0
            if not gains.any():
                return add_leaf(node_no, total)
            best_index = gains.argmax()
            split = int(features[best_index]), float(thresholds[best_index])
            gain = float(gain_scale * gains[best_index])
            tree[node_no] = Node(tree_no, node_no, *split, None, int(total.imag), gain)
            left = sums[best_index]
            right = total - sums[best_index]
            if node_no.bit_length() < self.depth:
                pending.append((2 * node_no + int(right.imag < left.imag), sums))
            else:
                add_leaf(2 * node_no, left)
                add_leaf(2 * node_no + 1, right)

        add_node(
            1,
            self._sums(rows, target, tree, [1])[0] if root_sums is None else root_sums,
        )
        while pending:
            batch = pending[-rows.nodes_per_pass :]
            del pending[-len(batch) :]
            batch_sums = self._sums(
                rows, target, tree, [node_no for node_no, _ in batch]
            )
            for (node_no, parent_sums), sums in zip(batch, batch_sums):
                add_node(node_no, sums)
                add_node(node_no ^ 1, parent_sums - sums)
        return dict(sorted(tree.items()))

    def _n_features_drawn(self, width: int) -> int:
        max_features = str(self.max_features or "all").lower()
        if max_features in _FEATURE_COUNTS:
            return max(1, math.ceil(_FEATURE_COUNTS[max_features](width)))
        if max_features.isdigit():
            return int(max_features)
        if not 0 < float(max_features) <= 1:
            raise ValueError(
                f"max_features={max_features} is neither a count nor a fraction"
            )
        return math.ceil(float(max_features) * width)


def _split_gains(sums: np.ndarray, min_rows: int) -> np.ndarray:
    """Return each split's squared error reduction, or 0 if a child is smaller than ``min_rows``."""
    left, right = sums[:-1], sums[-1] - sums[:-1]
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_diff = left.real / left.imag - right.real / right.imag
        gains = mean_diff**2 * (left.imag * right.imag / sums[-1].imag)
    return np.where(np.minimum(left.imag, right.imag) >= min_rows, gains, 0.0)
