"""A fitted ensemble of boosted trees."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators.features.fitted import FittedFeatures
from foldwise.operators.models.mllib import IMPORTANCE_SCHEMA, load_model_artifact
from foldwise.operators.models.tree_bins import (
    INDICATOR_THRESHOLD,
    Bins,
    Node,
    Tree,
    unpack_columns,
    pack_columns_sql,
)
from foldwise.runtime import collect_via_arrow, local_table
from foldwise.sources.storage import ArtifactFolder
from foldwise.workers import prepare_for_short_tasks, ship_package

TREES_DOCUMENT = "trees.json"

_NODE_SCHEMA = (
    "tree_no int, node_no int, feature_index int, threshold double, leaf_value double,"
    " n_rows bigint, gain double"
)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble that predicts by summing leaf values. The first tree is the initial estimate."""

    kind: ClassVar[str] = "boosted_trees"
    notes: ClassVar[tuple[str, ...]] = ()

    trees: Sequence[Tree]

    @property
    def n_trees(self) -> int:
        """The number of trees."""
        return len(self.trees)

    def predict(
        self, encoded_df: DataFrame, features: FittedFeatures, output_col: str
    ) -> DataFrame:
        """Add a prediction column to ``encoded_df``."""
        ship_package(encoded_df.sparkSession)
        trees, scorer = self.trees, None
        bins = Bins.used_by(
            self._nodes(), len(features.design.numbers), features.block_starts
        )

        # Unlike iterator UDFs, scalar UDFs from multiple models share a single Arrow transfer.
        @F.arrow_udf("double")
        def predict_batch(batch: pa.Array) -> pa.Array:
            nonlocal scorer
            if scorer is None:
                prepare_for_short_tasks()
                scorer = bins.scorer(trees)
            return pa.array(scorer(bins.encode(unpack_columns(batch))))

        compact_df, columns = features.with_compact_columns(encoded_df)
        predictions_df = compact_df.withColumn(
            output_col, predict_batch(F.expr(pack_columns_sql(columns)))
        )
        return predictions_df.drop(
            *set(compact_df.columns).difference(encoded_df.columns)
        )

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per node; see :meth:`foldwise.Model.tree_nodes`."""
        return local_table(spark, self._nodes(), _NODE_SCHEMA)

    def importance(self, spark: SparkSession, features: FittedFeatures) -> DataFrame:
        """Return each feature's fraction of the total split gain, keyed by ``feature_index``."""
        gains = np.zeros(features.width)
        for node in self._nodes():
            if node.gain is not None:
                gains[node.feature_index] += node.gain
        return local_table(
            spark, enumerate(gains / (gains.sum() or 1.0)), IMPORTANCE_SCHEMA
        )

    def _nodes(self) -> list[Node]:
        return [node for tree in self.trees for node in tree.values()]

    def to_document(self, folder: ArtifactFolder) -> dict:
        """Serialize to a JSON-compatible dict, writing the trees to ``folder``."""
        part = folder.new_part("model")
        folder.put_document(f"{part}/{TREES_DOCUMENT}", self._nodes())
        return {"part": part}

    @staticmethod
    def from_document(document: dict, folder: ArtifactFolder) -> "BoostedTrees":
        """Load trees serialized by :meth:`to_document` or saved in MLlib's format."""
        if "part" in document:
            nodes = map(
                Node._make, folder.get_document(f"{document['part']}/{TREES_DOCUMENT}")
            )
        else:
            nodes = _read_mllib_nodes(document, folder)
        trees = defaultdict(dict)
        for node in nodes:
            trees[node.tree_no][node.node_no] = node
        return BoostedTrees(list(trees.values()))


def _read_mllib_nodes(document: dict, folder: ArtifactFolder) -> Iterable[Node]:
    """Yield the nodes of a saved MLlib model trained on ``(label - center) / scale``."""
    path = folder.locate(document["model"]["part"])
    scale = document["scale"]
    nodes_df = folder.spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    columns = (
        "treeID",
        "id",
        "prediction",
        "rawCount",
        "gain",
        "leftChild",
        "rightChild",
    )
    nodes_by_id = {
        row[:2]: row[2:]
        for row in collect_via_arrow(nodes_df.select(*columns, "split.*"))
    }
    for tree_id, weight in enumerate(
        load_model_artifact(folder, document["model"]).treeWeights
    ):
        offset = 0.0 if tree_id else document["center"]
        # Later trees fit twice the residual, so rescale their gain to the actual error reduction.
        gain_scale = scale**2 * (weight * (1 - weight) if tree_id else 1.0)
        queue = [(0, 1)]
        for node_id, node_no in queue:
            value, n_rows, gain, left, right, feature, split_values, n_categories = (
                nodes_by_id[tree_id, node_id]
            )
            if left < 0:
                value = offset + scale * weight * value
                yield Node(tree_id + 1, node_no, None, None, value, n_rows, None)
                continue
            threshold = split_values[0]
            if n_categories > 0:
                # A split on a sparse indicator stores the category routed to the left child.
                left, right = (right, left) if split_values[0] else (left, right)
                threshold = INDICATOR_THRESHOLD
            yield Node(
                tree_id + 1,
                node_no,
                feature,
                threshold,
                None,
                n_rows,
                gain * gain_scale * n_rows,
            )
            queue += [(left, 2 * node_no), (right, 2 * node_no + 1)]
