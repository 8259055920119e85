"""A random forest trained with MLlib and exported to NumPy for inference inside Spark tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import SparkSession

from closeout.llm.texts import to_list_array
from closeout.sources.scratch import new_output_path

TREES, MAX_DEPTH, SEED = 40, 12, 42


@dataclass(frozen=True)
class Forest:
    """All tree nodes as parallel arrays. Leaves point to themselves; `shares` holds positive-class fractions."""

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    left: np.ndarray
    right: np.ndarray
    shares: np.ndarray

    def probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of `examples`, averaged over all trees."""
        nodes = np.tile(self.roots, (len(examples), 1))
        while True:
            goes_left = (
                np.take_along_axis(examples, self.features[nodes], axis=1)
                <= self.thresholds[nodes]
            )
            children = np.where(goes_left, self.left[nodes], self.right[nodes])
            if np.array_equal(children, nodes):
                return self.shares[nodes].mean(axis=1)
            nodes = children


def train_forest(
    spark: SparkSession, examples: np.ndarray, labels: np.ndarray
) -> Forest:
    """Fit a random forest to `examples` with one boolean label per row. `labels` must contain both classes."""
    vectors = to_list_array(examples.ravel(), np.full(len(examples), examples.shape[1]))
    train_df = spark.createDataFrame(
        pa.table({"features": vectors, "label": labels.astype(np.float64)})
    )
    # Bootstrap samples are drawn per partition, so use one partition to get the same forest on any cluster.
    train_df = train_df.withColumn("features", array_to_vector("features")).coalesce(1)
    path = new_output_path(spark, "forest")
    RandomForestClassifier(numTrees=TREES, maxDepth=MAX_DEPTH, seed=SEED).fit(
        train_df
    ).save(path)
    return load_forest(spark, path)


def load_forest(spark: SparkSession, path: str) -> Forest:
    """Load a saved MLlib random forest, which must be a binary classifier over continuous features."""
    nodes = spark.read.parquet(f"{path}/data").selectExpr("treeID", "nodeData.*")
    table = nodes.selectExpr(
        "treeID",
        "id",
        "greatest(split.featureIndex, 0)",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0)",
        "IF(leftChild < 0, id, leftChild)",
        "IF(rightChild < 0, id, rightChild)",
        "impurityStats[1] / greatest(impurityStats[0] + impurityStats[1], 1)",
    ).toArrow()
    sorted_table = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
    _, node_ids, features, thresholds, left, right, positive_rates = (
        column.to_numpy() for column in sorted_table.columns
    )
    tree_offsets = np.arange(len(node_ids)) - node_ids
    return Forest(
        np.unique(tree_offsets),
        features,
        thresholds,
        tree_offsets + left,
        tree_offsets + right,
        positive_rates,
    )
