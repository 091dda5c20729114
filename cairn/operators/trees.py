"""Read fitted regression trees: their splits, what each split gains, and the smaller trees inside a deep one.

A tree grows level by level and chooses each split from the rows of its node alone.  So the tree
of a smaller depth is the deep tree cut off at that level, and one fit serves every depth.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.session import job_folder, ship_package


@dataclass(frozen=True)
class TreeNodes:
    """The nodes of one tree as arrays, the root first; leaves have -1 for both children."""
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    prediction: np.ndarray
    gain: np.ndarray

    def predict(self, x: np.ndarray, depths: Sequence[int]) -> np.ndarray:
        """Predictions of the tree cut off at each of ``depths``, one column per depth."""
        node, out, rows = np.zeros(len(x), np.int64), np.empty((len(x), len(depths))), np.arange(len(x))
        for level in range(max(depths) + 1):
            for column, depth in enumerate(depths):
                if depth == level:
                    out[:, column] = self.prediction[node]
            inner = self.left[node] >= 0
            goes_left = x[rows, np.maximum(self.feature[node], 0)] <= self.threshold[node]
            node = np.where(inner, np.where(goes_left, self.left[node], self.right[node]), node)
        return out


def read_nodes(spark: SparkSession, model: DecisionTreeRegressionModel) -> TreeNodes:
    """The nodes of a fitted tree over continuous features, from its stored form.

    ``gain`` is how far a split lowers the sum of squared deviations from the mean; 0 for leaves.
    """
    path = job_folder(spark, "tree")
    model.write().save(path)
    gain = F.when(F.col("leftChild") >= 0, F.col("gain") * F.col("impurityStats")[0]).otherwise(0.0)  # per row, times rows
    table = spark.read.parquet(f"{path}/data").select(
        "id", "leftChild", "rightChild", F.col("split.featureIndex").alias("feature"),
        F.coalesce(F.get("split.leftCategoriesOrThreshold", F.lit(0)), F.lit(0.0)).alias("threshold"), "prediction", gain.alias("gain"))
    t = {n: c.to_numpy() for n, c in zip(table.columns, table.orderBy("id").toArrow().columns)}
    return TreeNodes(t["leftChild"], t["rightChild"], t["feature"], t["threshold"], t["prediction"], t["gain"])


def slot_importance(nodes: TreeNodes, n_slots: int) -> np.ndarray:
    """The share of each slot in the gain of all splits; all 0 for a tree without splits."""
    inner = nodes.left >= 0
    gain = np.bincount(nodes.feature[inner], np.maximum(nodes.gain[inner], 0.0), n_slots)
    return gain / gain.sum() if gain.sum() > 0 else np.zeros(n_slots)


def predict_cut_trees(data: DataFrame, trees: dict[int, TreeNodes], depths: Sequence[int], label: str = "label", features: str = "features") -> DataFrame:
    """(tree, depth, label, prediction) of every row for each tree cut off at each depth.

    One pass over ``data``; the trees, whose size follows their depth and not the rows, go along with the task.
    """
    ship_package(data.sparkSession)
    names = ["tree", "depth", "label", "prediction"]

    def run(batches):
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            y, x = batch.column(0), batch.column(1).flatten().to_numpy().reshape(n, -1)
            for number, nodes in trees.items():
                for depth, p in zip(depths, nodes.predict(x, depths).T):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(n, number, np.int32)), pa.array(np.full(n, depth, np.int32)), y,
                                                      pa.array(np.ascontiguousarray(p))], names=names)

    return data.select(F.col(label).cast("double"), F.col(features).cast("array<double>")).mapInArrow(
        run, "tree int, depth int, label double, prediction double")
