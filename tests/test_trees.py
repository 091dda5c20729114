"""Trees cut from a deep one against trees fitted to that depth, and importances recomputed from the training rows."""

from __future__ import annotations

import numpy as np
from cairn.plans import houses


def test_importance_equals_a_recomputation(spark, sf_dir):
    rows = houses.house_tree_feature_importance(spark, sf_dir).collect()
    train, _ = houses.tree_rows(houses.listings(spark, sf_dir))
    nodes = houses.read_nodes(spark, houses._tree(5, 32).fit(train))
    data = train.collect()
    x, y = np.array([r.fv.toArray() for r in data]), np.array([r.label for r in data])
    gain = np.zeros(x.shape[1])
    spread = lambda v: ((v - v.mean()) ** 2).sum()

    def split(node: int, mine: np.ndarray) -> None:
        if nodes.left[node] < 0:
            return
        goes_left = x[mine, nodes.feature[node]] <= nodes.threshold[node]
        left, right = mine[goes_left], mine[~goes_left]
        gain[nodes.feature[node]] += spread(y[mine]) - spread(y[left]) - spread(y[right])
        split(nodes.left[node], left)
        split(nodes.right[node], right)

    split(0, np.arange(len(y)))
    assert [r.position for r in rows] == list(range(26)) and rows[0].column_name == "ms_zoning" and rows[14].column_name == "ms_subclass"
    assert np.allclose([r.importance for r in rows], gain / gain.sum(), atol=1e-9) and abs(sum(r.importance for r in rows) - 1) < 1e-9


def test_a_tree_without_splits_has_no_importance(spark):
    same = spark.createDataFrame([(5.0, [float(i)]) for i in range(40)], "label double, v array<double>")
    model = houses._tree(5, 32).fit(same.select("label", houses.array_to_vector("v").alias("fv")))
    nodes = houses.read_nodes(spark, model)
    assert houses.slot_importance(nodes, 1).tolist() == [0.0]
    assert nodes.predict(np.zeros((2, 1)), (1, 20)).tolist() == [[5.0, 5.0]] * 2
