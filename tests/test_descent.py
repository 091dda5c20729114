"""Full-batch descent against a plain NumPy loop and against Spark's own SGD."""

from __future__ import annotations

import numpy as np
import pytest

from cairn.operators import descent


def numpy_descent(x, y, loss, step, reg, kind, iters, intercept=False, tol=0.001):
    if intercept:
        x = np.hstack([x, np.ones((len(y), 1))])
    w = np.zeros(x.shape[1])
    if intercept:
        w[-1] = 1.0
    run = 0
    for t in range(1, iters + 1):
        m = x @ w
        if loss == "hinge":
            s = 2 * y - 1
            r = np.where(s * m < 1, -s, 0.0)
        elif loss == "logistic":
            r = 1 / (1 + np.exp(-m)) - y
        else:
            r = m - y
        g = (r[:, None] * x).mean(axis=0)
        a = step / np.sqrt(t)
        prev = w
        if kind == "l1":
            v = w - a * g
            w = np.sign(v) * np.maximum(0, np.abs(v) - a * reg)
        else:
            w = w * (1 - a * reg) - a * g
        run = t
        if t >= 2 and np.linalg.norm(w - prev) < tol * max(np.linalg.norm(w), 1):
            break
    return w, run


@pytest.fixture(scope="module")
def small(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 5))
    y = (x @ np.array([1.0, -2.0, 0.5, 0.0, 0.3]) + rng.normal(scale=0.5, size=300) > 0).astype(float)
    rows = [(float(y[i]), [float(v) for v in x[i]]) for i in range(len(y))]
    return x, y, spark.createDataFrame(rows, "label double, features array<double>").repartition(4)


@pytest.mark.parametrize("loss", ["hinge", "logistic", "squared"])
@pytest.mark.parametrize("kind", ["l1", "l2"])
def test_weights_match_numpy(small, loss, kind):
    x, y, df = small
    settings = [descent.Setting(0.5, 0.05, kind), descent.Setting(1.0, 0.01, kind)]
    snaps = descent.descend(df, loss, settings, [3, 20], 5)
    for i, s in enumerate(settings):
        for t in (3, 20):
            w, run = numpy_descent(x, y, loss, s.step, s.reg_param, kind, t)
            assert np.allclose(snaps[(i, t)].weights, w, rtol=1e-9, atol=1e-12)
            assert snaps[(i, t)].iterations_run == run


def test_intercept_and_divergence(small):
    x, y, df = small
    settings = [descent.Setting(0.1, 0.1, "l2", True), descent.Setting(0.1, 0.0, "l2", False),
                descent.Setting(1e200, 0.0, "l2", True)]
    snaps = descent.descend(df, descent.SQUARED, settings, [10], 5)
    w, _ = numpy_descent(x, y, "squared", 0.1, 0.1, "l2", 10, intercept=True)
    assert np.allclose(snaps[(0, 10)].weights, w, rtol=1e-9)
    w2, _ = numpy_descent(x, y, "squared", 0.1, 0.0, "l2", 10)
    assert np.allclose(snaps[(1, 10)].weights[:5], w2, rtol=1e-9)
    assert snaps[(1, 10)].weights[5] == 0.0
    assert snaps[(2, 10)].diverged
    metrics = descent.score(df, [snaps[(0, 10)], snaps[(2, 10)]], 5, descent.REGRESS)
    assert metrics[1]["mse"] is None and metrics[0]["mse"] is not None


def test_l1_gives_exact_zeros(small):
    _, _, df = small
    snap = descent.descend(df, descent.HINGE, [descent.Setting(1.0, 1.0, "l1")], [50], 5)[(0, 50)]
    assert np.any(snap.weights == 0.0)


def test_matches_spark_sgd(spark, small):
    from pyspark.mllib.classification import SVMWithSGD
    from pyspark.mllib.regression import LabeledPoint

    x, y, df = small
    rdd = spark.sparkContext.parallelize([LabeledPoint(y[i], x[i]) for i in range(len(y))], 4)
    model = SVMWithSGD.train(rdd, iterations=10, step=1.0, regParam=0.01, miniBatchFraction=1.0,
                             regType="l2", intercept=False)
    snap = descent.descend(df, descent.HINGE, [descent.Setting(1.0, 0.01, "l2")], [10], 5)[(0, 10)]
    assert np.allclose(snap.weights, model.weights.toArray(), rtol=1e-9, atol=1e-12)


def test_classification_score(small):
    x, y, df = small
    w = np.array([1.0, -1.0, 0.0, 0.0, 0.0])
    snap = descent.Snapshot(w, 0, False)
    m = descent.score(df, [snap], 5, descent.CLASSIFY)[0]
    assert m["correct"] == int((((x @ w) > 0).astype(float) == y).sum())
    assert m["n"] == len(y)


def test_packed_rows_are_dealt_to_all_cores_and_give_the_same_model(spark, small):
    _, _, df = small
    one = df.coalesce(1)
    matrices = descent.packed(one)
    assert matrices.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert descent.packed(matrices) is matrices
    settings = [descent.Setting(0.5, 0.05, "l1", True), descent.Setting(1.0, 0.01, "l2")]
    for loss in (descent.HINGE, descent.SQUARED):
        plain, got = (descent.descend(rows, loss, settings, [5], 5) for rows in (one, matrices))
        assert all(np.allclose(got[k].weights, plain[k].weights, rtol=1e-9, atol=1e-12) for k in plain)
        assert descent.score(matrices, list(got.values()), 5, descent.CLASSIFY) == descent.score(one, list(got.values()), 5, descent.CLASSIFY)
