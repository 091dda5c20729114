"""Full-batch gradient descent for linear models, many settings at once.

With a mini-batch fraction of 1, stochastic gradient descent is deterministic
full-batch descent.  With weights ``w`` (starting at 0), margin ``m = w.x``,
``s = 2y - 1`` and iteration ``t = 1..T``:

* residual ``r``: hinge ``-s if s*m < 1 else 0``; logistic ``sigmoid(m) - y``;
  squared ``m - y``; gradient ``g = mean(r * x)``;
* step ``a = step / sqrt(t)``;
* l2: ``w <- w * (1 - a*reg) - a*g``; l1: ``v = w - a*g``,
  ``w <- sign(v) * max(0, |v| - a*reg)``;
* stop after ``t >= 2`` once ``|w - w_prev| < tol * max(|w|, 1)``;
* an intercept is a constant last slot 1.0 whose weight starts at 1.0 and is
  penalised like the others.

Execution.  Hinge and logistic losses: each iteration is one Spark job over
the persisted rows, stored as packed matrices (:func:`packed`); every task multiplies them by the weight
matrix of all still-running settings and emits its partial gradients as one
matrix; further tasks add these matrices, so only the
(settings x slots) gradient reaches the driver.  Squared loss: the gradient
(X'X w - X'y) / n is linear in w, so one pass computes the slot-by-slot Gram
matrix and X'y and every trajectory then iterates exactly on these
model-sized statistics.  A shorter run is a prefix of a longer one, so a grid
over iteration counts is served by snapshots of one trajectory per (step,
penalty, type, intercept); converged or diverged trajectories are frozen and
leave later jobs.  All snapshots are scored together in one more pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import ship_package

HINGE, LOGISTIC, SQUARED = "hinge", "logistic", "squared"
CLASSIFY, REGRESS = "classify", "regress"
#: Bytes of a matrix that one task adds up over all others.
BLOCK_BYTES = 1 << 16
#: Rows multiplied at a time, so that the margins of many settings stay in the processor's cache.
CHUNK = 1024

@dataclass(frozen=True)
class Setting:
    """One descent trajectory: step size, penalty and whether to fit an intercept."""
    step: float
    reg_param: float = 0.0
    reg_type: str = "l2"
    intercept: bool = False


@dataclass
class Snapshot:
    weights: np.ndarray
    iterations_run: int
    diverged: bool


def residual(loss: str, margins: np.ndarray, y: np.ndarray) -> np.ndarray:
    yy = y[:, None]
    if loss == HINGE:
        s = 2.0 * yy - 1.0
        return np.where(s * margins < 1.0, -s, 0.0)
    if loss == LOGISTIC:
        with np.errstate(over="ignore"):
            return 1.0 / (1.0 + np.exp(-margins)) - yy
    if loss == SQUARED:
        return margins - yy
    raise ValueError(f"unknown loss {loss}")


def step_weights(w: np.ndarray, g: np.ndarray, setting: Setting, t: int) -> np.ndarray:
    """One update of a weight vector by its mean gradient at iteration t."""
    a = setting.step / np.sqrt(t)
    with np.errstate(all="ignore"):
        if setting.reg_type == "l1":
            v = w - a * g
            return np.sign(v) * np.maximum(0.0, np.abs(v) - a * setting.reg_param)
        return w * (1.0 - a * setting.reg_param) - a * g


def converged(w: np.ndarray, prev: np.ndarray, tol: float) -> bool:
    return bool(np.linalg.norm(w - prev) < tol * max(np.linalg.norm(w), 1.0))


def evaluate_block(kind: str, y: np.ndarray, x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per weight vector: classify -> [correct, 0, 0, 0, n]; regress -> [sum sq, sum abs,
    n invalid, sum sq log, n], where invalid means a prediction of -1 or less."""
    k = weights.shape[0]
    acc = np.zeros((k, 5))
    if len(y) == 0 or k == 0:
        return acc
    with np.errstate(all="ignore"):
        p = x @ weights.T
        yy = y[:, None]
        if kind == CLASSIFY:
            acc[:, 0] = ((p > 0).astype(np.float64) == yy).sum(axis=0)
        else:
            invalid = p <= -1.0
            bad = invalid | (yy <= -1.0)
            acc[:, 0] = ((yy - p) ** 2).sum(axis=0)
            acc[:, 1] = np.abs(yy - p).sum(axis=0)
            acc[:, 2] = invalid.sum(axis=0)
            sle = (np.log1p(np.where(bad, 0.0, yy)) - np.log1p(np.where(bad, 0.0, p))) ** 2
            acc[:, 3] = np.where(bad, 0.0, sle).sum(axis=0)
    acc[:, 4] = len(y)
    return acc


def _arrays(batch: pa.RecordBatch, n_slots: int, with_bias: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Labels and features of plain or packed rows, up to ``CHUNK`` of them at a time."""
    if pa.types.is_binary(batch.schema.types[0]):
        found = [[np.frombuffer(v.as_buffer()) for v in row] for row in zip(*batch.columns)]
    else:
        found = [(batch.column(0).to_numpy(zero_copy_only=False).astype(np.float64),
                  batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64))]
    for labels, features in found:
        features = features.reshape(len(labels), n_slots)
        for i in range(0, len(labels), CHUNK):
            y, x = labels[i:i + CHUNK], features[i:i + CHUNK]
            yield y, np.hstack([x, np.ones((len(y), 1))]) if with_bias else x


def packed(data: DataFrame, label: str = "label", features: str = "features") -> DataFrame:
    """The rows as matrices of many rows each (``label`` and ``features`` as the bytes of doubles).

    Persist this for a descent: plain rows are converted anew in every iteration, and lie in as few tasks as their small
    source columns fill, while the matrices are dealt to all cores.
    """
    if dict(data.dtypes)[features] == "binary":
        return data

    def kernel(batches):
        for batch in batches:
            if batch.num_rows:
                columns = batch.column(0), batch.column(1).flatten()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c.to_numpy(zero_copy_only=False).astype(np.float64).tobytes()], pa.binary()) for c in columns], names=["label", "features"])

    return _rows(data, label, features).mapInArrow(kernel, "label binary, features binary").repartition(data.sparkSession.sparkContext.defaultParallelism)


def _partials(data: DataFrame, n_slots: int, with_bias: bool, n_rows: int, width: int, block_fn) -> np.ndarray:
    """Run ``block_fn(y, x) -> (n_rows x width)`` on every Arrow batch and sum the results.

    Each task adds up its batches and passes its matrix on as blocks of rows; a second step adds
    the matrices of all tasks block by block, so the driver gets one matrix however many tasks ran.
    """
    ship_package(data.sparkSession)
    rows = max(1, BLOCK_BYTES // (8 * width))
    starts = range(0, n_rows, rows)
    names = ["block", "total"]

    def kernel(batches):
        acc = np.zeros((n_rows, width))
        for batch in batches:
            for y, x in _arrays(batch, n_slots, with_bias):
                with np.errstate(all="ignore"):
                    acc += block_fn(y, x)
        yield pa.RecordBatch.from_arrays([pa.array(starts, pa.int64()), pa.array([acc[i:i + rows].tobytes() for i in starts])], names=names)

    def add(batches):
        totals = {}
        for batch in batches:
            for start, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = np.frombuffer(part.as_buffer())
                totals[start] = totals[start] + part if start in totals else part.copy()
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int64()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], names=names)

    parts = data.mapInArrow(kernel, "block long, total binary").repartition(len(starts), "block")
    out = np.zeros((n_rows, width))
    for r in parts.mapInArrow(add, "block long, total binary").collect():
        out[r["block"]:r["block"] + rows] += np.frombuffer(r["total"]).reshape(-1, width)
    return out


def _rows(df: DataFrame, label: str, features: str) -> DataFrame:
    if dict(df.dtypes)[features] == "binary":
        return df.select(label, features)
    return df.select(F.col(label).cast("double").alias("label"),
                     F.col(features).cast("array<double>").alias("features"))


class _Tracks:
    """Weights, stop state and snapshots of every setting, advanced in lock step."""

    def __init__(self, settings: list[Setting], d: int, with_bias: bool, tol: float):
        self.settings, self.tol = settings, tol
        self.w = np.zeros((len(settings), d))
        self.mask = np.ones((len(settings), d))
        for i, s in enumerate(settings):
            if s.intercept:
                self.w[i, -1] = 1.0
            elif with_bias:
                self.mask[i, -1] = 0.0
        self.active = np.ones(len(settings), dtype=bool)
        self.run_to = np.zeros(len(settings), dtype=np.int64)
        self.diverged = np.zeros(len(settings), dtype=bool)
        self.snaps: dict[int, tuple] = {}

    def live(self) -> np.ndarray:
        return np.flatnonzero(self.active)

    def advance(self, live: np.ndarray, grad: np.ndarray, t: int) -> None:
        grad = grad * self.mask[live]
        for row, i in enumerate(live):
            prev = self.w[i].copy()
            new = step_weights(prev, grad[row], self.settings[i], t)
            self.w[i] = new
            self.run_to[i] = t
            if not np.all(np.isfinite(new)):
                self.diverged[i] = True
                self.active[i] = False
            elif t >= 2 and converged(new, prev, self.tol):
                self.active[i] = False

    def snapshot(self, t: int) -> None:
        self.snaps[t] = (self.w.copy(), self.run_to.copy(), self.diverged.copy())

    def result(self, stops: list[int]) -> dict[tuple[int, int], Snapshot]:
        return {(i, t): Snapshot(self.snaps[t][0][i].copy(), int(self.snaps[t][1][i]), bool(self.snaps[t][2][i]))
                for t in stops for i in range(len(self.settings))}


def gram_statistics(data: DataFrame, n_slots: int, with_bias: bool = False,
                    label: str = "label", features: str = "features") -> tuple[np.ndarray, np.ndarray, float, int]:
    """(X'X, X'y, y'y, n) in one distributed pass; X gains a constant column with a bias."""
    d = n_slots + (1 if with_bias else 0)

    def block(y, x):
        out = np.zeros((d + 1, d + 1))
        out[:d, :d] = x.T @ x
        out[:d, d] = x.T @ y
        out[d, 0] = y @ y
        out[d, 1] = len(y)
        return out

    m = _partials(_rows(data, label, features), n_slots, with_bias, d + 1, d + 1, block)
    return m[:d, :d], m[:d, d], float(m[d, 0]), int(round(m[d, 1]))


def descend(fit: DataFrame, loss: str, settings: Sequence[Setting], iterations: Sequence[int],
            n_slots: int, tol: float = 0.001, label: str = "label",
            features: str = "features") -> dict[tuple[int, int], Snapshot]:
    """Run every setting for up to max(iterations) steps, snapshotting at each count.

    ``fit`` holds a double label and an array<double> of ``n_slots`` features per
    row, or such rows :func:`packed`; it is packed and persisted meanwhile unless it already is.  Returns {(setting index, iteration count): Snapshot}.
    """
    stops = sorted(set(int(i) for i in iterations))
    settings = list(settings)
    with_bias = any(s.intercept for s in settings)
    d = n_slots + (1 if with_bias else 0)
    tracks = _Tracks(settings, d, with_bias, tol)
    if loss == SQUARED:
        gram, xty, _, n = gram_statistics(fit, n_slots, with_bias, label, features)
        for t in range(1, stops[-1] + 1):
            live = tracks.live()
            if len(live):
                with np.errstate(all="ignore"):
                    grad = (tracks.w[live] @ gram - xty[None, :]) / max(n, 1)
                tracks.advance(live, grad, t)
            if t in stops:
                tracks.snapshot(t)
        return tracks.result(stops)
    # Adaptive execution sizes the partitions of the persisted rows by their bytes.
    rows = packed(fit, label, features)
    mine = rows is not fit or not (fit.storageLevel.useMemory or fit.storageLevel.useDisk)
    if mine:
        rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = None
        for t in range(1, stops[-1] + 1):
            live = tracks.live()
            if len(live):
                w_live = tracks.w[live]

                def block(y, x, w_live=w_live):
                    out = np.zeros((len(w_live) + 1, x.shape[1]))
                    out[:-1] = residual(loss, x @ w_live.T, y).T @ x
                    out[-1, 0] = len(y)
                    return out

                sums = _partials(rows, n_slots, with_bias, len(live) + 1, d, block)
                n = int(round(sums[-1, 0]))
                tracks.advance(live, sums[:-1] / max(n, 1), t)
            if t in stops:
                tracks.snapshot(t)
    finally:
        if mine:
            rows.unpersist()
    return tracks.result(stops)


def score(data: DataFrame, snapshots: Sequence[Snapshot], n_slots: int, kind: str,
          label: str = "label", features: str = "features") -> list[dict]:
    """Metrics of every snapshot's weights on ``data`` in one pass.

    classify: n, correct, accuracy (predict 1 when w.x > 0).  regress: n, mse, mae,
    n_invalid (predictions of -1 or less) and rmsle (NULL when any is invalid);
    all NULL for a diverged snapshot.
    """
    weights = [s.weights for s in snapshots]
    d = max(len(w) for w in weights)
    with_bias = d > n_slots
    w = np.vstack([np.pad(v, (0, d - len(v))) for v in weights])
    finite = np.all(np.isfinite(w), axis=1)
    w = np.where(finite[:, None], w, 0.0)
    m = _partials(_rows(data, label, features), n_slots, with_bias, len(w), 5,
                  lambda y, x: evaluate_block(kind, y, x, w))
    return [_metrics(kind, list(m[i]), snapshots[i].diverged or not finite[i]) for i in range(len(w))]


def _metrics(kind: str, m: list[float], diverged: bool) -> dict:
    m = [float(v) for v in m]
    n = m[4]
    if kind == CLASSIFY:
        return {"n": int(n), "correct": int(round(m[0])), "accuracy": m[0] / n if n else None}
    if diverged or not n:
        return {"n": int(n), "mse": None, "mae": None, "rmsle": None, "n_invalid": None}
    n_invalid = int(round(m[2]))
    return {"n": int(n), "mse": m[0] / n, "mae": m[1] / n, "n_invalid": n_invalid,
            "rmsle": float(np.sqrt(m[3] / n)) if n_invalid == 0 else None}
