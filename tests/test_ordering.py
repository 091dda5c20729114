"""Row indexes and running sums from ordered buckets, against sorting in Python."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F
from cairn.operators.ordering import row_index


def test_row_index_is_gap_free_and_ordered(spark):
    # One key holds a third of the rows, some rows are exact copies, one key is NULL.
    rows = [(1, "a")] * 40 + [(k % 17, f"v{k % 5}") for k in range(80)] + [(None, "z"), (3, None)]
    df = spark.createDataFrame(rows, "k int, s string").repartition(5)
    out = row_index(df, [F.col("k").asc_nulls_first(), F.col("s").asc_nulls_first()], num_buckets=6).collect()
    idx = sorted(r["row_index"] for r in out)
    assert idx == list(range(len(rows)))
    ordered = [(r["k"], r["s"]) for r in sorted(out, key=lambda r: r["row_index"])]
    key = lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "")
    assert ordered == sorted(ordered, key=key)


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))
