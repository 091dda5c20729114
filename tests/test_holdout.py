"""Models measured on rows they have not seen: films of held-out ratings, and the choice of a survival classifier."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F
from cairn.plans import passengers


def held_out(text: str) -> bool:
    return int(hashlib.md5(f"42:{text}".encode()).hexdigest()[:8], 16) < 0.2 * 4294967296


def test_test_labels_change_no_choice(spark, sf_dir, monkeypatch):
    monkeypatch.setattr(passengers, "GRID_ITERATIONS", (2, 5))
    table = passengers.manifest(spark, sf_dir)
    rows = {r.family: r for r in passengers.select_model(table).collect()}
    inside = passengers.hash_sample_predicate("passenger_id")
    flipped = table.withColumn("survived", F.when(inside, 1 - F.col("survived")).otherwise(F.col("survived")))
    others = {r.family: r for r in passengers.select_model(flipped).collect()}
    assert set(rows) == {"svm", "logistic", "naive_bayes"} and sorted(r["rank"] for r in rows.values()) == [1, 2, 3]
    for family, row in rows.items():
        assert (row.label, row.train_accuracy) == (others[family].label, others[family].train_accuracy)
        assert abs(row.test_accuracy + others[family].test_accuracy - 1) < 1e-9
        assert abs(row.majority_accuracy + others[family].majority_accuracy - 1) < 1e-9
