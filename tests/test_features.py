"""Feature layouts, scaling and summaries: the laws each job promises."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cairn.operators.features import Index, Layout, Number, OneHot, block_widths, encode
from cairn.operators.profiling import category_dictionary, category_text
from cairn.plans import houses, passengers


def test_dictionary_order_and_unseen(spark):
    df = spark.createDataFrame([("2", 1.0), ("10", None), ("2", 3.0), (None, 2.0)], "c string, x double")
    d = category_dictionary(df, ["c"]).collect()
    assert [(r["value"], r["idx"]) for r in sorted(d, key=lambda r: r["idx"])] == [("10", 0), ("2", 1), ("NA", 2)]
    layout = Layout("t", (OneHot("c"), Number("x"), Index("c")))
    dicts = {"c": ["10", "2"]}
    got = df.select(encode(layout, dicts, lambda c: category_text(c, "NA")).alias("f")).collect()
    assert [r["f"] for r in got] == [[0.0, 1.0, 1.0, 1.0], [1.0, 0.0, 0.0, 0.0], [0.0, 1.0, 3.0, 1.0],
                                     [0.0, 0.0, 2.0, None]]
    assert block_widths(layout, dicts) == [("c", 2, 0), ("x", 1, 2), ("c", 1, 3)]


def test_wide_dictionary(spark):
    values = sorted(f"v{i}" for i in range(250_000))
    layout = Layout("wide", (OneHot("c"), Index("c")))
    df = spark.createDataFrame([(values[0],), (values[123_456],), (values[-1],), ("unseen",)], "c string")
    feats = encode(layout, {"c": values}, F.col)
    got = df.select("c", F.size(feats).alias("n"), F.array_position(feats, 1.0).alias("at"), feats[len(values)].alias("idx")).collect()
    place = {v: i for i, v in enumerate(values)}
    for r in got:
        assert r["n"] == len(values) + 1
        if r["c"] == "unseen":
            assert r["at"] == 0 and r["idx"] is None
        else:
            assert r["at"] == place[r["c"]] + 1 and r["idx"] == place[r["c"]]


def test_passenger_blocks_sum_to_one(spark, sf_dir):
    feats = passengers.passenger_features_interleaved(spark, sf_dir)
    dicts = {r["column_name"]: r["k"] for r in passengers.passenger_category_dictionary(spark, sf_dir)
             .groupBy("column_name").agg(F.count("*").alias("k")).collect()}
    rows = np.array([r["features"] for r in feats.collect()])
    start = 0
    for block in passengers.INTERLEAVED.blocks:
        k = dicts[block.column] if isinstance(block, OneHot) else 1
        if isinstance(block, OneHot):
            assert np.all(rows[:, start:start + k].sum(axis=1) == 1.0)
        start += k
    assert rows.shape[1] == start == sum(dicts.values()) + 2
    assert feats.count() == feats.select("passenger_id").distinct().count()


def test_scaled_features_have_unit_scale(spark, sf_dir):
    rows = np.array([r["features"] for r in passengers.passenger_scaled_features(spark, sf_dir).collect()])
    sd = rows.std(axis=0, ddof=1)
    for j in range(rows.shape[1]):
        if sd[j] == 0:
            assert np.all(rows[:, j] == 0.0)
        else:
            assert abs(rows[:, j].mean()) < 1e-9 and abs(sd[j] - 1.0) < 1e-9


def test_feature_summary_matches_numpy(spark, sf_dir):
    rows = np.array([r["features"] for r in passengers.passenger_features_interleaved(spark, sf_dir).collect()])
    summary = {r["position"]: r for r in passengers.passenger_feature_summary(spark, sf_dir).collect()}
    for j in range(rows.shape[1]):
        assert abs(summary[j]["mean"] - rows[:, j].mean()) < 1e-9 * max(1, abs(rows[:, j].mean()))
        assert summary[j]["max"] == rows[:, j].max() and summary[j]["min"] == rows[:, j].min()
        assert abs(summary[j]["variance"] - rows[:, j].var(ddof=1)) < 1e-6 * max(1, rows[:, j].var())


def test_house_layout_widths(spark, sf_dir):
    widths = {(r["layout"], r["column_name"]): (r["slots"], r["first_slot"])
              for r in houses.house_feature_width(spark, sf_dir).collect()}
    for layout, job in ((houses.DROP_NA, houses.house_features_drop_na),
                        (houses.NA_LEVEL, houses.house_features_na_level),
                        (houses.ORDINAL, houses.house_features_ordinal)):
        start = 0
        for b in layout.blocks:
            slots, first = widths[(layout.name, b.column)]
            assert first == start
            start += slots
        vec = job(spark, sf_dir).first()["features"]
        assert len(vec) == start
