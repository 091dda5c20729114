"""Bounds and quality promises of the approximate and fitted jobs on real tables."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from cairn.plans import houses, movies, passengers, questions
from cairn.sources.tables import read_table


def rank_ok(values, p, v):
    n = len(values)
    r = sum(1 for x in values if x <= v)
    return abs(r - math.ceil(p * n)) <= 0.01 * n and v in values


def test_price_quantiles_rank_bound(spark, sf_dir):
    prices = [r[0] for r in read_table(spark, sf_dir, "house_listings").where("sale_price is not null")
              .select("sale_price").collect()]
    out = sorted((r["p"], r["value"]) for r in houses.house_price_approx_quantiles(spark, sf_dir).collect())
    assert all(rank_ok(prices, p, v) for p, v in out)
    assert [v for _, v in out] == sorted(v for _, v in out)


def test_question_length_quantiles_rank_bound(spark, sf_dir):
    q = read_table(spark, sf_dir, "question_pairs")
    lengths = [r[0] for r in q.select(F.explode(F.array(F.char_length("question1"), F.char_length("question2"))))
               .collect() if r[0] is not None]
    assert all(rank_ok(lengths, r["p"], r["value"])
               for r in questions.question_length_approx_quantiles(spark, sf_dir).collect())


def test_distinct_raters_error_bound(spark, sf_dir):
    exact = {r[0]: r[1] for r in read_table(spark, sf_dir, "movie_ratings").where("rating is not null")
             .groupBy("item_id").agg(F.count_distinct("user_id")).collect()}
    approx = {r[0]: r[1] for r in movies.item_distinct_raters_approx(spark, sf_dir).collect()}
    assert set(exact) == set(approx)
    errs = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert all(approx[k] == v for k, v in exact.items() if v <= 50)
    assert max(errs) <= 0.10 and np.mean([e <= 0.05 for e in errs]) >= 0.95


def test_histogram_has_unit_area(spark, sf_dir):
    rows = houses.house_price_histogram(spark, sf_dir).collect()
    assert len(rows) == 10
    assert abs(sum(r["density"] * (r["upper"] - r["lower"]) for r in rows) - 1.0) < 1e-9


def test_tree_laws(spark, sf_dir):
    r = houses.house_tree_summary(spark, sf_dir).collect()[0]
    assert 1 <= r["depth"] <= 5 and r["num_nodes"] % 2 == 1 and r["num_nodes"] <= 63


def test_price_model_beats_the_mean(spark, sf_dir):
    r = houses.price_holdout_quality(spark, sf_dir).collect()[0]
    assert r["model_rmsle"] <= 0.6 * r["mean_rmsle"]


def test_survival_model_beats_majority(spark, sf_dir):
    r = passengers.survival_holdout_accuracy(spark, sf_dir).collect()[0]
    assert r["accuracy"] > r["majority_share"]


def test_converged_logistic(spark, sf_dir):
    r = passengers.passenger_logistic_converged(spark, sf_dir).collect()[0]
    labels = [x[0] for x in passengers.passenger_scaled_features(spark, sf_dir).select("label").collect()]
    majority = max(np.mean(labels), 1 - np.mean(labels))
    assert r["log_loss"] <= math.log(2) and r["accuracy"] >= majority


def test_als_prediction_is_factor_dot_and_beats_mean(spark, sf_dir):
    q = movies.als_fit_quality(spark, sf_dir).collect()[0]
    assert q["rmse"] < q["mean_rmse"]
    factors = {(r["kind"], r["id"]): np.array(r["features"], dtype=np.float64)
               for r in movies.movie_als_factors(spark, sf_dir).collect()}
    for r in movies.movie_als_predict(spark, sf_dir).limit(50).collect():
        u, i = factors[("user", r["user_id"])], factors[("item", r["item_id"])]
        assert abs(r["prediction"] - float(u @ i)) < 1e-9
    recs = movies.movie_als_recommendations(spark, sf_dir).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append((r["rank"], r["predicted_rating"]))
    for lst in by_user.values():
        preds = [p for _, p in sorted(lst)]
        assert preds == sorted(preds, reverse=True) and len(preds) <= 10


def test_deeper_trees_beat_the_mean(spark, sf_dir):
    train, test = houses.tree_rows(houses.listings(spark, sf_dir))
    mean = train.agg(F.avg("label")).collect()[0][0]
    mean_mse = test.agg(F.avg(F.pow(F.col("label") - F.lit(mean), 2))).collect()[0][0]
    grid = houses.house_price_tree_grid(spark, sf_dir).collect()
    assert len(grid) == 49 and sorted(r["rank"] for r in grid) == list(range(1, 50))
    assert all(r["mse"] < mean_mse for r in grid if r["max_depth"] >= 3)
