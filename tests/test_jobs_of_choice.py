"""Jobs on chosen users, number columns, the precision-recall area and the stored ratings table."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from cairn.operators import descent
from cairn.plans import houses, movies, passengers

from .test_descent import numpy_descent


def test_number_value_counts_cover_all_rows(spark, sf_dir):
    table = houses.listings(spark, sf_dir)
    got = {(r.column_name, r.x): r.n for r in houses.house_number_value_counts(spark, sf_dir).collect()}
    rows = table.select(*houses.NUMBER_COLUMNS).collect()
    read = lambda v: None if v in (None, "NA") else float(v)
    assert got == Counter((c, read(r[c])) for r in rows for c in houses.NUMBER_COLUMNS)


def test_chosen_users_get_ordered_lists(spark, sf_dir):
    rows = sorted(movies.movie_recommend_for_users(spark, sf_dir).collect(), key=lambda r: (r.user_id, r.rank))
    assert {r.user_id for r in rows} <= set(movies.CHOSEN_USERS) and len(rows) == len({(r.user_id, r.rank) for r in rows})
    for a, b in zip(rows, rows[1:]):
        if a.user_id == b.user_id and b.predicted_rating is not None:
            assert a.predicted_rating >= b.predicted_rating


def test_precision_recall_area_is_a_share(spark, sf_dir):
    row = passengers.passenger_svm_pr_auc(spark, sf_dir).first()
    assert row.n_pos > 0 and 0 <= row.auc_pr <= 1


def test_factors_follow_the_ratings(spark, tmp_path):
    spark.sql("SELECT id item_id, concat('t', id) title, date'2000-01-01' release_date, array('War') genres FROM (SELECT cast(id AS int) id FROM range(30))") \
        .write.parquet(str(tmp_path / "movie_titles.parquet"))
    for items in (5, 20):
        log = f"SELECT cast(u.id AS int) user_id, cast(i.id AS int) item_id, 3.0D rating, timestamp'2024-01-01' rated_at FROM range(4) u, range({items}) i"
        spark.sql(log).write.mode("overwrite").parquet(str(tmp_path / "movie_ratings.parquet"))
        assert movies.factorisation(spark, str(tmp_path)).itemFactors.count() == items


@pytest.mark.parametrize("loss,layout", [(descent.HINGE, passengers.INTERLEAVED), (descent.HINGE, passengers.COMPACT), (descent.LOGISTIC, passengers.INTERLEAVED)])
def test_grid_points_equal_a_numpy_loop(spark, sf_dir, monkeypatch, loss, layout):
    monkeypatch.setattr(passengers, "GRID_ITERATIONS", (2, 7))
    monkeypatch.setattr(passengers, "GRID_STEPS", (0.1, 1.0))
    monkeypatch.setattr(passengers, "GRID_REG_PARAMS", (0.05,))
    people = passengers.manifest(spark, sf_dir)
    board = passengers.grid_search(people, loss, passengers.SVM_LABEL, layout).collect()
    rows = passengers.scaled_labelled(people, layout)[0].collect()
    x, y = np.array([r.features for r in rows]), np.array([r.label for r in rows])
    for point in board:
        w, _ = numpy_descent(x, y, loss, point.step, point.reg_param, point.reg_type, point.iterations)
        assert abs(point.accuracy - np.mean((x @ w > 0) == y)) <= 1 / len(y)
    best_first = sorted(board, key=lambda r: (-r.accuracy, r.iterations, r.step, r.reg_param, r.reg_type))
    assert [r.rank for r in best_first] == list(range(1, 9))
