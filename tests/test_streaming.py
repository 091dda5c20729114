"""Streaming ingest and hourly counts across a stop and restart."""

from __future__ import annotations

import datetime as dt
import tempfile

from cairn.streaming import ratings as stream

T = dt.datetime(2024, 3, 1, 10, 15)
SCHEMA = "user_id int, item_id int, rating double, rated_at timestamp"
FIRST = [(1, 1, 4.0, T), (1, 1, 4.0, T), (2, 1, None, T + dt.timedelta(minutes=50)), (3, 2, 2.0, T)]
SECOND = [(1, 1, 4.0, T),                                   # resent after the restart
          (4, 1, 1.0, T - dt.timedelta(days=9)),            # very late row
          (1, 1, 5.0, T + dt.timedelta(hours=1))]           # re-rating in the next hour


def test_ingest_restarts_without_loss_or_repeats(spark):
    work = tempfile.mkdtemp(prefix="cairn-stream-")
    feed, table, ck = f"{work}/feed", f"{work}/table", f"{work}/ck"
    spark.createDataFrame(FIRST, SCHEMA).write.parquet(f"{feed}/b0")
    stream.ingest(spark, feed, table, ck)
    spark.createDataFrame(SECOND, SCHEMA).write.parquet(f"{feed}/b1")
    stream.ingest(spark, feed, table, ck)
    stream.ingest(spark, feed, table, ck)
    got = sorted(tuple(r) for r in stream.read_ratings_table(spark, table).collect())
    want = sorted(set(FIRST + SECOND))
    assert got == want


def test_hourly_counts_update_late_windows(spark):
    work = tempfile.mkdtemp(prefix="cairn-stream-")
    feed, out, ck = f"{work}/feed", f"{work}/out", f"{work}/ck"
    spark.createDataFrame(FIRST, SCHEMA).write.parquet(f"{feed}/b0")
    stream.hourly_item_counts(spark, feed, out, ck)
    spark.createDataFrame(SECOND, SCHEMA).write.parquet(f"{feed}/b1")
    stream.hourly_item_counts(spark, feed, out, ck)
    got = {(r["item_id"], r["window_start"]): (r["n_ratings"], r["avg_rating"])
           for r in stream.read_hourly_counts(spark, out).collect()}
    h = T.replace(minute=0)
    assert got[(1, h)] == (1, 4.0)
    # The NULL rating at 11:05 counts but has no score; the 11:15 re-rating joins it.
    assert got[(1, h + dt.timedelta(hours=1))] == (2, 5.0)
    assert got[(1, (T - dt.timedelta(days=9)).replace(minute=0))] == (1, 1.0)
    assert got[(2, h)] == (1, 2.0)
    assert len(got) == 4


def test_state_is_kept_on_disk_whatever_the_session_says(spark):
    key = "spark.sql.streaming.stateStore.providerClass"
    in_heap = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    before = spark.conf.get(key)
    spark.conf.set(key, in_heap)
    try:
        work = tempfile.mkdtemp(prefix="cairn-stream-")
        spark.createDataFrame(FIRST, SCHEMA).write.parquet(f"{work}/feed/b0")
        query = stream.hourly_item_counts(spark, f"{work}/feed", f"{work}/out", f"{work}/ck")
        stores = [s["customMetrics"] for p in query.recentProgress for s in p["stateOperators"]]
        assert stores and all(any(name.startswith("rocksdb") for name in s) for s in stores)
        assert spark.conf.get(key) == in_heap
    finally:
        spark.conf.set(key, before)
