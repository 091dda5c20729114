"""Structured Streaming jobs over the ratings log.

Both jobs read a folder of log files as a stream, drop resent rows by their
(user_id, item_id, rated_at) key in the state store, and keep their progress
in a checkpoint folder, so a stopped job restarts where it left off.  Late rows
are kept whatever their delay: there is no watermark, and the de-duplication
and window state live in the RocksDB state store, spread over the shuffle
partitions.  Both jobs choose that store themselves, since Spark's default one
holds all keys in the executors' heap.

Each trigger takes at most ``max_files_per_trigger`` new files, which bounds
the size of a micro-batch when a backlog has built up.

* :func:`ingest` appends each new distinct rating to a Parquet table through
  the file sink, whose commit log makes the output exactly-once.
* :func:`hourly_item_counts` keeps a count and mean rating per film and UTC
  hour in update mode; each micro-batch's changed rows are written under their
  batch id (an overwrite, so a replayed batch is idempotent) and the current
  table is the latest version of each key.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cairn.sources.tables import RATING_SCHEMA

KEY = ("user_id", "item_id", "rated_at")
#: State on disk, in bounded memory, without the extra read per write that counting its rows costs.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_STARTING = threading.Lock()


def _log_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(RATING_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _run(spark: SparkSession, stream: DataStreamWriter) -> StreamingQuery:
    """Process what is there and stop.  A query copies the session's settings as it starts, so they are put back at once."""
    with _STARTING:
        before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
        try:
            for key, value in STATE_SETTINGS.items():
                spark.conf.set(key, value)
            query = stream.trigger(availableNow=True).start()
        finally:
            for key, value in before.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    query.awaitTermination()
    return query


def ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
           max_files_per_trigger: int | None = 1000) -> StreamingQuery:
    """Process every log file now in ``source_dir`` into the ratings table and stop."""
    deduped = _log_stream(spark, source_dir, max_files_per_trigger).dropDuplicates(list(KEY))
    return _run(spark, deduped.writeStream.format("parquet").outputMode("append")
                .option("path", table_dir).option("checkpointLocation", checkpoint_dir))


def read_ratings_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed rows of the streamed ratings table."""
    return spark.read.schema(RATING_SCHEMA).parquet(table_dir)


def _write_changes(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return write


def hourly_item_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = 1000) -> StreamingQuery:
    """Update per-film, per-hour counts and mean ratings from every log file now present."""
    deduped = _log_stream(spark, source_dir, max_files_per_trigger).dropDuplicates(list(KEY))
    counts = deduped.groupBy("item_id", F.window("rated_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    out = counts.select("item_id", F.col("w.start").alias("window_start"), "n_ratings", "avg_rating")
    return _run(spark, out.writeStream.outputMode("update").foreachBatch(_write_changes(out_dir))
                .option("checkpointLocation", checkpoint_dir))


def read_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current hourly table: each (item_id, window_start)'s row from its latest batch."""
    changes = spark.read.parquet(out_dir)
    return changes.groupBy("item_id", "window_start").agg(
        *(F.max_by(c, "batch_id").alias(c) for c in ("n_ratings", "avg_rating")))
