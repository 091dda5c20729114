"""A stored table whose rows are changed by key.

Rows lie in buckets by a hash of their key.  A change reads and writes only the buckets that hold
one of its keys and then commits a new version: a small list of where each bucket lies.  Readers see
a whole version or none of it, and a change that fails leaves the last one in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Tasks that write a bucket, so that a key with very many rows does not go through one of them.
WRITERS = 4
#: Columns that say which task writes a row.
PLACE = ("_bucket", "_part")

_made: set[str] = set()


class KeyedTable:
    """The table under the folder ``root``, in buckets of the columns ``key``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | str, key: tuple[str, ...], buckets: int = 32) -> None:
        self.spark, self.root, self.key, self.buckets = spark, root, key, buckets
        self.schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self, folder: str) -> dict[int, str]:
        """The folders ``v=N`` below one, by number."""
        path = self._hadoop(folder)
        found = self._files.listStatus(path) if self._files.exists(path) else []
        return {int(f.getPath().getName()[2:]): f.getPath().toString() for f in found if f.getPath().getName().startswith("v=")}

    def _places(self) -> dict[int, int]:
        """Bucket -> the version whose folder holds it, in the last committed version."""
        done = {n: p for n, p in self._versions(f"{self.root}/commits").items() if self._files.exists(self._hadoop(p, "_SUCCESS"))}
        if not done:
            return {}
        return {r["bucket"]: r["version"] for r in self.spark.read.schema("bucket int, version int").parquet(done[max(done)]).collect()}

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def _read(self, places: dict[int, int]) -> DataFrame:
        paths = [f"{self.root}/v={version}/bucket={bucket}" for bucket, version in sorted(places.items())]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """All rows of the last committed version."""
        return self._read(self._places())

    def place(self, rows: DataFrame, within: tuple[str, ...]) -> DataFrame:
        """``rows`` shuffled as they are written, with the columns ``PLACE``; rows equal in ``within``, which includes the key, meet in one task.

        Grouping by ``PLACE`` and ``within`` then needs no further shuffle.
        """
        part = F.pmod(F.xxhash64(*within), F.lit(WRITERS)).cast("int")
        return rows.withColumns(dict(zip(PLACE, (self._bucket(), part)))).repartition(*PLACE)

    def change(self, keys: DataFrame, new_rows: Callable[[DataFrame], DataFrame], placed: bool = False) -> int:
        """Replace the rows of every bucket that holds one of ``keys`` by ``new_rows`` of them; returns how many buckets those are.

        Rows that :meth:`place` has shuffled are ``placed`` and written where they are.
        """
        typed = keys.select(*(F.col(k).cast(self.schema[k].dataType).alias(k) for k in self.key))
        touched = [r["bucket"] for r in typed.select(self._bucket().alias("bucket")).distinct().collect()]
        if not touched:
            return 0
        places = self._places()
        rows = new_rows(self._read({b: v for b, v in places.items() if b in touched})).select(*self.schema.names)
        new = max([-1, *self._versions(self.root), *self._versions(f"{self.root}/commits")]) + 1
        target = f"{self.root}/v={new}"
        _made.add(target)
        rows = rows.withColumn("bucket", self._bucket())
        if not placed:
            rows = rows.repartition("bucket", F.pmod(F.xxhash64(*self.schema.names), F.lit(WRITERS)))
        rows.write.partitionBy("bucket").parquet(target)
        kept = {b: v for b, v in places.items() if b not in touched}
        kept |= {b: new for b in touched if self._files.exists(self._hadoop(f"{target}/bucket={b}"))}
        commit = self.spark.createDataFrame(list(kept.items()), "bucket int, version int").coalesce(1)
        commit.write.parquet(f"{self.root}/commits/v={new}")
        return len(touched)

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], placed: bool = False) -> int:
        """Bring a batch of rows in; ``combine(stored, batch)`` gives the new rows of its buckets."""
        return self.change(batch, lambda stored: combine(stored, batch), placed)

    def delete(self, keys: DataFrame) -> int:
        """Remove all rows with one of ``keys``; repeated and unknown keys change nothing."""
        gone = keys.select(*self.key).distinct()
        return self.change(gone, lambda stored: stored.join(gone, list(self.key), "left_anti"))

    def remove_old(self) -> int:
        """Delete folders of buckets that the last version no longer reads, if this process wrote them; returns how many.

        Folders of earlier runs are left to whoever looks after the storage.  Rows read from earlier
        versions must not be used afterwards.
        """
        places, removed = self._places(), 0
        for version, path in self._versions(self.root).items():
            if f"{self.root}/v={version}" not in _made:
                continue
            for bucket in range(self.buckets):
                folder = self._hadoop(f"{self.root}/v={version}/bucket={bucket}")
                if places.get(bucket) != version and self._files.exists(folder):
                    removed += bool(self._files.delete(folder, True))
        return removed
