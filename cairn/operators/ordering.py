"""Global order without a single-partition window: row indexes and running sums.

Rows are range-partitioned on the sort key into ordered buckets, sorted inside
each bucket and written with their bucket and their place in it.  One small
aggregation gives each bucket's totals; a row's index or running sum is the
running total of the buckets before it plus its own share within the bucket.
No task ever holds more than one bucket, and a hot key is split across buckets
by a per-row tie-breaker.  The written table fixes the buckets, so a lost
executor cannot change the order, and nothing stays cached.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.vectors import vector_literal
from cairn.session import publish

_TIE = "_tie"
_BUCKET = "_bucket"
_PLACE = "_place"
# The low bits of a monotonically increasing id count the rows of a partition.
_PLACE_BITS = (1 << 33) - 1


def _buckets(df: DataFrame, order: Sequence[Column], num_buckets: int | None) -> DataFrame:
    n = num_buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The scan-position id breaks ties between identical rows, so even a key that
    # holds a third of the rows spreads over several buckets.
    staged = (df.withColumn(_TIE, F.monotonically_increasing_id())
              .repartitionByRange(n, *order, F.col(_TIE))
              .sortWithinPartitions(*order, F.col(_TIE)))
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(_PLACE_BITS))
    return publish(staged.select(*df.columns, F.spark_partition_id().alias(_BUCKET), place.alias(_PLACE)), "ordered_buckets")


def _before(staged: DataFrame, total: Column) -> list:
    """For each bucket, the sum of ``total`` over the buckets before it."""
    totals = {r[_BUCKET]: r["n"] or 0 for r in staged.groupBy(_BUCKET).agg(total.alias("n")).collect()}
    return list(accumulate((totals.get(b, 0) for b in range(max(totals, default=-1))), initial=0))


def row_index(df: DataFrame, order: Sequence[Column], index_col: str = "row_index",
              num_buckets: int | None = None) -> DataFrame:
    """Number rows 0..n-1 without gaps in the given order (ties: scan position)."""
    staged = _buckets(df, order, num_buckets)
    before = F.array(*[F.lit(n) for n in _before(staged, F.count(F.lit(1)))]).cast("array<bigint>")
    return staged.select(*df.columns, (before[F.col(_BUCKET)] + F.col(_PLACE)).alias(index_col))


def running_sums_before(df: DataFrame, order: Sequence[Column], value_cols: Sequence[str],
                        num_buckets: int | None = None, suffix: str = "_before") -> DataFrame:
    """For each row, the sums of ``value_cols`` over all rows strictly before it.

    Meant for a table with one row per distinct sort key (for example counts per
    score), so "before" means "with a smaller key".
    """
    staged = _buckets(df, order, num_buckets)
    earlier = Window.partitionBy(_BUCKET).orderBy(_PLACE).rowsBetween(Window.unboundedPreceding, -1)
    sums = [(vector_literal(_before(staged, F.sum(c)))[F.col(_BUCKET)] + F.coalesce(F.sum(c).over(earlier), F.lit(0))).alias(f"{c}{suffix}")
            for c in value_cols]
    return staged.select(*df.columns, *sums)
