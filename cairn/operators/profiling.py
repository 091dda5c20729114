"""Table profiling: dictionaries, value counts, column roles, histograms, quantiles.

Each profile scans its input once: the columns of interest are unpivoted into
(column_name, value) rows and one grouped aggregation does the rest, with
partial aggregation before the shuffle so hot values collapse map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from cairn.functions.columns import DECIMAL_TEXT, as_text


def category_text(c: Column | str, missing: str | None = "NA") -> Column:
    """A category value as text; NULL becomes ``missing`` (or stays NULL when None)."""
    t = as_text(c)
    return t if missing is None else F.coalesce(t, F.lit(missing))


def unpivot_text(df: DataFrame, columns: Sequence[str], missing: str | None = "NA") -> DataFrame:
    """(column_name, value) rows, one per input row and column, values as text."""
    staged = df.select(*[category_text(c, missing).alias(c) for c in columns])
    return staged.unpivot([], list(columns), "column_name", "value")


def category_dictionary(df: DataFrame, columns: Sequence[str], missing: str | None = "NA") -> DataFrame:
    """Value-to-index dictionaries: (column_name, value, idx) with idx = 0..k-1 per column.

    Values sort by ascending code point order of their text (binary UTF-8 order),
    so '10' precedes '2'.  The distinct step runs before the window, so the
    window sorts only distinct values, never rows.
    """
    distinct = unpivot_text(df, columns, missing).where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return distinct.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("idx"))


def value_counts(df: DataFrame, columns: Sequence[str], missing: str | None = None) -> DataFrame:
    """(column_name, value, n): how many rows hold each value of each column."""
    return (unpivot_text(df, columns, missing)
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def column_roles(df: DataFrame, columns: Sequence[str], missing_text: str = "NA") -> DataFrame:
    """Per column: rows, distinct non-NULL values, missing (NULL or ``missing_text``),
    zeros and numeric values, to sort columns into feature roles.

    String columns count as numeric where their text reads as a decimal number.
    """
    types = dict(df.dtypes)
    parts = []
    for c in columns:
        is_string = types[c] == "string"
        number = F.when(F.col(c).rlike(DECIMAL_TEXT), F.col(c).try_cast("double")) if is_string \
            else F.col(c).cast("double")
        missing = F.col(c).isNull() | (F.col(c) == F.lit(missing_text)) if is_string \
            else F.col(c).isNull()
        parts.append(F.struct(F.lit(c).alias("column_name"), as_text(c).alias("value"),
                              missing.alias("missing"), number.alias("number")))
    long = df.select(F.explode(F.array(*parts)).alias("p")).select("p.*")
    return (long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("value").alias("n_distinct"),
        F.count_if(F.col("missing")).alias("n_missing"),
        F.count_if(F.col("number") == 0).alias("n_zero"),
        F.count_if(F.col("number").isNotNull()).alias("n_numeric")))


def density_histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of unit area over the non-NULL values of ``column``.

    Bin i (1..bins) covers [lo + (i-1)w, lo + i*w); the last bin also holds the
    maximum.  When all values are equal the range is widened by 0.5 each side.
    Empty bins are emitted.  Columns: bin, lower, upper, n, density.
    """
    values = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    stats = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n_all"))
    stats = stats.select(
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
        "n_all")
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    # One row, read once for both the bins and the counts.
    whole = stats.select(F.struct("lo", "w", "n_all")).scalar()
    lo, w, n_all = whole["lo"], whole["w"], whole["n_all"]
    bin_of = F.least(F.greatest(F.floor((F.col("x") - lo) / w).cast("int") + 1, F.lit(1)), F.lit(bins))
    counts = values.select(bin_of.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    frame = df.sparkSession.range(1, bins + 1, numPartitions=1).select(F.col("id").cast("int").alias("bin"))
    out = frame.join(counts, "bin", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return out.select(
        "bin",
        (lo + (F.col("bin") - 1) * w).alias("lower"),
        (lo + F.col("bin") * w).alias("upper"),
        n.alias("n"),
        (n / (n_all * w)).alias("density"))


def approx_quantiles(df: DataFrame, column: str, probabilities: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (Greenwald-Khanna) with rank error about 1/accuracy.

    Each returned value occurs in the input.  Columns: p, value.
    """
    probs = [float(p) for p in probabilities]
    agg = df.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(F.col(column), probs, accuracy).alias("v"))
    return (agg.select(F.posexplode("v").alias("i", "value"))
            .select(F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"),
                    "value"))


def slot_summary(df: DataFrame, features: str, width: int) -> DataFrame:
    """Per vector slot: position, mean, min, max and sample variance (n - 1, NULL for one row).

    One vector aggregation (Spark's Summarizer) computes every slot; the result
    is reshaped to one row per slot.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    summary = Summarizer.metrics("mean", "min", "max", "variance", "count")
    s = df.select(summary.summary(array_to_vector(F.col(features))).alias("s"))
    arrays = s.select(*[vector_to_array(F.col(f"s.{m}")).alias(m) for m in ("mean", "min", "max", "variance")],
                      F.col("s.count").alias("n"))
    zipped = arrays.select(F.posexplode(F.arrays_zip("mean", "min", "max", "variance")).alias("position", "z"), "n")
    return zipped.select(F.col("position").cast("int"), F.col("z.mean").alias("mean"), F.col("z.min").alias("min"),
                         F.col("z.max").alias("max"),
                         F.when(F.col("n") > 1, F.col("z.variance")).alias("variance"))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, n_rows, n_distinct_rows) for each table; NULL equals NULL in distinctness."""
    parts = []
    for name, df in tables.items():
        whole = F.struct(*[F.col(c) for c in df.columns])
        parts.append(df.agg(F.lit(name).alias("table_name"),
                            F.count(F.lit(1)).alias("n_rows"),
                            F.count_distinct(whole).alias("n_distinct_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
