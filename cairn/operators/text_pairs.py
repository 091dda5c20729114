"""Tell from two texts whether they say the same thing.

Words that two texts share count by how rare they are.  The shared part of the shorter text and
of both together, and the rarest word that only one of them has, feed a logistic regression; the
shares are cut into bands with a weight each, since the odds do not follow them in a straight line.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bands of a share between 0 and 1.
BANDS = 10


def words(text: Column | str) -> Column:
    """The distinct lower-case words of a text; NULL has none."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0))


def word_weights(pairs: DataFrame) -> DataFrame:
    """(word, weight): the rarer a word in the texts ``one`` and ``two`` of all pairs, the higher."""
    texts = pairs.select(F.explode(F.array("one", "two")).alias("text"))
    rows = texts.agg(F.count(F.lit(1))).scalar()
    found = texts.select(F.explode(words("text")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return found.select("word", F.log((rows + 1) / (F.col("n") + 1)).alias("weight"))


def overlap(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    """``pairs`` with ``features`` of their texts ``one`` and ``two``.

    Equal texts are compared once and get equal features.  Words without a weight count as the rarest.
    """
    rarest = F.coalesce(weights.agg(F.max("weight")).scalar(), F.lit(1.0))
    digest = F.md5(F.to_json(F.array(F.coalesce("one", F.lit("")), F.coalesce("two", F.lit("")))))
    keyed = pairs.withColumn("texts", digest)
    parts = keyed.dropDuplicates(["texts"]).select("texts", words("one").alias("first"), words("two").alias("second"))
    found = parts.select("texts", "first", "second", F.explode(F.array_union("first", "second")).alias("word")).select(
        "texts", "word", F.array_contains("first", F.col("word")).alias("in_first"), F.array_contains("second", F.col("word")).alias("in_second"))
    weighed = found.join(weights, "word", "left").withColumn("w", F.coalesce("weight", rarest))
    both = F.col("in_first") & F.col("in_second")
    mass = lambda where: F.coalesce(F.sum(F.when(where, F.col("w"))), F.lit(0.0))
    sums = weighed.groupBy("texts").agg(mass(both).alias("both"), mass(F.col("in_first")).alias("m1"), mass(F.col("in_second")).alias("m2"),
                                        F.sum("w").alias("any"), (F.max(F.when(~both, F.col("w"))) / F.max(rarest)).alias("odd"))
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    shares = [share(F.col("both"), F.least("m1", "m2")), share(F.col("both"), F.col("any"))]
    bands = [((F.floor(s * BANDS) == k) if k < BANDS else (s >= 1)).cast("double") for s in shares for k in range(BANDS + 1)]
    features = F.array(*bands, *shares, F.coalesce("odd", F.lit(0.0)))
    return keyed.join(sums, "texts", "left").withColumn("features", features).drop("texts", "both", "m1", "m2", "any", "odd")


def fit_duplicates(compared: DataFrame) -> LogisticRegressionModel:
    """The model of ``label`` (0 or 1) by ``features``; the penalty keeps probabilities off 0 and 1."""
    data = compared.select(F.col("label").cast("double").alias("label"), array_to_vector("features").alias("x"))
    return LogisticRegression(featuresCol="x", regParam=0.001, maxIter=100).fit(data)


def duplicate_probability(model: LogisticRegressionModel, compared: DataFrame) -> DataFrame:
    """``compared`` with the ``probability`` of label 1 instead of its features."""
    scored = model.transform(compared.withColumn("x", array_to_vector("features")))
    return scored.select(*(c for c in compared.columns if c != "features"), vector_to_array("probability")[1].alias("probability"))
