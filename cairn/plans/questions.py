"""Question pairs: duplicate labels, question catalogue and text-length profiles.

Each pair holds two question ids with their texts and a duplicate label.  One
id always carries the same text; a few questions recur very often, so grouped
lists are built from (id, length, count) triples and the left-join product of
a hot id is expanded in parallel pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.columns import byte_length, char_length, hash_sample_predicate
from cairn.operators import text_pairs
from cairn.operators.graph import linked_groups
from cairn.operators.profiling import approx_quantiles
from cairn.operators.relational import cogroup_values, left_join_chain
from cairn.session import publish
from cairn.sources.tables import PAIRS, read_table

LENGTH_BUCKET = 20
LENGTH_PERCENTILES = (0.5, 0.9, 0.99)


def pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PAIRS)


def _side_lengths(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(qid, length) in UTF-8 bytes for each first-position and second-position occurrence."""
    first = df.select(F.col("qid1").alias("qid"), byte_length("question1").cast("int").alias("length"))
    second = df.select(F.col("qid2").alias("qid"), byte_length("question2").cast("int").alias("length"))
    return first, second


def length_cogroup(df: DataFrame) -> DataFrame:
    """Per question id of a pairs table, the sorted byte lengths of its texts as first and
    as second question, written as a table."""
    first, second = _side_lengths(df)
    grouped = cogroup_values(first, second, "qid", "length", "lengths_as_q1", "lengths_as_q2")
    return publish(grouped, "question_lengths")


def question_length_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grouped question lengths of the pairs table of a data folder."""
    return length_cogroup(pairs(spark, data_dir))


def question_length_join_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every id left-joined to its first-position lengths, then its second-position lengths."""
    df = pairs(spark, data_dir)
    first, second = _side_lengths(df)
    ids = first.select("qid").unionByName(second.select("qid"))
    out = left_join_chain(ids, first, second, "qid", "length", "length_as_q1", "length_as_q2")
    return out.select("qid", "length_as_q1", "length_as_q2")


def question_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct question ids over both positions, split into first-only, second-only and both."""
    df = pairs(spark, data_dir)
    sides = df.select(F.explode(F.array(F.struct(F.col("qid1").alias("qid"), F.lit(1).alias("side")),
                                        F.struct(F.col("qid2").alias("qid"), F.lit(2).alias("side")))).alias("s"))
    per_id = sides.groupBy("s.qid").agg(F.max((F.col("s.side") == 1).cast("int")).alias("a"),
                                        F.max((F.col("s.side") == 2).cast("int")).alias("b"))
    return per_id.agg(F.count(F.lit(1)).alias("n_questions"),
                      F.count_if((F.col("a") == 1) & (F.col("b") == 0)).alias("n_q1_only"),
                      F.count_if((F.col("a") == 0) & (F.col("b") == 1)).alias("n_q2_only"),
                      F.count_if((F.col("a") == 1) & (F.col("b") == 1)).alias("n_both"))


def question_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and share of pairs labelled duplicate."""
    df = pairs(spark, data_dir)
    return df.agg(F.count_if(F.col("is_duplicate") == 1).alias("n_duplicates"),
                  F.count(F.lit(1)).alias("n_pairs")).withColumn(
        "ratio", F.try_divide(F.col("n_duplicates").cast("double"), F.col("n_pairs")))


def duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pairs labelled duplicate, unchanged; the label filter reaches the scan."""
    return pairs(spark, data_dir).where(F.col("is_duplicate") == 1)


def question_catalogue_of(df: DataFrame) -> DataFrame:
    """One row per question id: its text, pairs it appears in and duplicate-labelled pairs.

    A pair whose two ids are equal counts once for that id.
    """
    one = F.struct(F.col("qid1").alias("qid"), F.col("question1").alias("text"), F.col("is_duplicate").alias("d"))
    two = F.struct(F.col("qid2").alias("qid"), F.col("question2").alias("text"), F.col("is_duplicate").alias("d"))
    sides = df.select(F.explode(F.when(F.col("qid1") == F.col("qid2"), F.array(one))
                                .otherwise(F.array(one, two))).alias("s")).select("s.*")
    return sides.groupBy("qid").agg(F.min("text").alias("text"), F.count(F.lit(1)).alias("n_pairs"),
                                    F.count_if(F.col("d") == 1).alias("n_duplicate_pairs"))


def question_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct questions over both positions with pair and duplicate counts, written as a table."""
    return publish(question_catalogue_of(pairs(spark, data_dir)), "question_catalogue")


def duplicate_groups(df: DataFrame) -> DataFrame:
    """Every question of a pairs table with the smallest question that duplicate labels lead to, and the size of its group."""
    ids = df.select(F.explode(F.array("qid1", "qid2")).alias("qid")).distinct()
    links = df.where(F.col("is_duplicate") == 1).select(F.col("qid1").alias("a"), F.col("qid2").alias("b"))
    found = linked_groups(links)
    sizes = found.groupBy("group").agg(F.count(F.lit(1)).alias("group_size"))
    linked = found.join(sizes, "group")
    return ids.join(linked, ids["qid"] == linked["node"], "left").select(
        "qid", F.coalesce("group", "qid").alias("group_id"), F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"))


def question_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of questions marked as duplicates, directly or through others, written as a table."""
    return publish(duplicate_groups(pairs(spark, data_dir)), "question_groups")


def predict_duplicates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scores of the held-out pairs of a pairs table, and the quality of these scores.

    A fifth of the pairs is held out by a hash of both question numbers, smaller one first, so
    reposted and swapped pairs stay together.  Word weights and the model come from the
    other pairs.  Quality is one row: pairs, log loss, log loss of always predicting the duplicate share, accuracy.
    """
    key = F.concat_ws(":", F.least("qid1", "qid2"), F.greatest("qid1", "qid2"))
    rows = df.select("id", "is_duplicate", F.col("question1").alias("one"), F.col("question2").alias("two"),
                     F.col("is_duplicate").alias("label"), hash_sample_predicate(key).alias("held_out"))
    train = rows.where(~F.col("held_out"))
    compared = publish(text_pairs.overlap(rows, text_pairs.word_weights(train)).drop("one", "two"), "compared_questions")
    model = text_pairs.fit_duplicates(compared.where(~F.col("held_out")))
    scored = publish(text_pairs.duplicate_probability(model, compared.where("held_out")).select(
        "id", "is_duplicate", "probability", (F.col("probability") > 0.5).cast("int").alias("prediction")), "question_duplicate_scores")
    share = train.agg(F.avg("label")).scalar()
    loss = lambda p: F.avg(-F.when(F.col("is_duplicate") == 1, F.log(p)).otherwise(F.log(1 - p)))
    quality = scored.agg(F.count(F.lit(1)).alias("n_pairs"), loss(F.col("probability")).alias("log_loss"), loss(share).alias("log_loss_of_share"),
                         F.avg((F.col("prediction") == F.col("is_duplicate")).cast("double")).alias("accuracy"))
    return scored, publish(quality, "question_duplicate_quality")


def question_duplicate_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out pairs with the probability that both questions ask the same; scores and their quality are written."""
    return predict_duplicates(pairs(spark, data_dir))[0]


def question_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct questions per 20-character length bucket (NULL text, NULL bucket)."""
    cat = question_catalogue_of(pairs(spark, data_dir))
    bucket = (F.floor(char_length("text") / LENGTH_BUCKET) * LENGTH_BUCKET).cast("int")
    return cat.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n_questions"))


def question_length_approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of question length in code points over all occurrences."""
    df = pairs(spark, data_dir)
    lengths = df.select(F.explode(F.array(char_length("question1"), char_length("question2"))).alias("n"))
    out = approx_quantiles(lengths, "n", LENGTH_PERCENTILES, 10000)
    return out.select("p", F.col("value").cast("int").alias("value"))
