"""Film ratings: catalogue lookups, current ratings, quality gates, factorisation
and similar-item tables.

Every job that needs the factorisation (rank 50, 10 iterations, regularisation
0.1) fits it once on the ratings as they are when it runs.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import recommend
from cairn.operators.factorisation import Factors
from cairn.operators.metrics import nulls_last, rank_rows
from cairn.operators.relational import top_k_per_group
from cairn.session import job_folder, publish
from cairn.sources.keyed_table import KeyedTable
from cairn.sources.tables import RATING_SCHEMA, RATINGS, TITLES, read_table

QUERY_ITEM = 50
LOOKUP_IDS = (1, 50, 2147483647)
TOP_K = 10
ALS_RANK, ALS_ITERATIONS, ALS_REG = 50, 10, 0.1
# Grid of the factorisation, and how many fits run at a time.
GRID_FACTORS, GRID_ALS_REG = (10, 50, 200), (0.01, 0.1, 1.0)
ALS_PARALLEL = 3

CHOSEN_USERS = (7, 789, 2147483647)

def ratings_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RATINGS)


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TITLES)


def factorisation(spark: SparkSession, data_dir: str) -> Factors:
    """The factors of the current catalogued ratings."""
    return recommend.fit_als(current_catalogued(ratings_log(spark, data_dir), catalogue(spark, data_dir)), ALS_RANK, ALS_ITERATIONS, ALS_REG)


def current_catalogued(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """The factorisation input, written once as a fit reads it several times."""
    return publish(recommend.training_ratings(ratings, titles), "training_ratings")


# ---------------------------------------------------------------- catalogue and log

def title_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles of the requested film ids; the id filter is pushed into the scan."""
    return catalogue(spark, data_dir).where(F.col("item_id").isin(*LOOKUP_IDS)).select("item_id", "title")


def title_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles held by two or more film ids, with the ids ascending."""
    t = catalogue(spark, data_dir)
    return (t.groupBy("title").agg(F.count(F.lit(1)).alias("n_items"),
                                   F.array_sort(F.collect_list("item_id")).alias("item_ids"))
            .where(F.col("n_items") >= 2))


def rating_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's latest non-NULL rating with its number of rating times.

    The log is upserted into a current-ratings table keyed by (user_id,
    item_id), stored as versions under the shared folder.  The newer half of the
    log arrives first, then the late older half, then the newer half once more;
    any split into batches, merged in any order, gives the same table.
    """
    log, root = ratings_log(spark, data_dir), job_folder(spark, "current_ratings")
    middle = log.agg(F.percentile_approx("rated_at", 0.5)).scalar()
    newer, older = log.where(F.col("rated_at") >= middle), log.where(F.col("rated_at") < middle)
    for batch in (newer, older, newer):
        table = recommend.upsert_current(spark, root, batch)
    recommend.current_table(spark, root).remove_old()
    return recommend.current_view(table)


def erase_users(log: KeyedTable, current: KeyedTable, requests: DataFrame) -> DataFrame:
    """Remove all ratings of the requested users from the log and from the current ratings; returns the log left.

    Only the buckets of these users are rewritten, and the files replaced are removed as
    :meth:`KeyedTable.remove_old` says.  Asking twice, or for a user without ratings, changes nothing.
    """
    users = publish(requests.select("user_id").distinct(), "erasure_requests")
    for table in (log, current):
        table.delete(users)
        table.remove_old()
    return log.read()


def log_table(spark: SparkSession, root: str) -> KeyedTable:
    """A ratings log stored in buckets of users."""
    return KeyedTable(spark, root, RATING_SCHEMA, ("user_id",))


def rating_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows that fail validation (NULL, non-star rating, unknown film), with the reason.

    One pass writes the validated ratings and the quarantine as two partitions
    of a status-partitioned table; the quarantine is returned.
    """
    checked = recommend.validate_ratings(ratings_log(spark, data_dir), catalogue(spark, data_dir))
    status = F.when(F.col("reason").isNull(), F.lit("validated")).otherwise(F.lit("quarantine"))
    path = job_folder(spark, "rating_validation")
    checked.withColumn("status", status).write.partitionBy("status").parquet(path)
    stored = spark.read.schema(f"{RATING_SCHEMA}, reason string, status string").parquet(path)
    return stored.where(F.col("status") == "quarantine").select("user_id", "item_id", "rating", "rated_at", "reason")


def rating_matrix_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, rated pairs, users, films, catalogue size and density of the rating matrix."""
    log = ratings_log(spark, data_dir)
    pairs = log.where(F.col("rating").isNotNull()).select("user_id", "item_id").distinct()
    dims = pairs.agg(F.count(F.lit(1)).alias("n_pairs"), F.count_distinct("user_id").alias("n_users"),
                     F.count_distinct("item_id").alias("n_items"))
    n_rows = log.agg(F.count(F.lit(1))).scalar()
    n_catalogue = catalogue(spark, data_dir).agg(F.count(F.lit(1))).scalar()
    density = F.when(F.col("n_pairs") > 0, F.col("n_pairs") / (F.col("n_users") * F.col("n_items")))
    return dims.select(n_rows.alias("n_rows"), "n_pairs", "n_users", "n_items",
                       n_catalogue.alias("n_catalogue"), density.alias("density"))


def item_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film in the catalogue or the log: title, raters, mean current rating, first and
    last rating time (all log rows)."""
    log = ratings_log(spark, data_dir)
    per_pair = log.groupBy("user_id", "item_id").agg(
        F.max_by("rating", F.when(F.col("rating").isNotNull(), F.col("rated_at"))).alias("latest"),
        F.min("rated_at").alias("first"), F.max("rated_at").alias("last"))
    per_item = per_pair.groupBy("item_id").agg(
        F.count("latest").alias("n_raters"), F.avg("latest").alias("avg_rating"),
        F.min("first").alias("first_rated_at"), F.max("last").alias("last_rated_at"))
    titles = catalogue(spark, data_dir).select("item_id", "title")
    out = titles.join(per_item, "item_id", "full")
    return out.select("item_id", "title", F.coalesce("n_raters", F.lit(0)).cast("bigint").alias("n_raters"),
                      "avg_rating", "first_rated_at", "last_rated_at")


def item_distinct_raters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raters per film from mergeable HLL sketches (exact for small counts)."""
    rated = ratings_log(spark, data_dir).where(F.col("rating").isNotNull())
    return rated.groupBy("item_id").agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 12))).cast("bigint").alias("approx_raters"))


def user_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ten highest current ratings (ties by film id) with titles."""
    current = recommend.latest_ratings(ratings_log(spark, data_dir))
    top = top_k_per_group(current, ["user_id"], [F.col("rating").desc(), F.col("item_id")], TOP_K)
    titles = catalogue(spark, data_dir).select("item_id", "title")
    return top.join(titles, "item_id", "left").select("user_id", "rank", "item_id", "rating", "title")


def item_jaccard_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jaccard similarity of rater sets between film 50 and every film sharing a rater."""
    return recommend.rater_jaccard(ratings_log(spark, data_dir), QUERY_ITEM)


def item_pearson_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of current ratings between film 50 and every film with two or
    more common raters."""
    return recommend.rating_pearson(recommend.latest_ratings(ratings_log(spark, data_dir)), QUERY_ITEM)


# ---------------------------------------------------------------- factorisation

def movie_als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and film factor vectors of the rank-50 factorisation."""
    return recommend.factor_table(factorisation(spark, data_dir))


def movie_als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted rating of every current catalogued rating next to the actual rating."""
    train = current_catalogued(ratings_log(spark, data_dir), catalogue(spark, data_dir))
    return recommend.predict_pairs(recommend.fit_als(train, ALS_RANK, ALS_ITERATIONS, ALS_REG), train).select(
        "user_id", "item_id", "rating", "prediction")


def holdout_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training and held-out current ratings, each written once."""
    train, test = recommend.split_pairs(recommend.training_ratings(ratings_log(spark, data_dir), catalogue(spark, data_dir)))
    return publish(train, "training_ratings"), publish(test, "held_out_ratings")


def movie_als_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the factorisation predicts ratings it has not seen, next to predicting the mean."""
    train, test = holdout_split(spark, data_dir)
    return recommend.holdout_errors(recommend.fit_als(train, ALS_RANK, ALS_ITERATIONS, ALS_REG), train, test)


def movie_als_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine factorisations over one hold-out, ranked by error; the leaderboard is written and returned.

    ``ALS_PARALLEL`` fits run side by side, so at most so many sets of factors and ratings are held
    at once; the largest ranks start first.
    """
    train, test = holdout_split(spark, data_dir)

    def errors(rank: int, reg: float) -> dict:
        found = recommend.holdout_errors(recommend.fit_als(train, rank, ALS_ITERATIONS, reg), train, test).first()
        return {"n_factors": rank, "reg_param": reg, "rmse": found["rmse"], "rmse_mean": found["rmse_mean"]}

    points = [(rank, reg) for rank in sorted(GRID_FACTORS, reverse=True) for reg in GRID_ALS_REG]
    with ThreadPool(ALS_PARALLEL) as pool:
        rows = pool.starmap(inheritable_thread_target(spark)(errors), points, chunksize=1)
    rank_rows(rows, lambda r: (nulls_last(r["rmse"]), r["n_factors"], r["reg_param"]))
    board = spark.createDataFrame([tuple(r.values()) for r in rows], "n_factors int, reg_param double, rmse double, rmse_mean double, rank int")
    return publish(board, "movie_als_leaderboard")


def recommendations_with_titles(model: Factors, titles: DataFrame) -> DataFrame:
    recs = recommend.recommend_all(model, TOP_K)
    return recs.join(titles.select("item_id", "title"), "item_id", "left").select(
        "user_id", "rank", "item_id", "title", "predicted_rating")


def als_recommendations(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Fit the factorisation once on a ratings log and catalogue and write ten
    recommendations per user with titles."""
    model = recommend.fit_als(current_catalogued(ratings, titles), ALS_RANK, ALS_ITERATIONS, ALS_REG)
    return publish(recommendations_with_titles(model, titles), "movie_recommendations")


def movie_als_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten recommended films per user (rated films not excluded) with titles, written and returned."""
    recs = recommendations_with_titles(factorisation(spark, data_dir), catalogue(spark, data_dir))
    return publish(recs, "movie_recommendations")


def movie_recommend_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten recommended films for a few chosen users, next to the ten they rated highest.

    Only the chosen users' factors meet the film factors.
    """
    model, titles = factorisation(spark, data_dir), catalogue(spark, data_dir).select("item_id", "title")
    chosen = F.col("user_id").isin(*CHOSEN_USERS)
    order = [F.col("predicted_rating").desc(), F.col("item_id")]
    scored = recommend.score_users(model, CHOSEN_USERS)
    advised = top_k_per_group(scored, ["user_id"], order, TOP_K).join(titles, "item_id", "left").select(
        "user_id", "rank", F.col("item_id").alias("recommended_item_id"), F.col("title").alias("recommended_title"), "predicted_rating")
    seen = user_top_rated(spark, data_dir).where(chosen).select(
        "user_id", "rank", F.col("item_id").alias("seen_item_id"), F.col("title").alias("seen_title"), F.col("rating").alias("seen_rating"))
    return advised.join(seen, ["user_id", "rank"], "full")


def movie_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten films closest to film 50 by cosine of factor vectors, with titles."""
    items = factorisation(spark, data_dir).itemFactors
    top = recommend.similar_to(items, QUERY_ITEM, TOP_K)
    titles = catalogue(spark, data_dir).select("item_id", "title")
    return top.join(titles, "item_id", "left").select("query_item_id", "rank", "item_id", "title", "cosine")


def item_cosine_topk_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every film's ten most similar films by cosine of factor vectors, written as a table."""
    table = recommend.all_similar_items(factorisation(spark, data_dir).itemFactors, TOP_K)
    return publish(table, "similar_items")


def als_fit_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit RMSE over the current ratings next to the RMSE of predicting their mean."""
    pred = movie_als_predict(spark, data_dir)
    mean = pred.agg(F.avg("rating")).scalar()
    return pred.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"),
                    F.sqrt(F.avg(F.pow(F.col("rating") - mean, 2))).alias("mean_rmse"))
