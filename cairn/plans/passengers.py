"""Survival classification of voyage passengers.

The manifest is profiled, its five category columns get value-to-index
dictionaries, and each passenger is encoded as a feature vector in one of two
layouts.  Linear SVM and logistic models are trained by full-batch descent on
standardised features and tuned over grids; a naive Bayes classifier is swept
over its smoothing; a fitted classifier scores passengers whose outcome is
unknown.

Rows that share a passenger_id are copies, so every per-passenger job keeps
one row per passenger_id (a map-side de-duplicating aggregation).
"""

from __future__ import annotations

import itertools
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.columns import age_band, hash_sample_predicate
from cairn.functions.vectors import dot, vector_literal
from cairn.operators import descent
from cairn.operators.features import (
    Layout, Number, OneHot, collect_dictionaries, encode, slot_moments, standardize, width,
)
from cairn.operators.metrics import nulls_last, rank_rows, pr_auc, roc_auc
from cairn.operators.profiling import category_dictionary, category_text, slot_summary, value_counts
from cairn.operators.sampling import train_test_split
from cairn.session import publish
from cairn.sources.tables import PASSENGERS, read_table

CATEGORY_COLUMNS = ("pclass", "sex", "sibsp", "parch", "embarked")

INTERLEAVED = Layout("interleaved", (
    OneHot("pclass"), OneHot("sex"), Number("age"), OneHot("sibsp"), OneHot("parch"),
    Number("fare"), OneHot("embarked")))
COMPACT = Layout("compact", (
    Number("pclass"), Number("age"), Number("sibsp"), Number("parch"), Number("fare"),
    OneHot("sex"), OneHot("embarked")))

# Grid of the descent tuning jobs: iteration counts, step sizes, penalties and penalty types.
GRID_ITERATIONS = (10, 20, 50, 100, 200)
GRID_STEPS = (0.01, 0.05, 0.1, 0.2, 0.5, 1.0)
GRID_REG_PARAMS = (0.01, 0.05, 0.1, 0.2, 0.5, 1.0)
GRID_REG_TYPES = ("l1", "l2")
SVM_LABEL = "iterations:%d,step:%f;regParam:%f;regType:%s"
LOGISTIC_LABEL = "iterations:%d;step:%f;regParam:%f;regType:%s"
# Smoothing values of the naive Bayes sweep.
NB_SMOOTHING = (0.01, 0.05, 0.1, 0.2, 0.5, 1.0)

GRID_SCHEMA = ("iterations int, step double, reg_param double, reg_type string, label string, "
               "accuracy double, rank int")


def manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PASSENGERS)


def distinct_passengers(df: DataFrame) -> DataFrame:
    """One row per passenger_id; rows sharing an id are copies."""
    return df.dropDuplicates(["passenger_id"])


def dictionary_of(df: DataFrame) -> DataFrame:
    return category_dictionary(df, CATEGORY_COLUMNS, missing="NA")


def encoded(df: DataFrame, layout: Layout) -> tuple[DataFrame, int]:
    """(passenger_id, label, features) per distinct passenger and the vector width.

    Dictionaries are fitted on every manifest row.
    """
    dicts = collect_dictionaries(dictionary_of(df))
    feats = encode(layout, dicts, lambda c: category_text(c, "NA"))
    out = distinct_passengers(df).select(
        "passenger_id", F.col("survived").cast("double").alias("label"), feats.alias("features"))
    return out, width(layout, dicts)


def scaled_labelled(df: DataFrame, layout: Layout = INTERLEAVED) -> tuple[DataFrame, int]:
    """Labelled passengers' features standardised per slot (sample sd)."""
    feats, n_slots = encoded(df, layout)
    labelled = feats.where(F.col("label").isNotNull())
    means, sds, _ = slot_moments(labelled, "features", n_slots)
    return labelled.select("passenger_id", "label",
                           standardize("features", means, sds).alias("features")), n_slots


# ---------------------------------------------------------------- profiles

def passenger_category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value-to-index dictionaries of the five category columns (NULL port read as 'NA')."""
    return dictionary_of(manifest(spark, data_dir))


def passenger_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each value of each category column occurs over all manifest rows."""
    return value_counts(manifest(spark, data_dir), CATEGORY_COLUMNS, missing=None)


def passenger_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each passenger's age band: child, teenager, adult or elderly (NULL age, NULL band)."""
    p = distinct_passengers(manifest(spark, data_dir))
    return p.select("passenger_id", "age", age_band("age").alias("band"))


def derived_attributes(df: DataFrame) -> DataFrame:
    """Per passenger: the title in the name, family and party size, fare per person, deck, and the age or a typical one.

    A party shares a ticket.  A missing age becomes the median age of passengers with the same title
    and class, else of the same class, else of all.  Parties and ages are counted before they are
    joined back, so a ticket or title that many passengers share stays a single row.
    """
    named = r"^[^,]*,([^.]*)\."
    title = F.when(F.col("name").rlike(named), F.regexp_replace(F.regexp_extract("name", named, 1), r"^\s+|\s+$", ""))
    people = distinct_passengers(df).select("passenger_id", "pclass", "age", "sibsp", "parch", "ticket", "fare", "cabin", title.alias("title"))
    parties = people.groupBy("ticket").agg(F.count(F.lit(1)).alias("party_size"))
    ages = people.where(F.col("age").isNotNull()).groupBy("title", "pclass", "age").agg(F.count(F.lit(1)).alias("n"))
    median = F.percentile("age", F.lit(0.5), F.col("n"))
    by_title = ages.groupBy(F.col("title").alias("_title"), F.col("pclass").alias("_class")).agg(median.alias("title_age"))
    by_class = ages.groupBy("pclass").agg(median.alias("class_age"))
    overall = F.lit(ages.agg(median).first()[0]).cast("double")
    joined = people.join(parties, "ticket").join(by_class, "pclass", "left") \
        .join(by_title, F.col("title").eqNullSafe(F.col("_title")) & (F.col("pclass") == F.col("_class")), "left")
    return joined.select(
        "passenger_id", "title", (F.col("sibsp") + F.col("parch") + 1).cast("int").alias("family_size"), "party_size",
        (F.col("fare") / F.col("party_size")).alias("fare_per_person"), F.nullif(F.substring("cabin", 1, 1), F.lit("")).alias("deck"),
        F.coalesce("age", "title_age", "class_age", overall).alias("filled_age"))


def passenger_derived_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival predictors hidden in name, ticket and cabin, written as a table."""
    return publish(derived_attributes(manifest(spark, data_dir)), "passenger_attributes")


def passenger_features_interleaved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleaved layout: one-hot class and sex, age, one-hot siblings and parents, fare, one-hot port."""
    return encoded(manifest(spark, data_dir), INTERLEAVED)[0]


def passenger_features_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact layout: class, age, siblings, parents, fare as numbers, then one-hot sex and port."""
    return encoded(manifest(spark, data_dir), COMPACT)[0]


def passenger_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled passengers' interleaved features at mean 0 and unit sample deviation per slot."""
    return scaled_labelled(manifest(spark, data_dir))[0]


def passenger_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, min, max and sample variance of each interleaved slot over all passengers."""
    feats, n_slots = encoded(manifest(spark, data_dir), INTERLEAVED)
    return slot_summary(feats, "features", n_slots)


# ---------------------------------------------------------------- linear models

def _grid_settings() -> list[descent.Setting]:
    return [descent.Setting(step, reg, kind)
            for step, reg, kind in itertools.product(GRID_STEPS, GRID_REG_PARAMS, GRID_REG_TYPES)]


def _svm_fit(scaled: DataFrame, n_slots: int) -> descent.Snapshot:
    """The 10-step SVM: step 1.0, L2 penalty 0.01."""
    return descent.descend(scaled, descent.HINGE, [descent.Setting(1.0, 0.01, "l2")], [10], n_slots)[(0, 10)]


def passenger_svm_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training accuracy of a linear SVM after 10 descent steps (step 1.0, L2 0.01)."""
    scaled, n_slots = scaled_labelled(manifest(spark, data_dir))
    scaled = descent.packed(scaled).persist(StorageLevel.MEMORY_AND_DISK)
    snap = _svm_fit(scaled, n_slots)
    m = descent.score(scaled, [snap], n_slots, descent.CLASSIFY)[0]
    scaled.unpersist()
    return spark.createDataFrame(
        [(m["n"], m["correct"], m["accuracy"], snap.iterations_run)],
        "n_rows bigint, n_correct bigint, accuracy double, iterations_run int")


def grid_leaderboard(scaled: DataFrame, n_slots: int, loss: str, label_fmt: str) -> list[dict]:
    """The 360 points of the descent grid on standardised rows, ranked by training accuracy, with their weights.

    The 72 (step, penalty, type) trajectories advance together with snapshots at each
    iteration count, and the 360 snapshots are scored on the same rows in one pass.
    """
    settings = _grid_settings()
    snaps = descent.descend(scaled, loss, settings, GRID_ITERATIONS, n_slots)
    keys = [(i, t) for t in GRID_ITERATIONS for i in range(len(settings))]
    rows = []
    for (i, t), m in zip(keys, descent.score(scaled, [snaps[k] for k in keys], n_slots, descent.CLASSIFY)):
        s = settings[i]
        rows.append({"iterations": t, "step": s.step, "reg_param": s.reg_param, "reg_type": s.reg_type,
                     "label": label_fmt % (t, s.step, s.reg_param, s.reg_type), "accuracy": m["accuracy"], "snapshot": snaps[i, t]})
    return rank_rows(rows, lambda r: (nulls_last(r["accuracy"], descending=True), r["iterations"], r["step"],
                                      r["reg_param"], r["reg_type"]))


def grid_search(df: DataFrame, loss: str, label_fmt: str, layout: Layout = INTERLEAVED) -> DataFrame:
    """Leaderboard of the 360-point descent grid on a passenger manifest, whose features are scaled and persisted once."""
    scaled, n_slots = scaled_labelled(df, layout)
    scaled = descent.packed(scaled).persist(StorageLevel.MEMORY_AND_DISK)
    rows = grid_leaderboard(scaled, n_slots, loss, label_fmt)
    scaled.unpersist()
    return df.sparkSession.createDataFrame([tuple(r[c] for c in ("iterations", "step", "reg_param", "reg_type", "label", "accuracy", "rank"))
                                            for r in rows], GRID_SCHEMA)


def svm_grid_search(df: DataFrame) -> DataFrame:
    """Linear SVM leaderboard over 360 settings of a manifest, ranked by training accuracy."""
    return grid_search(df, descent.HINGE, SVM_LABEL)


def passenger_svm_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM tuned over 360 settings; the ranked leaderboard is written and returned."""
    return publish(svm_grid_search(manifest(spark, data_dir)), "passenger_svm_leaderboard")


def passenger_compact_svm_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SVM grid on the compact features, to compare both layouts setting by setting; written and returned."""
    return publish(grid_search(manifest(spark, data_dir), descent.HINGE, SVM_LABEL, COMPACT), "passenger_compact_svm_leaderboard")


def passenger_logistic_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic descent over the same 360 settings; the ranked leaderboard is written and returned."""
    board = grid_search(manifest(spark, data_dir), descent.LOGISTIC, LOGISTIC_LABEL)
    return publish(board, "passenger_logistic_leaderboard")


def passenger_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of logistic descent at 100 iterations, step 1.0, L2 0.01, one row per slot."""
    scaled, n_slots = scaled_labelled(manifest(spark, data_dir))
    snap = descent.descend(scaled, descent.LOGISTIC, [descent.Setting(1.0, 0.01, "l2")], [100], n_slots)[(0, 100)]
    return spark.createDataFrame([(j, float(w)) for j, w in enumerate(snap.weights)],
                                 "position int, weight double")


def passenger_svm_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the 10-step SVM's margins w.x on the labelled passengers."""
    return roc_auc(svm_margins(spark, data_dir), "score", "label")


def passenger_svm_pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the precision-recall curve of the same margins."""
    return pr_auc(svm_margins(spark, data_dir), "score", "label")


def svm_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """(score, label) of the 10-step SVM on the labelled passengers."""
    scaled, n_slots = scaled_labelled(manifest(spark, data_dir))
    snap = _svm_fit(scaled, n_slots)
    return scaled.select(dot("features", vector_literal(snap.weights)).alias("score"), "label")


def passenger_logistic_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logistic regression with intercept fitted to convergence (L-BFGS,
    tolerance 1e-6): training accuracy and mean log loss."""
    scaled, _ = scaled_labelled(manifest(spark, data_dir))
    data = scaled.select("label", array_to_vector("features").alias("fv")).persist(StorageLevel.MEMORY_AND_DISK)
    model = LogisticRegression(featuresCol="fv", labelCol="label", regParam=0.0, fitIntercept=True,
                               tol=1e-6, maxIter=1000, standardization=False).fit(data)
    p = vector_to_array(F.col("probability"))[1]
    scored = model.transform(data).select("label", p.alias("p"))
    eps = 1e-15
    pc = F.least(F.greatest(F.col("p"), F.lit(eps)), F.lit(1 - eps))
    loss = -(F.col("label") * F.log(pc) + (1 - F.col("label")) * F.log(1 - pc))
    return scored.agg(F.count(F.lit(1)).alias("n_rows"),
                      F.avg(((F.col("p") > 0.5).cast("double") == F.col("label")).cast("double")).alias("accuracy"),
                      F.avg(loss).alias("log_loss"))


# ---------------------------------------------------------------- naive Bayes

def naive_bayes_weights(data: DataFrame, n_slots: int) -> list[np.ndarray]:
    """Per smoothing value the weights of multinomial naive Bayes: the log odds of label 1 are the
    last weight plus the product of the others with the features."""
    sums = data.groupBy("label").agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col("features")[j]).alias(f"s{j}") for j in range(n_slots)]).collect()
    n_c, s_c = np.zeros(2), np.zeros((2, n_slots))
    for r in sums:
        n_c[int(r["label"])], s_c[int(r["label"])] = r["n"], [r[f"s{j}"] for j in range(n_slots)]
    if not n_c.all():  # one class only: always predict it
        return [np.append(np.zeros(n_slots), 1.0 if n_c[1] else -1.0)] * len(NB_SMOOTHING)
    out = []
    for lam in NB_SMOOTHING:
        prior = np.log((n_c + lam) / (n_c.sum() + 2 * lam))
        theta = np.log((s_c + lam) / (s_c.sum(axis=1, keepdims=True) + n_slots * lam))
        out.append(np.append(theta[1] - theta[0], prior[1] - prior[0]))
    return out


def naive_bayes_leaderboard(data: DataFrame, n_slots: int) -> list[dict]:
    """The smoothing values ranked by training accuracy (ties: smaller smoothing), with their weights."""
    snaps = [descent.Snapshot(w, 0, False) for w in naive_bayes_weights(data, n_slots)]
    scores = descent.score(data, snaps, n_slots, descent.CLASSIFY)
    rows = [{"smoothing": lam, "label": "smoothing:%f" % lam, "accuracy": m["accuracy"], "snapshot": s}
            for lam, s, m in zip(NB_SMOOTHING, snaps, scores)]
    return rank_rows(rows, lambda r: (nulls_last(r["accuracy"], descending=True), r["smoothing"]))


def passenger_naive_bayes_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes on unscaled interleaved features over six smoothing values,
    ranked by training accuracy."""
    feats, n_slots = encoded(manifest(spark, data_dir), INTERLEAVED)
    data = feats.where(F.col("label").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    rows = naive_bayes_leaderboard(data, n_slots)
    data.unpersist()
    board = spark.createDataFrame([(r["smoothing"], r["accuracy"], r["rank"]) for r in rows],
                                  "smoothing double, accuracy double, rank int")
    return publish(board, "passenger_naive_bayes_leaderboard")


# ---------------------------------------------------------------- choice of a classifier

def select_model(df: DataFrame) -> DataFrame:
    """Tune SVM, logistic regression and naive Bayes on training passengers and compare the winners on unseen ones.

    Passengers of the seeded hash sample are the test rows.  Slots are standardised with moments of the
    training rows, every grid is trained and ranked on them alone, and each family's winner meets the test
    rows once.  Both descents advance side by side, so the cluster is busy while the other one waits.
    """
    spark = df.sparkSession
    feats, n_slots = encoded(df, INTERLEAVED)
    feats = feats.where(F.col("label").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = train_test_split(feats, "passenger_id")
    means, sds, _ = slot_moments(train, "features", n_slots)
    scaled = lambda part: part.select("label", standardize("features", means, sds).alias("features"))
    fit = descent.packed(scaled(train)).persist(StorageLevel.MEMORY_AND_DISK)
    with ThreadPool(2) as pool:
        svm, logistic = pool.starmap(inheritable_thread_target(spark)(grid_leaderboard), [
            (fit, n_slots, descent.HINGE, SVM_LABEL), (fit, n_slots, descent.LOGISTIC, LOGISTIC_LABEL)])
    boards = {"svm": svm, "logistic": logistic, "naive_bayes": naive_bayes_leaderboard(train, n_slots)}
    winners = {family: min(rows, key=lambda r: r["rank"]) for family, rows in boards.items()}
    linear = descent.score(scaled(test), [winners[f]["snapshot"] for f in ("svm", "logistic")], n_slots, descent.CLASSIFY)
    bayes = descent.score(test, [winners["naive_bayes"]["snapshot"]], n_slots, descent.CLASSIFY)
    common = train.agg(F.coalesce((F.avg("label") > 0.5).cast("double"), F.lit(0.0)).alias("l")).first()["l"]
    majority = test.agg(F.avg((F.col("label") == common).cast("double")).alias("a")).first()["a"]
    rows = [{"family": f, "label": w["label"], "train": w["accuracy"], "test": m["accuracy"]}
            for (f, w), m in zip(winners.items(), [*linear, *bayes])]
    rank_rows(rows, lambda r: (nulls_last(r["test"], descending=True), r["family"]))
    fit.unpersist()
    feats.unpersist()
    return spark.createDataFrame([(r["family"], r["label"], r["train"], r["test"], majority, r["rank"]) for r in rows],
                                 "family string, label string, train_accuracy double, test_accuracy double, majority_accuracy double, rank int")


def passenger_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best survival classifier of each family on held-out passengers; the comparison is written and returned."""
    return publish(select_model(manifest(spark, data_dir)), "passenger_model_selection")


# ---------------------------------------------------------------- scoring

def survival_model(train: DataFrame) -> LogisticRegression:
    """Logistic regression with intercept on interleaved features (standardised internally)."""
    lr = LogisticRegression(featuresCol="fv", labelCol="label", regParam=0.001, maxIter=200,
                            fitIntercept=True, standardization=True)
    return lr.fit(train)


def passenger_survival_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a survival classifier on labelled passengers and score the unlabelled ones."""
    feats, _ = encoded(manifest(spark, data_dir), INTERLEAVED)
    data = feats.select("passenger_id", "label", array_to_vector("features").alias("fv"))
    model = survival_model(data.where(F.col("label").isNotNull()))
    scored = model.transform(data.where(F.col("label").isNull()))
    prob = vector_to_array(F.col("probability"))[1]
    scores = scored.select("passenger_id", prob.alias("probability"),
                           F.when(prob > 0.5, F.lit(1)).otherwise(F.lit(0)).alias("prediction"))
    return publish(scores, "passenger_survival_scores")


def survival_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality check of the scoring model: fit outside the seeded hash sample of
    passenger ids and measure accuracy and the majority share inside it."""
    feats, _ = encoded(manifest(spark, data_dir), INTERLEAVED)
    data = feats.where(F.col("label").isNotNull()).select(
        "passenger_id", "label", array_to_vector("features").alias("fv"))
    inside = hash_sample_predicate("passenger_id")
    model = survival_model(data.where(~inside))
    scored = model.transform(data.where(inside))
    return scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
                      F.greatest(F.avg("label"), 1 - F.avg("label")).alias("majority_share"),
                      F.count(F.lit(1)).alias("n_test"))
