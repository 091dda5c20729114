"""House sale prices: profiling, encoding, hash splits and price models.

Listings come from a text export in which missing categories and some missing
numbers are the literal text "NA".  The profiling jobs count values, sort
columns into roles and draw the price distribution; three feature layouts
(NA columns dropped, NA as a level, ordinal indexes) feed linear models fitted
by full-batch descent and regression trees, all evaluated on a seeded key-hash
hold-out split that does not depend on partitioning.
"""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.columns import decimal_or_null
from cairn.functions.vectors import dot, vector_literal
from cairn.operators import descent
from cairn.operators.features import (
    Index, Layout, Number, OneHot, collect_dictionaries, encode, slot_moments, standardize, width,
)
from cairn.operators.metrics import nulls_last, rank_rows, regression_metrics
from cairn.operators.ordering import row_index
from cairn.operators.profiling import (
    approx_quantiles, category_dictionary, category_text, column_roles, density_histogram,
    value_counts,
)
from cairn.operators.sampling import hash_sample, train_test_split, with_split
from cairn.operators.trees import predict_cut_trees, read_nodes, slot_importance
from cairn.session import job_folder, publish
from cairn.sources.tables import HOUSES, read_table

# The twenty category columns with dictionaries, in table order.
CATEGORY_COLUMNS = (
    "ms_subclass", "ms_zoning", "street", "alley", "lot_shape", "land_contour", "utilities",
    "lot_config", "neighborhood", "condition1", "bldg_type", "house_style", "overall_qual",
    "overall_cond", "bsmt_qual", "garage_cars", "pool_qc", "mo_sold", "yr_sold", "sale_condition")
# Number columns written as text, with "NA" for missing.
TEXT_NUMBER_COLUMNS = ("lot_frontage", "mas_vnr_area", "garage_yr_blt")

DROP_NA = Layout("drop_na", tuple(
    [OneHot(c) for c in ("ms_subclass", "ms_zoning", "street", "lot_shape", "land_contour",
                         "utilities", "lot_config", "neighborhood", "condition1", "bldg_type",
                         "house_style", "overall_qual", "overall_cond", "garage_cars", "mo_sold",
                         "yr_sold", "sale_condition")]
    + [Number(c) for c in ("lot_area", "gr_liv_area", "pool_area", "misc_val")]))
NA_LEVEL_CATEGORIES = ("ms_zoning", "street", "lot_shape", "land_contour", "utilities", "lot_config",
                       "neighborhood", "condition1", "bldg_type", "house_style", "sale_condition",
                       "alley", "bsmt_qual", "pool_qc")
NA_LEVEL_NUMBERS = ("ms_subclass", "overall_qual", "overall_cond", "year_built", "year_remod_add",
                    "lot_area", "gr_liv_area", "garage_cars", "pool_area", "misc_val", "mo_sold",
                    "yr_sold")
NA_LEVEL = Layout("na_level", tuple([OneHot(c) for c in NA_LEVEL_CATEGORIES] +
                                    [Number(c) for c in NA_LEVEL_NUMBERS]))
ORDINAL = Layout("ordinal", tuple([Index(c) for c in NA_LEVEL_CATEGORIES] +
                                  [Number(c) for c in NA_LEVEL_NUMBERS]))
LAYOUTS = (DROP_NA, NA_LEVEL, ORDINAL)

SEED, TEST_FRACTION = 42, 0.2
HOLDOUT_ITERATIONS = (1, 5, 10, 20, 50, 100)
# Settings of the full linear grid, each axis in grid order.
FULL_STEPS = (0.01, 0.025, 0.05, 0.1, 1.0)
FULL_REG_PARAMS = (0.0, 0.01, 0.1, 1.0, 5.0, 10.0, 20.0)
FULL_REG_TYPES = ("l1", "l2")
FULL_INTERCEPT = (True, False)
# Settings of the tree grid.
TREE_DEPTHS = (1, 2, 3, 4, 5, 10, 20)
TREE_BINS = (2, 4, 8, 16, 32, 64, 100)
TREE_LABEL = "maxDepth:%d;maxBins:%d"
# Probabilities of the price percentile report.
PRICE_PERCENTILES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HOUSES)


def dictionary_of(df: DataFrame) -> DataFrame:
    return category_dictionary(df, CATEGORY_COLUMNS, missing="NA")


def encoded(df: DataFrame, layout: Layout, dicts: dict | None = None) -> tuple[DataFrame, int]:
    """(house_id, mo_sold, yr_sold, label, features) per listing row and the vector width."""
    dicts = dicts if dicts is not None else collect_dictionaries(dictionary_of(df))
    feats = encode(layout, dicts, lambda c: category_text(c, "NA"))
    out = df.select("house_id", "mo_sold", "yr_sold", F.col("sale_price").cast("double").alias("label"),
                    feats.alias("features"))
    return out, width(layout, dicts)


# ---------------------------------------------------------------- profiles

def house_category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value-to-index dictionaries of the twenty category columns ('NA' is a value)."""
    return dictionary_of(listings(spark, data_dir))


def house_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each value of each category column with its bar position (dictionary index)."""
    counts = value_counts(listings(spark, data_dir), CATEGORY_COLUMNS, missing="NA")
    w = Window.partitionBy("column_name").orderBy("value")
    return counts.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("x"), "n")


NUMBER_COLUMNS = ("ms_subclass", "lot_frontage", "lot_area", "overall_qual", "overall_cond", "year_built", "year_remod_add", "mas_vnr_area",
                  "gr_liv_area", "garage_cars", "garage_yr_blt", "pool_area", "misc_val", "mo_sold", "yr_sold", "sale_price")


def house_number_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each value of each number column, the value being its own chart position;
    missing and unreadable values are counted together under a NULL position."""
    sales = listings(spark, data_dir)
    number = {c: decimal_or_null(c) if sales.schema[c].dataType.typeName() == "string" else F.col(c).cast("double") for c in NUMBER_COLUMNS}
    return sales.select([x.alias(c) for c, x in number.items()]).unpivot([], list(NUMBER_COLUMNS), "column_name", "x") \
        .groupBy("column_name", "x").agg(F.count("*").alias("n"))


def house_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct, missing ('NA' or NULL), zero and numeric counts of every column but the id."""
    df = listings(spark, data_dir)
    return column_roles(df, [c for c in df.columns if c != "house_id"])


def house_impute_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three text-coded number columns as doubles, unreadable entries set to the column mean."""
    df = listings(spark, data_dir)
    parsed = df.select("house_id", "mo_sold", "yr_sold",
                       *[decimal_or_null(c).alias(c) for c in TEXT_NUMBER_COLUMNS])
    means = parsed.agg(*[F.avg(c).alias(c) for c in TEXT_NUMBER_COLUMNS])
    return parsed.select("house_id", "mo_sold", "yr_sold",
                         *[F.coalesce(F.col(c), means.select(c).scalar()).alias(c)
                           for c in TEXT_NUMBER_COLUMNS])


def house_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin density histogram of the known sale prices."""
    return density_histogram(listings(spark, data_dir), "sale_price", 10)


def house_price_approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate sale price percentiles (rank error below 1%)."""
    return approx_quantiles(listings(spark, data_dir), "sale_price", PRICE_PERCENTILES, 10000)


def exploration_report(df: DataFrame, out_dir: str) -> DataFrame:
    """Write the profiling report tables under ``out_dir`` and list them.

    Tables: row_count, dictionary, value_counts, price_histogram.  Returns
    (report, n_rows) read back from what was written.
    """
    spark = df.sparkSession
    counts = value_counts(df, CATEGORY_COLUMNS, missing="NA")
    w = Window.partitionBy("column_name").orderBy("value")
    reports = {
        "row_count": df.agg(F.count(F.lit(1)).alias("n_rows")),
        "dictionary": category_dictionary(df, CATEGORY_COLUMNS, missing="NA"),
        "value_counts": counts.select("column_name", "value",
                                      (F.row_number().over(w) - 1).cast("int").alias("x"), "n"),
        "price_histogram": density_histogram(df, "sale_price", 10),
    }
    parts = []
    for name, table in reports.items():
        path = f"{out_dir}/{name}"
        table.write.mode("overwrite").parquet(path)
        parts.append(spark.read.parquet(path).agg(F.lit(name).alias("report"),
                                                  F.count(F.lit(1)).alias("n_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def house_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profiling job: row count, dictionaries, value counts and price histogram as tables."""
    return exploration_report(listings(spark, data_dir), job_folder(spark, "house_report"))


# ---------------------------------------------------------------- sampling and order

def house_hash_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 20% sample of sales, decided per house_id by an MD5 key hash."""
    df = listings(spark, data_dir)
    return hash_sample(df, "house_id", SEED, TEST_FRACTION).select("house_id", "mo_sold", "yr_sold", "sale_price")


def house_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale labelled 'test' (the hash sample) or 'train' (its complement)."""
    df = listings(spark, data_dir)
    return with_split(df, "house_id", SEED, TEST_FRACTION).select(
        "house_id", "mo_sold", "yr_sold", "sale_price", "split")


def house_order(df: DataFrame) -> list:
    """house_id, yr_sold, mo_sold, sale_price (NULL first), then the other columns ascending."""
    lead = ["house_id", "yr_sold", "mo_sold", "sale_price"]
    return [F.col(c).asc_nulls_first() for c in lead] + \
        [F.col(c).asc_nulls_first() for c in df.columns if c not in lead]


def house_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free 0-based row numbers in the fixed house order, from ordered range buckets."""
    # Rows that differ only in other columns look alike here, so those need not be read.
    df = listings(spark, data_dir).select("house_id", "yr_sold", "mo_sold", "sale_price")
    return row_index(df, house_order(df)).select("row_index", *df.columns)


def house_head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten rows of the fixed order: a top-k, not a full sort."""
    df = listings(spark, data_dir)
    top = df.orderBy(*house_order(df)).limit(10)
    w = Window.orderBy(*house_order(df))
    return top.select((F.row_number().over(w) - 1).cast("bigint").alias("row_index"),
                      "house_id", "yr_sold", "mo_sold", "sale_price")


# ---------------------------------------------------------------- layouts

def house_features_drop_na(spark: SparkSession, data_dir: str) -> DataFrame:
    """First layout: 17 one-hot blocks and 4 numbers, without NA-bearing columns and build years."""
    return encoded(listings(spark, data_dir), DROP_NA)[0]


def house_features_na_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second layout: 14 one-hot blocks with 'NA' as a level, then 12 numbers."""
    return encoded(listings(spark, data_dir), NA_LEVEL)[0]


def house_features_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal layout for trees: 14 dictionary indexes as plain numbers, then 12 numbers."""
    return encoded(listings(spark, data_dir), ORDINAL)[0]


def house_feature_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots and first slot of every column in each layout; one-hot widths come from the data."""
    sizes = dictionary_of(listings(spark, data_dir)).groupBy("column_name").agg(
        F.count(F.lit(1)).cast("int").alias("k"))
    spec_rows = []
    for layout in LAYOUTS:
        for pos, b in enumerate(layout.blocks):
            spec_rows.append((layout.name, b.column, pos, isinstance(b, OneHot)))
    spec = spark.createDataFrame(spec_rows, "layout string, column_name string, position int, one_hot boolean")
    slots = F.when(F.col("one_hot"), F.coalesce(F.col("k"), F.lit(0))).otherwise(F.lit(1)).cast("int")
    w = Window.partitionBy("layout").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    joined = spec.join(sizes, "column_name", "left").withColumn("slots", slots)
    return joined.select("layout", "column_name", "slots",
                         F.coalesce(F.sum("slots").over(w), F.lit(0)).cast("int").alias("first_slot"))


# ---------------------------------------------------------------- linear price models

def linear_fit(df: DataFrame) -> DataFrame:
    """Ten descent steps (step 0.1, no penalty) on standardised first-layout features of a
    listings table; predicted price for every priced sale (NULL if the fit diverged).

    Dictionaries are built before encoding; divergence gives NULL predictions
    instead of an error.
    """
    feats, n_slots = encoded(df, DROP_NA)
    priced = feats.where(F.col("label").isNotNull())
    means, sds, _ = slot_moments(priced, "features", n_slots)
    scaled = priced.select("house_id", "mo_sold", "yr_sold", "label",
                           standardize("features", means, sds).alias("features"))
    snap = descent.descend(scaled, descent.SQUARED, [descent.Setting(0.1, 0.0, "l2")], [10], n_slots)[(0, 10)]
    pred = F.lit(None).cast("double") if snap.diverged else dot("features", vector_literal(snap.weights))
    return scaled.select("house_id", "mo_sold", "yr_sold", F.col("label").alias("actual"), pred.alias("predicted"))


def house_price_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten-step linear price fit on the listings table of a data folder."""
    return linear_fit(listings(spark, data_dir))


def holdout_rows(df: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Priced second-layout rows split by the house hash; slots standardised with train statistics."""
    feats, n_slots = encoded(df, NA_LEVEL)
    priced = feats.where(F.col("label").isNotNull())
    train, test = train_test_split(priced, "house_id", SEED, TEST_FRACTION)
    means, sds, _ = slot_moments(train, "features", n_slots)

    def scale(d: DataFrame) -> DataFrame:
        return d.select("label", standardize("features", means, sds).alias("features"))

    return scale(train), scale(test), n_slots


def _holdout_sweep(spark: SparkSession, data_dir: str) -> tuple[dict, list, int]:
    train, test, n_slots = holdout_rows(listings(spark, data_dir))
    snaps = descent.descend(train, descent.SQUARED, [descent.Setting(0.01, 0.0, "l2")], HOLDOUT_ITERATIONS, n_slots)
    metrics = descent.score(test, [snaps[(0, t)] for t in HOLDOUT_ITERATIONS], n_slots, descent.REGRESS)
    return snaps, metrics, n_slots


def house_price_linear_holdout_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteration sweep of linear descent (step 0.01) on the hold-out split, ranked by test RMSLE."""
    _, metrics, _ = _holdout_sweep(spark, data_dir)
    rows = [dict(iterations=t, **m) for t, m in zip(HOLDOUT_ITERATIONS, metrics)]
    rank_rows(rows, lambda r: (nulls_last(r["rmsle"]), r["iterations"]))
    board = spark.createDataFrame(
        [(r["iterations"], r["n"], r["mse"], r["mae"], r["rmsle"], r["n_invalid"], r["rank"]) for r in rows],
        "iterations int, n_test bigint, mse double, mae double, rmsle double, n_invalid bigint, rank int")
    return publish(board, "house_linear_holdout_leaderboard")


def house_linear_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the 100-iteration hold-out fit, one row per standardised slot."""
    train, _, n_slots = holdout_rows(listings(spark, data_dir))
    snap = descent.descend(train, descent.SQUARED, [descent.Setting(0.01, 0.0, "l2")], [100], n_slots)[(0, 100)]
    return spark.createDataFrame([(j, float(w)) for j, w in enumerate(snap.weights)], "position int, weight double")


def house_price_linear_full_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """840 settings of linear descent (iterations, step, penalty, type, intercept) on the
    hold-out split: test errors, divergence and rank by RMSLE."""
    train, test, n_slots = holdout_rows(listings(spark, data_dir))
    grid = list(itertools.product(FULL_STEPS, FULL_REG_PARAMS, FULL_REG_TYPES, FULL_INTERCEPT))
    settings = [descent.Setting(s, r, k, b) for s, r, k, b in grid]
    snaps = descent.descend(train, descent.SQUARED, settings, HOLDOUT_ITERATIONS, n_slots)
    keys = [(i, t) for t in HOLDOUT_ITERATIONS for i in range(len(settings))]
    metrics = descent.score(test, [snaps[k] for k in keys], n_slots, descent.REGRESS)
    rows = []
    for (i, t), m in zip(keys, metrics):
        s = settings[i]
        rows.append({"iterations": t, "step": s.step, "reg_param": s.reg_param, "reg_type": s.reg_type,
                     "intercept": s.intercept, "mse": m["mse"], "mae": m["mae"], "rmsle": m["rmsle"],
                     "n_invalid": m["n_invalid"], "diverged": snaps[(i, t)].diverged,
                     "_order": (HOLDOUT_ITERATIONS.index(t), i)})
    rank_rows(rows, lambda r: (nulls_last(r["rmsle"]), r["_order"]))
    cols = ("iterations", "step", "reg_param", "reg_type", "intercept", "mse", "mae", "rmsle",
            "n_invalid", "diverged", "rank")
    return spark.createDataFrame(
        [tuple(r[c] for c in cols) for r in rows],
        "iterations int, step double, reg_param double, reg_type string, intercept boolean, mse double, "
        "mae double, rmsle double, n_invalid bigint, diverged boolean, rank int")


# ---------------------------------------------------------------- trees

def tree_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Priced ordinal-layout rows as (label, fv) vectors, split by the house hash.

    The vectors carry no category metadata, so every index is a continuous feature.
    """
    feats, _ = encoded(df, ORDINAL)
    priced = feats.where(F.col("label").isNotNull()).select(
        "house_id", "label", array_to_vector("features").alias("fv"))
    train, test = train_test_split(priced, "house_id", SEED, TEST_FRACTION)
    return train.select("label", "fv"), test.select("label", "fv")


# Smallest number of training rows a tree leaf may hold.  Without it, deep trees
# with very few bins grow leaves of one or two sales and predict worse than the mean.
TREE_MIN_LEAF_ROWS = 10


def _tree(depth: int, bins: int) -> DecisionTreeRegressor:
    return DecisionTreeRegressor(featuresCol="fv", labelCol="label", impurity="variance",
                                 maxDepth=depth, maxBins=bins, minInstancesPerNode=TREE_MIN_LEAF_ROWS,
                                 seed=SEED)


def house_price_tree_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """49 regression trees (depth x bins) of the train split, ranked by test RMSLE.

    One tree of the largest depth is fitted for each number of bins; cut off at a smaller depth it
    is the tree of that depth.  The split is persisted once, fits run side by side, and one pass
    over the test rows scores all trees.
    """
    train, test = tree_rows(listings(spark, data_dir))
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    fit = inheritable_thread_target(spark)(lambda bins: read_nodes(spark, _tree(max(TREE_DEPTHS), bins).fit(train)))
    with ThreadPoolExecutor(max_workers=len(TREE_BINS)) as pool:
        trees = dict(zip(TREE_BINS, pool.map(fit, TREE_BINS)))
    train.unpersist()
    scored = predict_cut_trees(test.withColumn("features", vector_to_array("fv")), trees, TREE_DEPTHS).withColumnsRenamed(
        {"tree": "max_bins", "depth": "max_depth"})
    rows = [r.asDict() for r in regression_metrics(scored, "label", "prediction", ["max_depth", "max_bins"]).collect()]
    rank_rows(rows, lambda r: (nulls_last(r["rmsle"]), r["max_depth"], r["max_bins"]))
    board = spark.createDataFrame(
        [(r["max_depth"], r["max_bins"], TREE_LABEL % (r["max_depth"], r["max_bins"]), r["mse"], r["mae"],
          r["rmsle"], r["n_invalid"], r["rank"]) for r in rows],
        "max_depth int, max_bins int, label string, mse double, mae double, rmsle double, "
        "n_invalid bigint, rank int")
    return publish(board, "house_tree_leaderboard")


def house_tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the price tree's gain (depth 5, 32 bins) comes from splits on each house column."""
    train, _ = tree_rows(listings(spark, data_dir))
    columns = [b.column for b in ORDINAL.blocks]
    shares = slot_importance(read_nodes(spark, _tree(5, 32).fit(train)), len(columns))
    return spark.createDataFrame([(i, c, float(s)) for i, (c, s) in enumerate(zip(columns, shares))],
                                 "position int, column_name string, importance double")


def house_tree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth and node count of one tree (depth 5, 32 bins) fitted on the train split."""
    train, _ = tree_rows(listings(spark, data_dir))
    model = _tree(5, 32).fit(train)
    return spark.createDataFrame([(5, 32, model.depth, model.numNodes)],
                                 "max_depth int, max_bins int, depth int, num_nodes int")


# ---------------------------------------------------------------- scoring

def price_model(train: DataFrame) -> LinearRegression:
    """Least squares on log price over second-layout features with a small ridge penalty.

    Spark solves the normal equations in one pass, or iterates if the vectors are too wide for that."""
    return LinearRegression(featuresCol="fv", labelCol="log_price", solver="auto", regParam=1e-3,
                            elasticNetParam=0.0, standardization=True).fit(train)


def _price_rows(df: DataFrame) -> DataFrame:
    feats, _ = encoded(df, NA_LEVEL)
    return feats.select("house_id", "mo_sold", "yr_sold", "label",
                        F.log1p(F.col("label")).alias("log_price"), array_to_vector("features").alias("fv"))


def house_price_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the price model on priced sales and predict every unpriced sale."""
    rows = _price_rows(listings(spark, data_dir))
    model = price_model(rows.where(F.col("label").isNotNull()))
    scored = model.transform(rows.where(F.col("label").isNull()))
    prices = scored.select("house_id", "mo_sold", "yr_sold", F.expm1("prediction").alias("predicted_price"))
    return publish(prices, "house_price_predictions")


def price_holdout_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality check of the scoring model on the hash split: its test RMSLE and that of
    predicting the train mean price."""
    rows = _price_rows(listings(spark, data_dir)).where(F.col("label").isNotNull())
    train, test = train_test_split(rows, "house_id", SEED, TEST_FRACTION)
    model = price_model(train)
    mean_price = train.agg(F.avg("label")).scalar()
    scored = model.transform(test).select("label", F.expm1("prediction").alias("p"), mean_price.alias("m"))
    a = regression_metrics(scored, "label", "p").select(F.col("rmsle").alias("model_rmsle"))
    b = regression_metrics(scored, "label", "m").select(F.col("rmsle").alias("mean_rmsle"))
    return a.select(F.col("model_rmsle"), b.select("mean_rmsle").scalar().alias("mean_rmsle"))
