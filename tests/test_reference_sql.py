"""Jobs with an exact answer, compared with their reference SQL on real and odd tables."""

from __future__ import annotations

import pytest

from cairn.plans import houses, inventory, movies, passengers, questions
from cairn.plans import reference_sql as ref

from .compare import assert_same
from .conftest import duck_for

CASES = [
    (passengers.passenger_category_dictionary, ref.PASSENGER_CATEGORY_DICTIONARY),
    (passengers.passenger_value_counts, ref.PASSENGER_VALUE_COUNTS),
    (passengers.passenger_age_bands, ref.PASSENGER_AGE_BANDS),
    (passengers.passenger_derived_attributes, ref.PASSENGER_DERIVED_ATTRIBUTES),
    (houses.house_category_dictionary, ref.HOUSE_CATEGORY_DICTIONARY),
    (houses.house_value_counts, ref.HOUSE_VALUE_COUNTS),
    (houses.house_column_roles, ref.HOUSE_COLUMN_ROLES),
    (houses.house_impute_numeric, ref.HOUSE_IMPUTE_NUMERIC),
    (houses.house_price_histogram, ref.HOUSE_PRICE_HISTOGRAM),
    (houses.house_hash_sample, ref.HOUSE_HASH_SAMPLE),
    (houses.house_train_test_split, ref.HOUSE_TRAIN_TEST_SPLIT),
    (houses.house_row_index, ref.HOUSE_ROW_INDEX),
    (houses.house_head_rows, ref.HOUSE_HEAD_ROWS),
    (movies.rating_latest_upsert, ref.RATING_LATEST_UPSERT),
    (movies.rating_quarantine, ref.RATING_QUARANTINE),
    (movies.rating_matrix_dimensions, ref.RATING_MATRIX_DIMENSIONS),
    (movies.item_rating_summary, ref.ITEM_RATING_SUMMARY),
    (movies.title_duplicates, ref.TITLE_DUPLICATES),
    (movies.title_lookup, ref.TITLE_LOOKUP),
    (movies.user_top_rated, ref.USER_TOP_RATED),
    (movies.item_jaccard_similarity, ref.ITEM_JACCARD_SIMILARITY),
    (movies.item_pearson_similarity, ref.ITEM_PEARSON_SIMILARITY),
    (questions.question_length_cogroup, ref.QUESTION_LENGTH_COGROUP),
    (questions.question_length_join_chain, ref.QUESTION_LENGTH_JOIN_CHAIN),
    (questions.question_distinct_count, ref.QUESTION_DISTINCT_COUNT),
    (questions.question_duplicate_rate, ref.QUESTION_DUPLICATE_RATE),
    (questions.duplicate_pairs, ref.DUPLICATE_PAIRS),
    (questions.question_catalogue, ref.QUESTION_CATALOGUE),
    (questions.question_length_histogram, ref.QUESTION_LENGTH_HISTOGRAM),
    (inventory.table_row_counts, ref.TABLE_ROW_COUNTS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck_for(sf_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck_for(odd_dir), sql)


LAYOUT_CASES = [
    (passengers.passenger_features_interleaved, ref.PASSENGER_FEATURES_INTERLEAVED, 12),
    (passengers.passenger_features_compact, ref.PASSENGER_FEATURES_COMPACT, 12),
    (houses.house_features_drop_na, ref.HOUSE_FEATURES_DROP_NA, 12),
    (houses.house_features_na_level, ref.HOUSE_FEATURES_NA_LEVEL, 12),
    (houses.house_features_ordinal, ref.HOUSE_FEATURES_ORDINAL, 12),
    (houses.house_feature_width, ref.HOUSE_FEATURE_WIDTH, 12),
    (passengers.passenger_feature_summary, ref.PASSENGER_FEATURE_SUMMARY, 9),
    (passengers.passenger_scaled_features, ref.PASSENGER_SCALED_FEATURES, 9),
]


@pytest.mark.parametrize("job,sql,digits", LAYOUT_CASES, ids=[c[0].__name__ for c in LAYOUT_CASES])
def test_layouts_match_reference_sql(spark, sf_dir, job, sql, digits):
    assert_same(job(spark, sf_dir), duck_for(sf_dir), sql, digits)


@pytest.mark.parametrize("job,sql,digits", LAYOUT_CASES, ids=[c[0].__name__ for c in LAYOUT_CASES])
def test_layouts_match_reference_sql_on_odd_rows(spark, odd_dir, job, sql, digits):
    assert_same(job(spark, odd_dir), duck_for(odd_dir), sql, digits)


DESCENT_CASES = [
    (passengers.passenger_svm_accuracy, ref.PASSENGER_SVM_ACCURACY, 12),
    (passengers.passenger_logistic_weights, ref.PASSENGER_LOGISTIC_WEIGHTS, 9),
    (houses.house_price_linear_fit, ref.HOUSE_PRICE_LINEAR_FIT, 7),
]


@pytest.mark.parametrize("job,sql,digits", DESCENT_CASES, ids=[c[0].__name__ for c in DESCENT_CASES])
def test_descent_matches_unrolled_sql(spark, sf_dir, job, sql, digits):
    assert_same(job(spark, sf_dir), duck_for(sf_dir), sql, digits)


MORE_CASES = [
    (passengers.passenger_svm_roc_auc, ref.PASSENGER_SVM_ROC_AUC, 9),
    (passengers.passenger_naive_bayes_sweep, ref.PASSENGER_NAIVE_BAYES_SWEEP, 12),
    (houses.house_price_linear_holdout_sweep, ref.HOUSE_PRICE_LINEAR_HOLDOUT_SWEEP, 7),
    (houses.house_linear_weights, ref.HOUSE_LINEAR_WEIGHTS, 7),
]


@pytest.mark.parametrize("job,sql,digits", MORE_CASES, ids=[c[0].__name__ for c in MORE_CASES])
def test_models_match_reference_sql(spark, sf_dir, job, sql, digits):
    assert_same(job(spark, sf_dir), duck_for(sf_dir), sql, digits)
