"""Reference SQL (DuckDB dialect) stating what the exact jobs return.

Each constant is a query over the input tables registered as views under
their own names.  The tests run a job and its reference query on the same
Parquet folder and compare the results as multisets; the jobs themselves never
use these strings.
"""

from __future__ import annotations

import math

from cairn.functions.columns import DECIMAL_TEXT
from cairn.plans.houses import CATEGORY_COLUMNS as HOUSE_CATEGORIES
from cairn.plans.houses import TEXT_NUMBER_COLUMNS
from cairn.plans.passengers import CATEGORY_COLUMNS as PASSENGER_CATEGORIES
from cairn.sources.tables import HOUSE_SCHEMA, INPUT_TABLES, schema_fields

_DECIMAL = DECIMAL_TEXT.strip("^$")
_HOUSE_FIELDS = schema_fields(HOUSE_SCHEMA)


def _unpivot(table: str, columns, missing: str | None) -> str:
    parts = []
    for c in columns:
        value = f"CAST({c} AS VARCHAR)"
        if missing is not None:
            value = f"COALESCE({value}, '{missing}')"
        parts.append(f"SELECT '{c}' AS column_name, {value} AS value FROM {table}")
    return "\nUNION ALL ".join(parts)


def _dictionary(table: str, columns) -> str:
    return f"""
WITH v AS ({_unpivot(table, columns, 'NA')}),
d AS (SELECT DISTINCT column_name, value FROM v WHERE value IS NOT NULL)
SELECT column_name, value,
       CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS idx
FROM d"""


PASSENGER_CATEGORY_DICTIONARY = _dictionary("passenger_manifest", PASSENGER_CATEGORIES)

PASSENGER_VALUE_COUNTS = f"""
WITH v AS ({_unpivot('passenger_manifest', PASSENGER_CATEGORIES, None)})
SELECT column_name, value, COUNT(*) AS n FROM v GROUP BY column_name, value"""

PASSENGER_AGE_BANDS = """
SELECT DISTINCT passenger_id, age,
       CASE WHEN age IS NULL THEN NULL WHEN age < 13 THEN 'child' WHEN age < 18 THEN 'teenager'
            WHEN age < 60 THEN 'adult' ELSE 'elderly' END AS band
FROM passenger_manifest"""

PASSENGER_DERIVED_ATTRIBUTES = r"""
WITH people AS (
  SELECT DISTINCT passenger_id, pclass, age, sibsp, parch, ticket, fare, cabin,
         CASE WHEN regexp_matches(name, '^[^,]*,[^.]*\.') THEN trim(regexp_extract(name, '^[^,]*,([^.]*)\.', 1)) END AS title
  FROM passenger_manifest)
SELECT passenger_id, title, CAST(sibsp + parch + 1 AS INTEGER) AS family_size, count(*) OVER (PARTITION BY ticket) AS party_size,
       fare / count(*) OVER (PARTITION BY ticket) AS fare_per_person, CASE WHEN cabin <> '' THEN cabin[1] END AS deck,
       coalesce(age, median(age) OVER (PARTITION BY title, pclass), median(age) OVER (PARTITION BY pclass), median(age) OVER ()) AS filled_age
FROM people"""

HOUSE_CATEGORY_DICTIONARY = _dictionary("house_listings", HOUSE_CATEGORIES)

HOUSE_VALUE_COUNTS = f"""
WITH v AS ({_unpivot('house_listings', HOUSE_CATEGORIES, 'NA')}),
c AS (SELECT column_name, value, COUNT(*) AS n FROM v GROUP BY column_name, value)
SELECT column_name, value,
       CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS x, n
FROM c"""


def _role(column: str, dtype: str) -> str:
    if dtype == "string":
        num = f"CASE WHEN regexp_full_match({column}, '{_DECIMAL}') THEN CAST({column} AS DOUBLE) END"
        missing = f"{column} IS NULL OR {column} = 'NA'"
    else:
        num = f"CAST({column} AS DOUBLE)"
        missing = f"{column} IS NULL"
    return f"""SELECT '{column}' AS column_name, COUNT(*) AS n_rows,
       COUNT(DISTINCT CAST({column} AS VARCHAR)) AS n_distinct,
       COUNT(*) FILTER (WHERE {missing}) AS n_missing, COUNT(*) FILTER (WHERE ({num}) = 0) AS n_zero,
       COUNT(*) FILTER (WHERE ({num}) IS NOT NULL) AS n_numeric
FROM house_listings"""


HOUSE_COLUMN_ROLES = "\nUNION ALL ".join(_role(c, t) for c, t in _HOUSE_FIELDS if c != "house_id")

HOUSE_IMPUTE_NUMERIC = f"""
WITH p AS (
  SELECT house_id, mo_sold, yr_sold,
         {', '.join(f"CASE WHEN regexp_full_match({c}, '{_DECIMAL}') THEN CAST({c} AS DOUBLE) END AS {c}"
                    for c in TEXT_NUMBER_COLUMNS)}
  FROM house_listings),
m AS (SELECT {', '.join(f'AVG({c}) AS m_{c}' for c in TEXT_NUMBER_COLUMNS)} FROM p)
SELECT house_id, mo_sold, yr_sold, {', '.join(f'COALESCE({c}, m_{c}) AS {c}' for c in TEXT_NUMBER_COLUMNS)}
FROM p CROSS JOIN m"""

HOUSE_PRICE_HISTOGRAM = """
WITH v AS (SELECT sale_price AS x FROM house_listings WHERE sale_price IS NOT NULL),
s AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS lo,
             CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS hi,
             COUNT(*) AS n_all FROM v),
w AS (SELECT lo, n_all, (hi - lo) / 10 AS w FROM s),
b AS (SELECT LEAST(GREATEST(CAST(FLOOR((x - lo) / w) AS INTEGER) + 1, 1), 10) AS bin FROM v CROSS JOIN w),
c AS (SELECT bin, COUNT(*) AS n FROM b GROUP BY bin),
g AS (SELECT CAST(range + 1 AS INTEGER) AS bin FROM range(10))
SELECT g.bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper, COALESCE(c.n, 0) AS n,
       COALESCE(c.n, 0) / (n_all * w) AS density
FROM g CROSS JOIN w LEFT JOIN c ON c.bin = g.bin"""

_IN_SAMPLE = ("('0x' || substr(md5('42:' || CAST(house_id AS VARCHAR)), 1, 8))::BIGINT "
              "< 0.2 * 4294967296")

HOUSE_HASH_SAMPLE = f"""
SELECT house_id, mo_sold, yr_sold, sale_price FROM house_listings WHERE {_IN_SAMPLE}"""

HOUSE_TRAIN_TEST_SPLIT = f"""
SELECT house_id, mo_sold, yr_sold, sale_price,
       CASE WHEN {_IN_SAMPLE} THEN 'test' ELSE 'train' END AS split
FROM house_listings"""

_LEAD = ("house_id", "yr_sold", "mo_sold", "sale_price")
_HOUSE_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in
                         list(_LEAD) + [c for c, _ in _HOUSE_FIELDS if c not in _LEAD])

HOUSE_ROW_INDEX = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY {_HOUSE_ORDER}) - 1 AS BIGINT) AS row_index,
       house_id, yr_sold, mo_sold, sale_price
FROM house_listings"""

HOUSE_HEAD_ROWS = f"SELECT * FROM ({HOUSE_ROW_INDEX}) t WHERE row_index < 10"

_CURRENT = """
SELECT user_id, item_id, ARG_MAX(rating, rated_at) AS rating, MAX(rated_at) AS rated_at,
       COUNT(DISTINCT rated_at) AS n_versions
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY user_id, item_id"""

RATING_LATEST_UPSERT = _CURRENT

RATING_QUARANTINE = """
SELECT r.user_id, r.item_id, r.rating, r.rated_at,
       CASE WHEN r.rating IS NULL THEN 'null_rating'
            WHEN r.rating NOT IN (1, 2, 3, 4, 5) THEN 'bad_rating'
            WHEN t.item_id IS NULL THEN 'unknown_item' END AS reason
FROM movie_ratings r LEFT JOIN (SELECT DISTINCT item_id FROM movie_titles) t ON r.item_id = t.item_id
WHERE r.rating IS NULL OR r.rating NOT IN (1, 2, 3, 4, 5) OR t.item_id IS NULL"""

RATING_MATRIX_DIMENSIONS = """
WITH p AS (SELECT DISTINCT user_id, item_id FROM movie_ratings WHERE rating IS NOT NULL)
SELECT (SELECT COUNT(*) FROM movie_ratings) AS n_rows, COUNT(*) AS n_pairs,
       COUNT(DISTINCT user_id) AS n_users, COUNT(DISTINCT item_id) AS n_items,
       (SELECT COUNT(*) FROM movie_titles) AS n_catalogue,
       CASE WHEN COUNT(*) > 0 THEN COUNT(*) / (COUNT(DISTINCT user_id) * COUNT(DISTINCT item_id)) END AS density
FROM p"""

ITEM_RATING_SUMMARY = f"""
WITH cur AS ({_CURRENT}),
c AS (SELECT item_id, COUNT(*) AS n_raters, AVG(rating) AS avg_rating FROM cur GROUP BY item_id),
t AS (SELECT item_id, MIN(rated_at) AS first_rated_at, MAX(rated_at) AS last_rated_at
      FROM movie_ratings GROUP BY item_id),
ids AS (SELECT item_id FROM movie_titles UNION SELECT item_id FROM movie_ratings)
SELECT ids.item_id, mt.title, COALESCE(c.n_raters, 0) AS n_raters, c.avg_rating,
       t.first_rated_at, t.last_rated_at
FROM ids LEFT JOIN movie_titles mt ON mt.item_id = ids.item_id
LEFT JOIN c ON c.item_id = ids.item_id LEFT JOIN t ON t.item_id = ids.item_id"""

TITLE_DUPLICATES = """
SELECT title, COUNT(*) AS n_items, LIST_SORT(LIST(item_id)) AS item_ids
FROM movie_titles GROUP BY title HAVING COUNT(*) >= 2"""

TITLE_LOOKUP = "SELECT item_id, title FROM movie_titles WHERE item_id IN (1, 50, 2147483647)"

USER_TOP_RATED = f"""
WITH cur AS ({_CURRENT}),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id) AS rk FROM cur)
SELECT r.user_id, CAST(r.rk AS INTEGER) AS rank, r.item_id, r.rating, t.title
FROM r LEFT JOIN movie_titles t ON t.item_id = r.item_id WHERE r.rk <= 10"""

ITEM_JACCARD_SIMILARITY = """
WITH p AS (SELECT DISTINCT user_id, item_id FROM movie_ratings WHERE rating IS NOT NULL),
q AS (SELECT user_id FROM p WHERE item_id = 50),
c AS (SELECT p.item_id, COUNT(*) AS n_common FROM p JOIN q ON p.user_id = q.user_id
      WHERE p.item_id <> 50 GROUP BY p.item_id),
s AS (SELECT item_id, COUNT(*) AS n_item FROM p GROUP BY item_id),
n AS (SELECT COUNT(*) AS n_q FROM q)
SELECT 50 AS query_item_id, c.item_id, c.n_common, n.n_q + s.n_item - c.n_common AS n_union,
       c.n_common / (n.n_q + s.n_item - c.n_common) AS jaccard
FROM c JOIN s ON s.item_id = c.item_id CROSS JOIN n"""

ITEM_PEARSON_SIMILARITY = f"""
WITH cur AS ({_CURRENT}),
q AS (SELECT user_id, rating AS rq FROM cur WHERE item_id = 50),
j AS (SELECT cur.item_id, q.rq, cur.rating FROM cur JOIN q ON q.user_id = cur.user_id WHERE cur.item_id <> 50)
SELECT 50 AS query_item_id, item_id, COUNT(*) AS n_common,
       CASE WHEN MAX(rq) > MIN(rq) AND MAX(rating) > MIN(rating)
            THEN GREATEST(-1.0, LEAST(1.0, COVAR_POP(rq, rating) / SQRT(VAR_POP(rq) * VAR_POP(rating)))) END
       AS pearson
FROM j GROUP BY item_id HAVING COUNT(*) >= 2"""

_SIDES = """
a AS (SELECT qid1 AS qid, CAST(strlen(question1) AS INTEGER) AS len FROM question_pairs),
b AS (SELECT qid2 AS qid, CAST(strlen(question2) AS INTEGER) AS len FROM question_pairs),
ids AS (SELECT qid1 AS qid FROM question_pairs UNION SELECT qid2 FROM question_pairs)"""

QUESTION_LENGTH_COGROUP = f"""
WITH {_SIDES},
la AS (SELECT qid, LIST_SORT(LIST(len), 'ASC', 'NULLS FIRST') AS l FROM a GROUP BY qid),
lb AS (SELECT qid, LIST_SORT(LIST(len), 'ASC', 'NULLS FIRST') AS l FROM b GROUP BY qid)
SELECT ids.qid, COALESCE(la.l, []::INTEGER[]) AS lengths_as_q1, COALESCE(lb.l, []::INTEGER[]) AS lengths_as_q2
FROM ids LEFT JOIN la ON la.qid = ids.qid LEFT JOIN lb ON lb.qid = ids.qid"""

QUESTION_LENGTH_JOIN_CHAIN = f"""
WITH {_SIDES}
SELECT ids.qid, a.len AS length_as_q1, b.len AS length_as_q2
FROM ids LEFT JOIN a ON a.qid = ids.qid LEFT JOIN b ON b.qid = ids.qid"""

QUESTION_DISTINCT_COUNT = """
WITH a AS (SELECT DISTINCT qid1 AS q FROM question_pairs),
b AS (SELECT DISTINCT qid2 AS q FROM question_pairs)
SELECT COUNT(*) AS n_questions,
       COUNT_IF(a.q IS NOT NULL AND b.q IS NULL) AS n_q1_only,
       COUNT_IF(a.q IS NULL AND b.q IS NOT NULL) AS n_q2_only,
       COUNT_IF(a.q IS NOT NULL AND b.q IS NOT NULL) AS n_both
FROM a FULL OUTER JOIN b ON a.q = b.q"""

QUESTION_DUPLICATE_RATE = """
SELECT COUNT_IF(is_duplicate = 1) AS n_duplicates, COUNT(*) AS n_pairs,
       CASE WHEN COUNT(*) > 0 THEN COUNT_IF(is_duplicate = 1) / COUNT(*) END AS ratio
FROM question_pairs"""

DUPLICATE_PAIRS = "SELECT * FROM question_pairs WHERE is_duplicate = 1"

_CATALOGUE = """
SELECT qid, MIN(text) AS text, COUNT(*) AS n_pairs, COUNT_IF(d = 1) AS n_duplicate_pairs
FROM (SELECT qid1 AS qid, question1 AS text, is_duplicate AS d FROM question_pairs
      UNION ALL
      SELECT qid2, question2, is_duplicate FROM question_pairs WHERE qid2 <> qid1) s
GROUP BY qid"""

QUESTION_CATALOGUE = _CATALOGUE

QUESTION_LENGTH_HISTOGRAM = f"""
SELECT CAST(FLOOR(LENGTH(text) / 20) * 20 AS INTEGER) AS bucket, COUNT(*) AS n_questions
FROM ({_CATALOGUE}) c GROUP BY 1"""

TABLE_ROW_COUNTS = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS n_rows, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct_rows"
    for t in INPUT_TABLES)


def _one_hot(dictionary: str, column: str, text: str) -> str:
    return (f"(SELECT LIST(CASE WHEN d.value = {text} THEN 1.0 ELSE 0.0 END ORDER BY d.idx) "
            f"FROM {dictionary} d WHERE d.column_name = '{column}')")


def _index(dictionary: str, column: str, text: str) -> str:
    return (f"[(SELECT CAST(d.idx AS DOUBLE) FROM {dictionary} d "
            f"WHERE d.column_name = '{column}' AND d.value = {text})]")


def _layout_sql(layout, dictionary: str) -> str:
    from cairn.operators.features import Index, OneHot

    parts = []
    for b in layout.blocks:
        text = f"COALESCE(CAST(p.{b.column} AS VARCHAR), 'NA')"
        if isinstance(b, OneHot):
            parts.append(_one_hot(dictionary, b.column, text))
        elif isinstance(b, Index):
            parts.append(_index(dictionary, b.column, text))
        else:
            parts.append(f"[COALESCE(TRY_CAST(p.{b.column} AS DOUBLE), 0.0)]")
    expr = parts[0]
    for part in parts[1:]:
        expr = f"list_concat({expr}, {part})"
    return expr


def _passenger_layout(layout) -> str:
    return f"""
WITH d AS ({PASSENGER_CATEGORY_DICTIONARY}),
p AS (SELECT DISTINCT ON (passenger_id) * FROM passenger_manifest)
SELECT p.passenger_id, CAST(p.survived AS DOUBLE) AS label, {_layout_sql(layout, 'd')} AS features
FROM p"""


def _house_layout(layout) -> str:
    return f"""
WITH d AS ({HOUSE_CATEGORY_DICTIONARY})
SELECT p.house_id, p.mo_sold, p.yr_sold, p.sale_price AS label, {_layout_sql(layout, 'd')} AS features
FROM house_listings p"""


def _make_layout_constants():
    from cairn.plans import houses, passengers

    return (_passenger_layout(passengers.INTERLEAVED), _passenger_layout(passengers.COMPACT),
            _house_layout(houses.DROP_NA), _house_layout(houses.NA_LEVEL), _house_layout(houses.ORDINAL))


(PASSENGER_FEATURES_INTERLEAVED, PASSENGER_FEATURES_COMPACT, HOUSE_FEATURES_DROP_NA,
 HOUSE_FEATURES_NA_LEVEL, HOUSE_FEATURES_ORDINAL) = _make_layout_constants()


def _feature_width() -> str:
    from cairn.operators.features import OneHot
    from cairn.plans import houses

    spec = ", ".join(f"('{layout.name}', '{b.column}', {pos}, {str(isinstance(b, OneHot)).upper()})"
                     for layout in houses.LAYOUTS for pos, b in enumerate(layout.blocks))
    return f"""
WITH d AS ({HOUSE_CATEGORY_DICTIONARY}),
k AS (SELECT column_name, COUNT(*) AS k FROM d GROUP BY column_name),
s AS (SELECT * FROM (VALUES {spec}) AS t(layout, column_name, position, one_hot)),
w AS (SELECT s.layout, s.column_name, s.position,
             CAST(CASE WHEN s.one_hot THEN COALESCE(k.k, 0) ELSE 1 END AS INTEGER) AS slots
      FROM s LEFT JOIN k ON k.column_name = s.column_name)
SELECT layout, column_name, slots,
       CAST(COALESCE(SUM(slots) OVER (PARTITION BY layout ORDER BY position
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS first_slot
FROM w"""


HOUSE_FEATURE_WIDTH = _feature_width()

PASSENGER_FEATURE_SUMMARY = f"""
WITH f AS ({PASSENGER_FEATURES_INTERLEAVED}),
u AS (SELECT UNNEST(features) AS x, UNNEST(range(len(features))) AS position FROM f)
SELECT CAST(position AS INTEGER) AS position, AVG(x) AS mean, MIN(x) AS min, MAX(x) AS max,
       CASE WHEN COUNT(*) > 1 THEN VAR_SAMP(x) END AS variance
FROM u GROUP BY position"""

PASSENGER_SCALED_FEATURES = f"""
WITH f AS ({PASSENGER_FEATURES_INTERLEAVED}),
l AS (SELECT * FROM f WHERE label IS NOT NULL),
u AS (SELECT passenger_id, label, UNNEST(features) AS x, UNNEST(range(len(features))) AS position FROM l),
s AS (SELECT position, AVG(x) AS m, COALESCE(STDDEV_SAMP(x), 0) AS sd FROM u GROUP BY position)
SELECT u.passenger_id, u.label,
       LIST(CASE WHEN s.sd = 0 THEN 0.0 ELSE (u.x - s.m) / s.sd END ORDER BY u.position) AS features
FROM u JOIN s ON s.position = u.position GROUP BY u.passenger_id, u.label"""


def _scaled(features_sql: str, keys: str, where: str) -> str:
    """Standardise every slot of ``features_sql`` over the rows passing ``where``."""
    return f"""
WITH r AS (SELECT ROW_NUMBER() OVER () AS rid, * FROM ({features_sql}) f WHERE {where}),
u AS (SELECT rid, {keys}, label, UNNEST(features) AS x, UNNEST(range(len(features))) AS position FROM r),
s AS (SELECT position, AVG(x) AS m, COALESCE(STDDEV_SAMP(x), 0) AS sd FROM u GROUP BY position)
SELECT {keys}, label, LIST(CASE WHEN s.sd = 0 THEN 0.0 ELSE (u.x - s.m) / s.sd END ORDER BY u.position) AS features
FROM u JOIN s ON s.position = u.position
GROUP BY rid, {keys}, label"""


def _residual(loss: str, margin: str) -> str:
    if loss == "hinge":
        return f"CASE WHEN (2 * y - 1) * {margin} < 1 THEN -(2 * y - 1) ELSE 0.0 END"
    if loss == "logistic":
        return f"1.0 / (1.0 + EXP(-{margin})) - y"
    return f"{margin} - y"


def unrolled_descent(data_sql: str, loss: str, step: float, reg: float, reg_type: str, iterations: int,
                     tol: float = 0.001) -> str:
    """CTEs ``x`` (rows y, v) and ``w0`` .. ``w<iterations>`` (w, run, stopped): full-batch
    descent written out one materialized step per iteration, early stop included."""
    ctes = [f"x AS MATERIALIZED (SELECT label AS y, features AS v FROM ({data_sql}) d)",
            "dim AS MATERIALIZED (SELECT MAX(len(v)) AS d FROM x)",
            "w0 AS MATERIALIZED (SELECT list_transform(range((SELECT d FROM dim)), lambda i: 0.0) AS w, "
            "0 AS run, FALSE AS stopped)"]
    for t in range(1, iterations + 1):
        a = step / math.sqrt(t)
        prev = f"w{t - 1}"
        margin = f"list_dot_product(v, (SELECT w FROM {prev}))"
        ctes.append(f"""g{t} AS MATERIALIZED (
  SELECT LIST(gj ORDER BY j) AS g FROM (
    SELECT j, AVG(r * xj) AS gj FROM (
      SELECT r, UNNEST(v) AS xj, UNNEST(range(len(v))) AS j
      FROM (SELECT v, {_residual(loss, margin)} AS r FROM x)) GROUP BY j))""")
        if reg_type == "l1":
            new = (f"list_transform(range(len(p.w)), lambda i: SIGN(p.w[i + 1] - {a!r} * g.g[i + 1]) * "
                   f"GREATEST(0.0, ABS(p.w[i + 1] - {a!r} * g.g[i + 1]) - {a * reg!r}))")
        else:
            new = f"list_transform(range(len(p.w)), lambda i: p.w[i + 1] * (1 - {a * reg!r}) - {a!r} * g.g[i + 1])"
        ctes.append(f"n{t} AS MATERIALIZED (SELECT p.w AS pw, p.run, p.stopped, {new} AS nw FROM {prev} p, g{t} g)")
        diff = "SQRT(list_sum(list_transform(range(len(nw)), lambda i: POW(nw[i + 1] - pw[i + 1], 2))))"
        norm = "SQRT(list_sum(list_transform(nw, lambda z: z * z)))"
        stop = "FALSE" if t < 2 else f"{diff} < {tol!r} * GREATEST({norm}, 1.0)"
        ctes.append(f"""w{t} AS MATERIALIZED (
  SELECT CASE WHEN stopped THEN pw ELSE nw END AS w, CASE WHEN stopped THEN run ELSE {t} END AS run,
         stopped OR ({stop}) AS stopped FROM n{t})""")
    return "WITH " + ",\n".join(ctes)


def _svm_accuracy() -> str:
    head = unrolled_descent(PASSENGER_SCALED_FEATURES, "hinge", 1.0, 0.01, "l2", 10)
    return head + """
SELECT COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE CAST(list_dot_product(v, (SELECT w FROM w10)) > 0 AS DOUBLE) = y) AS n_correct,
       COUNT(*) FILTER (WHERE CAST(list_dot_product(v, (SELECT w FROM w10)) > 0 AS DOUBLE) = y) / COUNT(*) AS accuracy,
       CAST((SELECT run FROM w10) AS INTEGER) AS iterations_run
FROM x"""


def _logistic_weights() -> str:
    head = unrolled_descent(PASSENGER_SCALED_FEATURES, "logistic", 1.0, 0.01, "l2", 100)
    return head + """
SELECT CAST(UNNEST(range(len(w))) AS INTEGER) AS position, UNNEST(w) AS weight FROM w100"""


def _linear_fit() -> str:
    data = _scaled(HOUSE_FEATURES_DROP_NA, "house_id, mo_sold, yr_sold", "label IS NOT NULL")
    head = unrolled_descent(data, "squared", 0.1, 0.0, "l2", 10)
    return head.replace("x AS MATERIALIZED (SELECT label AS y, features AS v FROM",
                        "x AS MATERIALIZED (SELECT house_id, mo_sold, yr_sold, label AS y, features AS v FROM") + """
SELECT house_id, mo_sold, yr_sold, y AS actual, list_dot_product(v, (SELECT w FROM w10)) AS predicted FROM x"""


PASSENGER_SVM_ACCURACY = _svm_accuracy()
PASSENGER_LOGISTIC_WEIGHTS = _logistic_weights()
HOUSE_PRICE_LINEAR_FIT = _linear_fit()


def _svm_roc_auc() -> str:
    head = unrolled_descent(PASSENGER_SCALED_FEATURES, "hinge", 1.0, 0.01, "l2", 10)
    return head + """,
sc AS (SELECT list_dot_product(v, (SELECT w FROM w10)) AS score, y FROM x),
per AS (SELECT score, COUNT(*) FILTER (WHERE y = 1) AS pos, COUNT(*) FILTER (WHERE y = 0) AS neg
        FROM sc GROUP BY score),
cum AS (SELECT pos, neg, COALESCE(SUM(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS neg_before FROM per)
SELECT CAST(SUM(pos) AS BIGINT) AS n_pos, CAST(SUM(neg) AS BIGINT) AS n_neg,
       CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
            THEN SUM(pos * (neg_before + 0.5 * neg)) / (SUM(pos) * SUM(neg)) END AS auc_roc
FROM cum"""


def _naive_bayes_sweep() -> str:
    from cairn.plans.passengers import NB_SMOOTHING

    lams = ", ".join(f"({v!r})" for v in NB_SMOOTHING)
    return f"""
WITH f AS ({PASSENGER_FEATURES_INTERLEAVED}),
l AS (SELECT ROW_NUMBER() OVER () AS rid, label, features FROM f WHERE label IS NOT NULL),
u AS (SELECT rid, label, UNNEST(features) AS x, UNNEST(range(len(features))) AS j FROM l),
dims AS (SELECT MAX(len(features)) AS d, COUNT(*) AS n FROM l),
cls AS (SELECT * FROM (VALUES (0.0), (1.0)) t(c)),
slots AS (SELECT DISTINCT j FROM u),
nc AS (SELECT cls.c, COUNT(l.rid) AS n_c FROM cls LEFT JOIN l ON l.label = cls.c GROUP BY cls.c),
s AS (SELECT cls.c, slots.j, COALESCE(SUM(u.x), 0) AS s FROM cls CROSS JOIN slots
      LEFT JOIN u ON u.label = cls.c AND u.j = slots.j GROUP BY cls.c, slots.j),
tot AS (SELECT c, SUM(s) AS tot FROM s GROUP BY c),
lam AS (SELECT * FROM (VALUES {lams}) t(lam)),
theta AS (SELECT lam.lam, s.c, s.j, LN((s.s + lam.lam) / (tot.tot + dims.d * lam.lam)) AS th
          FROM s JOIN tot ON tot.c = s.c CROSS JOIN lam CROSS JOIN dims),
prior AS (SELECT lam.lam, nc.c, LN((nc.n_c + lam.lam) / (dims.n + 2 * lam.lam)) AS pr
          FROM nc CROSS JOIN lam CROSS JOIN dims),
score AS (SELECT t.lam, u.rid, t.c, SUM(t.th * u.x) AS sx FROM u JOIN theta t ON t.j = u.j GROUP BY t.lam, u.rid, t.c),
full_score AS (SELECT score.lam, score.rid, score.c, score.sx + prior.pr AS total
               FROM score JOIN prior ON prior.lam = score.lam AND prior.c = score.c),
pred AS (SELECT lam, rid,
                CASE WHEN (SELECT n_c FROM nc WHERE c = 1.0) = 0 THEN 0.0
                     WHEN (SELECT n_c FROM nc WHERE c = 0.0) = 0 THEN 1.0
                     WHEN MAX(total) FILTER (WHERE c = 1.0) > MAX(total) FILTER (WHERE c = 0.0) THEN 1.0
                     ELSE 0.0 END AS p
         FROM full_score GROUP BY lam, rid),
acc AS (SELECT pred.lam, AVG(CASE WHEN pred.p = l.label THEN 1.0 ELSE 0.0 END) AS accuracy
        FROM pred JOIN l ON l.rid = pred.rid GROUP BY pred.lam)
SELECT lam AS smoothing, accuracy, CAST(ROW_NUMBER() OVER (ORDER BY accuracy DESC, lam) AS INTEGER) AS rank
FROM acc"""


def _holdout_descent() -> str:
    """CTEs of the hold-out linear sweep: standardised train (x) and test (te) rows and w0..w100."""
    from cairn.plans.houses import HOLDOUT_ITERATIONS

    sample = "('0x' || substr(md5('42:' || CAST(house_id AS VARCHAR)), 1, 8))::BIGINT < 0.2 * 4294967296"
    rows = f"""SELECT ROW_NUMBER() OVER () AS rid, house_id, label, features,
       CASE WHEN {sample} THEN 'test' ELSE 'train' END AS split
       FROM ({HOUSE_FEATURES_NA_LEVEL}) f WHERE label IS NOT NULL"""
    scaled = f"""
WITH r AS ({rows}),
u AS (SELECT rid, split, label, UNNEST(features) AS x, UNNEST(range(len(features))) AS position FROM r),
s AS (SELECT position, AVG(x) AS m, COALESCE(STDDEV_SAMP(x), 0) AS sd FROM u WHERE split = 'train' GROUP BY position)
SELECT split, label, LIST(CASE WHEN s.sd = 0 THEN 0.0 ELSE (u.x - s.m) / s.sd END ORDER BY u.position) AS features
FROM u JOIN s ON s.position = u.position GROUP BY rid, split, label"""
    head = unrolled_descent(f"SELECT * FROM ({scaled}) z WHERE split = 'train'", "squared", 0.01, 0.0, "l2",
                            max(HOLDOUT_ITERATIONS))
    head += f""",
te AS MATERIALIZED (SELECT label AS y, features AS v FROM ({scaled}) z WHERE split = 'test')"""
    return head


def _holdout_sweep() -> str:
    from cairn.plans.houses import HOLDOUT_ITERATIONS

    points = "\nUNION ALL ".join(
        f"""SELECT {t} AS iterations, COUNT(*) AS n_test, AVG(POW(y - p, 2)) AS mse, AVG(ABS(y - p)) AS mae,
       COUNT(*) FILTER (WHERE p <= -1) AS n_invalid,
       CASE WHEN COUNT(*) FILTER (WHERE p <= -1) = 0 THEN SQRT(AVG(POW(LN(y + 1) - LN(p + 1), 2))) END AS rmsle
FROM (SELECT y, list_dot_product(v, (SELECT w FROM w{t})) AS p FROM te)""" for t in HOLDOUT_ITERATIONS)
    return _holdout_descent() + f""",
pts AS ({points})
SELECT CAST(iterations AS INTEGER) AS iterations, n_test, mse, mae, rmsle, n_invalid,
       CAST(ROW_NUMBER() OVER (ORDER BY rmsle ASC NULLS LAST, iterations) AS INTEGER) AS rank
FROM pts"""


def _holdout_weights() -> str:
    return _holdout_descent() + """
SELECT CAST(UNNEST(range(len(w))) AS INTEGER) AS position, UNNEST(w) AS weight FROM w100"""


PASSENGER_SVM_ROC_AUC = _svm_roc_auc()
PASSENGER_NAIVE_BAYES_SWEEP = _naive_bayes_sweep()
HOUSE_PRICE_LINEAR_HOLDOUT_SWEEP = _holdout_sweep()
HOUSE_LINEAR_WEIGHTS = _holdout_weights()
