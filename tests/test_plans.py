"""Plan checks: no row-at-a-time Python, filters reach the scan, columns are pruned."""

from __future__ import annotations

import contextlib
import io

import pytest

from cairn.plans import houses, movies, passengers, questions

from .test_reference_sql import CASES, LAYOUT_CASES


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


JOBS = [c[0] for c in CASES + LAYOUT_CASES]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_row_at_a_time_python(spark, sf_dir, job):
    plan = formatted(job(spark, sf_dir))
    assert "BatchEvalPython" not in plan


def test_filters_reach_the_scan(spark, sf_dir):
    lookup = formatted(movies.title_lookup(spark, sf_dir))
    assert "PushedFilters: [In(item_id" in lookup and "ReadSchema: struct<item_id:int,title:string>" in lookup
    dup = formatted(questions.duplicate_pairs(spark, sf_dir))
    assert "EqualTo(is_duplicate,1)" in dup


def test_columns_are_pruned(spark, sf_dir):
    sample = formatted(houses.house_hash_sample(spark, sf_dir))
    assert "ReadSchema: struct<house_id:bigint,mo_sold:int,yr_sold:int,sale_price:double>" in sample
    bands = formatted(passengers.passenger_age_bands(spark, sf_dir))
    assert "ReadSchema: struct<passenger_id:bigint,age:double>" in bands


def test_top_k_limits_before_the_shuffle(spark, sf_dir):
    assert "WindowGroupLimit" in formatted(movies.user_top_rated(spark, sf_dir))


def test_row_index_stays_in_the_jvm_and_caches_nothing(spark, sf_dir):
    out = houses.house_row_index(spark, sf_dir)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "InArrow" not in plan and "InMemoryTableScan" not in plan


def test_histogram_reads_its_table_twice(spark, sf_dir):
    out = houses.house_price_histogram(spark, sf_dir)
    out.collect()
    # The text after the subqueries' heading repeats plans that run once.
    final = out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("FileScan parquet") <= 2
