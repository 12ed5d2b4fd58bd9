"""Check each job that has reference SQL against DuckDB's result on the same tables."""

from __future__ import annotations

from functools import partial

import pytest

from millrace.plans.catalog import JOBS, get_expected_sql
from tests.comparing import assert_matches_sql
from tests.running import checks_in_background

parametrize_jobs = pytest.mark.parametrize(
    "job", [name for name, job in JOBS.items() if get_expected_sql(job)]
)


def check(spark, source, job):
    assert_matches_sql(JOBS[job](spark, source), source, get_expected_sql(JOBS[job]))


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, small_source):
    with checks_in_background(request, partial(check, spark, small_source)) as checks:
        yield checks


@pytest.fixture(scope="module")
def on_odd_tables(request, strained_spark, odd_source):
    with checks_in_background(
        request, partial(check, strained_spark, odd_source)
    ) as checks:
        yield checks


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_source):
    with checks_in_background(request, partial(check, spark, empty_source)) as checks:
        yield checks


@parametrize_jobs
def test_matches_sql_on_sample_tables(on_sample_tables, job):
    on_sample_tables[job].result()


@parametrize_jobs
def test_matches_sql_on_edge_case_tables_with_large_input_plans(on_odd_tables, job):
    on_odd_tables[job].result()


@parametrize_jobs
def test_matches_sql_on_empty_tables(on_empty_tables, job):
    on_empty_tables[job].result()
