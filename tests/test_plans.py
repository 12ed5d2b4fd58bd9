"""Test the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import desc

from millrace.operators.changes import build_history
from millrace.operators.ranking import top_rows_per_key
from millrace.plans.catalog import JOBS
from millrace.plans.medallion.batch import daily_revenue
from millrace.plans.refresh.full import match_promotions
from millrace.plans.retail import PRODUCTS, read_parsed_sales
from millrace.sinks.table import BatchDirectories
from millrace.sources.tables import read_table
from tests import odd_tables
from tests.comparing import execute_and_get_plan, get_physical_plan
from tests.running import checks_in_background

UNSCALABLE_OPERATORS_PATTERN = "CartesianProduct|BroadcastNestedLoopJoin|EvalPython"


def count_shuffles(plan: str) -> int:
    return plan.count("Exchange hashpartitioning")


@pytest.fixture(scope="module")
def planned(request, strained_spark, tmp_path_factory):
    """Run jobs on two loads using their large-input plans, and check every write plan, including micro-batches."""
    original_staging = BatchDirectories.staging

    def checked_staging(batch_dirs, df, number):
        assert not re.search(
            UNSCALABLE_OPERATORS_PATTERN, get_physical_plan(df)
        ), batch_dirs.folder.path
        return original_staging(batch_dirs, df, number)

    def check_job_plan(job_name):
        assert not re.search(
            UNSCALABLE_OPERATORS_PATTERN,
            execute_and_get_plan(JOBS[job_name](strained_spark, source)),
        )

    load_filter = pc.field("load_no").isin([0, 3])
    tables = odd_tables.build_source_tables()
    tables |= {
        name: table.filter(load_filter)
        for name, table in tables.items()
        if "load_no" in table.schema.names
    }
    source = odd_tables.write(tables, tmp_path_factory.mktemp("planned"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchDirectories, "staging", checked_staging)
        with checks_in_background(request, check_job_plan) as checks:
            yield checks


@pytest.mark.parametrize("job", JOBS)
def test_result_and_write_plans_avoid_cross_joins_and_python_udfs(planned, job):
    planned[job].result()


def test_match_promotions_uses_equi_join(spark, small_source):
    totals_df = read_parsed_sales(spark, small_source).selectExpr(
        "date", "revenue AS amount"
    )
    matched_df = match_promotions(
        read_table(spark, small_source, "promotions"), totals_df
    )
    assert not re.search(
        UNSCALABLE_OPERATORS_PATTERN,
        execute_and_get_plan(matched_df.groupBy("promo_id").count()),
    )


def test_daily_revenue_prunes_columns_and_aggregates_before_single_shuffle(
    spark, small_source
):
    plan = execute_and_get_plan(daily_revenue(read_parsed_sales(spark, small_source)))
    assert "ReadSchema: struct<date:string,revenue:decimal(18,2)>" in plan
    assert "partial_sum" in plan and count_shuffles(plan) == 1


def test_latest_row_per_key_is_selected_before_shuffle(spark, small_source):
    plan = execute_and_get_plan(JOBS["latest_change_per_product"](spark, small_source))
    assert "partial_max_by" in plan and count_shuffles(plan) == 1
    assert "PushedFilters: [IsNotNull(product_id), IsNotNull(updated_at)]" in plan


def test_history_without_hot_key_uses_single_shuffle(spark, small_source):
    assert (
        count_shuffles(
            execute_and_get_plan(
                build_history(read_table(spark, small_source, "products_raw"), PRODUCTS)
            )
        )
        == 1
    )


def test_top_rows_are_limited_before_shuffle(spark, small_source):
    top_rows_df = top_rows_per_key(
        read_parsed_sales(spark, small_source), ["date"], [desc("revenue")], 3, "place"
    )
    assert re.search(r"WindowGroupLimit .*Partial", execute_and_get_plan(top_rows_df))
