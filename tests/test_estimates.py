"""Tests that compare sketch estimates with exact results and evaluate learned results on held-out rows."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import median

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from millrace.operators.rule_mining import evaluate_suggested_rules
from millrace.operators.sketches import update_frequent_items
from millrace.plans.estimates import learned, sketched
from millrace.plans.landing.evolving import landing_inferred_table
from millrace.sources.tables import read_table
from tests import odd_tables
from tests.comparing import connect_duckdb, create_df, rows_of

EXACT_BUYERS_SQL = """
    WITH days AS (
        SELECT try_strptime(date, '%m-%d-%Y')::DATE AS day, customer_id FROM sales_raw
        WHERE regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND day IS NOT NULL AND customer_id IS NOT NULL
    ),
    periods(grain, period_start, customer_id) AS (
        SELECT 'day', day, customer_id FROM days
        UNION ALL SELECT 'month', date_trunc('month', day)::DATE, customer_id FROM days
        UNION ALL SELECT 'all', NULL, customer_id FROM days
    )
    SELECT grain, period_start, count(*), count(DISTINCT customer_id) FROM periods GROUP BY ALL"""


@pytest.fixture(params=["medium_source", "odd_source", "empty_source"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_counts_are_close(result_df, exact_rows):
    """Assert that the rows match, allowing the last column to differ by 5% or by 2, whichever is larger."""
    estimates, exact = (
        {row[:-1]: row[-1] for row in rows} for rows in (rows_of(result_df), exact_rows)
    )
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_distinct_customers_is_within_tolerance_at_each_grain(spark, source):
    exact = connect_duckdb(source).sql(EXACT_BUYERS_SQL).fetchall()
    assert_counts_are_close(sketched.approx_distinct_customers(spark, source), exact)


def test_profile_has_exact_null_counts_and_approximate_distinct_counts(spark, source):
    sales = connect_duckdb(source).sql("FROM sales_raw")
    agg_template = (
        "load_no, '{0}', count(*), count(*) - count({0}), count(DISTINCT {0})"
    )
    profiles = [
        sales.aggregate(agg_template.format(name), "load_no")
        for name in sales.columns
        if name != "load_no"
    ]
    exact = [row for profile in profiles for row in profile.fetchall()]
    assert_counts_are_close(sketched.approx_source_profile(spark, source), exact)


def test_approx_quantiles_are_observed_store_revenues_within_rank_error(spark, source):
    revenues_sql = "SELECT store_id, list(revenue ORDER BY revenue) FROM sales_raw WHERE revenue IS NOT NULL GROUP BY ALL"
    exact = dict(connect_duckdb(source).sql(revenues_sql).fetchall())
    rows = rows_of(sketched.approx_revenue_quantiles(spark, source))
    assert {store: count for store, count, *_ in rows} == {
        store: len(values) for store, values in exact.items()
    }
    for store, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            lower_rank = bisect_left(exact[store], estimate)
            upper_rank = bisect_right(exact[store], estimate)
            assert (
                lower_rank < upper_rank
                and lower_rank <= (quantile + 0.005) * count + 1
                and upper_rank >= (quantile - 0.005) * count - 1
            )


def test_approx_frequent_products_includes_all_frequent_and_no_rare_products(
    spark, source
):
    counts_sql = "SELECT product_id, count(*) FROM sales_raw WHERE product_id IS NOT NULL GROUP BY ALL"
    exact = dict(connect_duckdb(source).sql(counts_sql).fetchall())
    total = sum(exact.values())
    rows = rows_of(sketched.approx_frequent_products(spark, source))
    assert {product for product, count in exact.items() if count >= 0.005 * total} <= {
        row[0] for row in rows
    }
    for product, estimate, total_rows in rows:
        assert total_rows == total and exact[product] >= 0.003 * total
        assert abs(estimate - exact[product]) <= 0.001 * total


def test_sketch_size_and_error_stay_bounded_when_heavy_hitters_change(spark):
    rng = random.Random(6)
    max_counters = 9
    exact = Counter()
    sketch_df = None
    for heavy_hitter in (1, 2, 3):
        items = [
            *[heavy_hitter] * 60,
            *[0] * 25,
            *(rng.randrange(10, 40) for _ in range(150)),
        ]
        exact.update(items)
        merged_df = update_frequent_items(
            create_df(spark, [(item,) for item in [*items, None]], "item int"),
            sketch_df,
            max_counters,
        )
        sketch_df = spark.createDataFrame(merged_df.toArrow())
        total, counts = sketch_df.first()
        estimates = {item: count for count, item in counts}
        assert total == exact.total() and len(estimates) <= max_counters
        assert all(
            0 <= count - estimates.get(item, 0) <= total / (max_counters + 1)
            for item, count in exact.items()
        )


def test_revenue_estimates_outperform_median_baseline_on_held_out_load(
    spark, medium_source
):
    baseline_sql = "SELECT median(revenue::DOUBLE) FROM sales_raw WHERE load_no < (SELECT max(load_no) FROM sales_raw)"
    [(baseline,)] = connect_duckdb(medium_source).sql(baseline_sql).fetchall()
    rows = (
        learned.estimate_missing_revenue(spark, medium_source)
        .filter("revenue IS NOT NULL")
        .collect()
    )
    median_abs_error = median(
        abs(float(row.revenue) - row.estimated_revenue) for row in rows
    )
    assert len(rows) > 1000 and median_abs_error <= 0.5 * median(
        abs(float(row.revenue) - baseline) for row in rows
    )


def test_edge_case_sales_get_finite_estimates_without_target_leakage(
    spark, odd_source, tmp_path
):
    is_latest_load = "load_no = (SELECT max(load_no) FROM sales_raw)"
    connection = connect_duckdb(odd_source)
    modified_sales = connection.sql(
        f"SELECT * REPLACE (IF({is_latest_load}, 7.77, revenue) AS revenue) FROM sales_raw"
    )
    modified_source = odd_tables.write(
        {"sales_raw": pa.table(modified_sales)}, tmp_path
    )
    expected = connection.sql(f"""SELECT sale_id, load_no, revenue FROM sales_raw
            QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY load_no) = 1 AND (revenue IS NULL OR {is_latest_load})
            ORDER BY sale_id""")
    rows, modified_rows = (
        rows_of(learned.estimate_missing_revenue(spark, path))
        for path in (odd_source, modified_source)
    )
    assert [row[:3] for row in rows] == expected.fetchall()
    assert all(math.isfinite(row[3]) for row in rows)
    assert [row[3] for row in rows] == [row[3] for row in modified_rows]


def test_estimates_are_zero_without_earlier_loads(spark, odd_source, tmp_path):
    single_load = connect_duckdb(odd_source).sql("FROM sales_raw WHERE load_no = 0")
    estimates = learned.estimate_missing_revenue(
        spark, odd_tables.write({"sales_raw": pa.table(single_load)}, tmp_path)
    )
    assert {row.estimated_revenue for row in estimates.collect()} == {0.0}


def test_rule_mining_finds_synthetic_patterns_and_flags_drift(spark):
    df = spark.range(3000).selectExpr(
        "CAST(id / 1000 AS INT) AS load_no",
        "id AS order_id",
        "IF(id >= 2500, 900, id % 10) AS units",
        "CASE WHEN id % 500 = 0 THEN 'typo' WHEN id % 2 = 0 THEN 'it\\'s new' ELSE 'paid' END AS status",
        "IF(id >= 2000, string(id), format_string('AB-%04d', id)) AS code",
        "IF(id % 2 = 0, NULL, true) AS flag",
    )
    verdicts = dict(
        evaluate_suggested_rules(df, col("load_no") == 2)
        .select("rule_name", "verdict")
        .collect()
    )
    assert verdicts == {
        **{
            f"{column}_not_null": "holds"
            for column in ("order_id", "units", "status", "code")
        },
        "units_range": "drifted",
        "status_value_set": "as_before",
        "code_format": "drifted",
    }


def test_suggested_rule_conditions_reproduce_reported_counts(spark, small_source):
    report = learned.suggest_quality_rules(spark, small_source).collect()
    assert {rule.rule_kind for rule in report} == {
        "not_null",
        "range",
        "value_set",
        "format",
    }
    for dataset in learned.PROFILED_TABLES:
        rules = [rule for rule in report if rule.dataset == dataset]
        df = read_table(spark, small_source, dataset)
        latest_load_df = df.filter(
            col("load_no") == df.agg(F.max("load_no")).first()[0]
        )
        pass_counts = latest_load_df.agg(
            *(count_if(expr(rule.condition)) for rule in rules)
        ).first()
        assert list(pass_counts) == [
            rule.newest_rows - rule.newest_failed for rule in rules
        ]
        assert all(rule.earlier_failed <= 0.03 * rule.earlier_rows for rule in rules)


@pytest.mark.parametrize(
    "job",
    [
        learned.estimate_missing_revenue,
        learned.suggest_quality_rules,
        landing_inferred_table,
    ],
)
def test_learning_jobs_handle_edge_case_and_empty_tables(
    spark, odd_source, empty_source, job
):
    assert not job(spark, odd_source).isEmpty()
    assert job(spark, empty_source).isEmpty()
