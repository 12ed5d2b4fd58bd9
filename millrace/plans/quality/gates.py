"""Batch tables published through data quality gates."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from millrace.columns import LOAD_NO
from millrace.functions.dates import parse_booking_date
from millrace.operators.expectations import (
    ExpectationFailed,
    ViolationPolicy,
    violated_rule_names,
    expect_all,
)
from millrace.plans.medallion.batch import get_bronze_view
from millrace.plans.refresh.corrections import apply_corrections
from millrace.plans.retail import PRODUCT_RULES, with_parsed_date
from millrace.session import run_concurrently
from millrace.sinks.checked import QualityGate
from millrace.sinks.view import MaterializedView
from millrace.sinks.workspace import Workspace
from millrace.sources.loads import get_load_numbers
from millrace.sources.tables import read_table

STRICT_PRODUCT_RULES = expect_all(PRODUCT_RULES, ViolationPolicy.FAIL)
CLEAN_SALE_RULES = expect_all(
    {
        "positive_revenue": "revenue > 0",
        "valid_date": "parsed_date IS NOT NULL",
        "valid_id": "product_id IS NOT NULL",
    },
    ViolationPolicy.DROP,
)


def products_table(workspace: Workspace) -> MaterializedView:
    return workspace.view(
        "products_table", "Product records, all of which passed the strict rules."
    )


def products_quality_gate(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the product records only if all pass validation, and return per-rule counts and the outcome."""
    workspace = Workspace(spark, target)
    gate = QualityGate(workspace)
    view = products_table(workspace)
    with suppress(ExpectationFailed):
        gate.publish(
            view, read_table(spark, source, "products_raw"), STRICT_PRODUCT_RULES
        )
    visible_rows = view.read().agg(count("*")).scalar().alias("visible_rows")
    return gate.own_entries().select(
        "rule_name", "passed", "failed", "outcome", visible_rows
    )


def publish_rollback_last_good(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Republish the product records after each load until validation fails, and return the last good version."""
    workspace = Workspace(spark, target)
    products = read_table(spark, source, "products_raw")
    gate = QualityGate(workspace)
    view = products_table(workspace).create(products.schema)
    with suppress(ExpectationFailed):
        for load_no in get_load_numbers(products):
            gate.publish(
                view, products.filter(col(LOAD_NO) <= load_no), STRICT_PRODUCT_RULES
            )
    return view.read()


def strict_date_gate(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish bronze sales only if no date is malformed, and return the malformed date strings for repair.

    Validation runs first and reads only three columns, which avoids a full table write when it fails.
    """
    workspace = Workspace(spark, target)
    sales = read_table(spark, source, "sales_raw")
    malformed_dates = (
        _with_raw_and_parsed_date(sales)
        .filter("date IS NOT NULL AND parsed_date IS NULL")
        .groupBy(col("date").alias("date_text"))
        .agg(
            count("*").alias("row_count"),
            F.min(LOAD_NO).alias("first_load"),
            F.min("sale_id").alias("first_sale_id"),
        )
    )
    violations = workspace.view(
        "malformed_dates", "The date texts that keep src_sales unpublished."
    ).publish(malformed_dates)
    if violations.isEmpty():
        get_bronze_view(workspace).publish(with_parsed_date(sales))
    return violations


def quarantine_bad_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Split sales into a clean table and a quarantine table that lists the rules each row violated."""
    workspace = Workspace(spark, target)
    sales = _with_raw_and_parsed_date(read_table(spark, source, "sales_raw"))
    gate = QualityGate(workspace)
    clean_view = workspace.view("clean_sales", "Sales that pass all rules.")
    quarantine_view = workspace.view(
        "quarantined_sales", "Sales that break a rule, as delivered."
    )
    rejected = sales.withColumn(
        "failed_rules", violated_rule_names(CLEAN_SALE_RULES)
    ).filter("failed_rules <> ''")
    run_concurrently(
        spark,
        lambda: gate.publish(
            clean_view, sales, CLEAN_SALE_RULES, then=lambda df: df.drop("parsed_date")
        ),
        lambda: quarantine_view.publish(rejected.drop("parsed_date")),
    )
    return quarantine_view.read()


def readmit_corrected_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply corrections to quarantined sales and revalidate them, so that repaired sales can be reported.

    Each sale's outcome is ``readmitted``, ``cancelled`` or ``still_failing``, along with any rules it still violates.
    """
    quarantined = quarantine_bad_sales(spark, source, target).withColumnRenamed(
        "failed_rules", "failed_before"
    )
    corrected = _with_raw_and_parsed_date(
        apply_corrections(quarantined, read_table(spark, source, "sale_corrections"))
    )
    outcome = "CASE WHEN cancelled THEN 'cancelled' WHEN failed_now = '' THEN 'readmitted' ELSE 'still_failing' END"
    revalidated = corrected.withColumn(
        "failed_now", when(~col("cancelled"), violated_rule_names(CLEAN_SALE_RULES))
    )
    view = Workspace(spark, target).view(
        "reviewed_quarantine", "Quarantined sales as corrected, and their outcome."
    )
    return view.publish(
        revalidated.withColumn("outcome", expr(outcome)).drop(
            "cancelled", "parsed_date"
        )
    )


def _with_raw_and_parsed_date(sales: DataFrame) -> DataFrame:
    """Add ``parsed_date`` for rules to reference, keeping the raw ``date`` string."""
    return sales.withColumn("parsed_date", parse_booking_date(col("date")))
