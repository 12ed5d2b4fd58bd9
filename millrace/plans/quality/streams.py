"""Streaming tables with data quality rules that warn, drop or fail, processed in one batch per load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, max_by

from millrace.columns import LOAD_NO
from millrace.operators.expectations import (
    ExpectationFailed,
    ViolationPolicy,
    Rule,
    expect,
    expect_all,
    expect_or_drop,
)
from millrace.operators.joins import line_up
from millrace.operators.lookup import lookup
from millrace.plans.retail import PRODUCT_RULES, build_load_feed
from millrace.session import run_concurrently
from millrace.sinks.checked import PUBLISHED, QualityGate
from millrace.sinks.workspace import Workspace
from millrace.streaming.flow import Flow

VALID_ID = expect("valid_id", "product_id IS NOT NULL")
POSITIVE_REVENUE = expect_or_drop("positive_revenue", "revenue > 0")
SALE_STREAM_RULES = [
    VALID_ID,
    expect("positive_quantity", "quantity > 0"),
    POSITIVE_REVENUE,
]
PRODUCT_STREAM_RULES = [
    *expect_all(PRODUCT_RULES, ViolationPolicy.DROP),
    expect("positive_price", "price > 0"),
]


class ValidatedStreamCopy:
    """Copies ``source_table`` into the streaming table ``name``, applying data quality rules."""

    def __init__(self, workspace: Workspace, source: str, source_table: str, name: str):
        self._progress = workspace.progress(name)
        self._feed = build_load_feed(workspace, source, source_table, into=name)
        self._gate = QualityGate(workspace)
        self.table = workspace.append_table(
            name, f"The rows of {source_table} that this table's rules keep."
        )
        self.table.create(self._feed.schema)

    def run(self, rules: Sequence[Rule]) -> DataFrame:
        """Resume from the checkpoint and return the quality log of all published batches. Rules may differ between runs.

        The result has one row per load and rule. Counts are summed when a load spans multiple batches.
        """
        Flow(
            self._progress, self._feed, self._gate.appender(self.table, rules)
        ).follow()
        log = self._gate.log.read().filter(
            (col("dataset") == self.table.name) & (col("outcome") == PUBLISHED)
        )
        counts = (
            F.sum(name).alias(name) for name in ("passed", "failed", "written_rows")
        )
        return log.groupBy("dataset", LOAD_NO, "rule_name").agg(
            max_by("policy", "batch_id").alias("policy"), *counts
        )

    def rows_per_load(self, output_col: str) -> DataFrame:
        """Return the table's current row count per load."""
        return self.table.read().groupBy(LOAD_NO).agg(count("*").alias(output_col))


def expect_warn_keep_all(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write every sale, logging missing product IDs. Each returned row includes its load's violation count."""
    sales = ValidatedStreamCopy(
        Workspace(spark, target), source, "sales_raw", "watched_sales"
    )
    return _run_with_failure_counts(sales, VALID_ID, "load_violations")


def expect_drop_positive_revenue(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write only sales with positive revenue. Each returned row includes its load's dropped row count."""
    sales = ValidatedStreamCopy(
        Workspace(spark, target), source, "sales_raw", "positive_sales"
    )
    return _run_with_failure_counts(sales, POSITIVE_REVENUE, "load_dropped")


def quality_violation_log(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate the sales and product streams, and return their combined quality log per dataset, load and rule."""
    workspace = Workspace(spark, target)
    sales_log, products_log = run_concurrently(
        workspace.flow_session,
        lambda: ValidatedStreamCopy(workspace, source, "sales_raw", "sales_raw").run(
            SALE_STREAM_RULES
        ),
        lambda: ValidatedStreamCopy(
            workspace, source, "products_raw", "products_raw"
        ).run(PRODUCT_STREAM_RULES),
    )
    return sales_log.union(products_log)


def stream_fail_and_resume(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run the product stream until a strict rule fails, resume with invalid rows dropped, and report counts per load."""
    products = ValidatedStreamCopy(
        Workspace(spark, target), source, "products_raw", "checked_products"
    )
    failed_load = None
    try:
        products.run(expect_all(PRODUCT_RULES, ViolationPolicy.FAIL))
    except ExpectationFailed as exc:
        failed_load = exc.findings.load
    counts_after_failure = products.rows_per_load("rows_after_halt")
    log = products.run(expect_all(PRODUCT_RULES, ViolationPolicy.DROP))
    counts_after_resume = products.rows_per_load("rows_after_resume")

    dropped_counts = log.groupBy(LOAD_NO).agg(
        expr("max(passed + failed - written_rows) AS dropped_rows")
    )
    load_summary = line_up(
        [LOAD_NO], counts_after_failure, counts_after_resume, dropped_counts
    ).fillna(0)
    return load_summary.withColumn(
        "halted_here", col(LOAD_NO).eqNullSafe(lit(failed_load))
    )


def _run_with_failure_counts(
    stream: ValidatedStreamCopy, rule: Rule, output_col: str
) -> DataFrame:
    """Run ``stream`` with a single rule, and join each written row to its load's logged failure count."""
    failure_counts = stream.run([rule]).select(LOAD_NO, col("failed").alias(output_col))
    # Safe to broadcast: one row per load, no more than the deliveries this run has just listed.
    return lookup(stream.table.read(), broadcast(failure_counts), [LOAD_NO])
