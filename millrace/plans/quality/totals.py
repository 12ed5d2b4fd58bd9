"""Running totals validated against data quality rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from millrace.columns import LOAD_NO
from millrace.operators.expectations import expect, expect_or_drop
from millrace.operators.merging import Accumulate
from millrace.plans.retail import (
    build_load_feed,
    marked_up_total,
    get_markup_rate,
    cast_amounts_to_double,
    with_parsed_date,
)
from millrace.sinks.table import Batch
from millrace.sinks.workspace import Workspace
from millrace.streaming.flow import Flow
from millrace.streaming.totals import ValidatedTotals

TABLE = "checked_store_revenue"
STORE_DAY_REVENUE = Accumulate(["store_id", "date"], {"total_revenue": "sum"})
TOTAL_RULES = [
    expect("valid_date", "date IS NOT NULL"),
    expect_or_drop("positive_revenue", "total_revenue > 0"),
]
CHECKS_SCHEMA = (
    "batch_id bigint, load_no int, rule_name string, policy string, passed bigint, failed bigint, "
    "visible_rows bigint, visible_revenue decimal(38,6)"
)


def compute_store_day_deltas(sales: DataFrame, rate: str) -> DataFrame:
    """Aggregate a batch of sales into revenue deltas per store and day. Dates are parsed once per group."""
    return with_parsed_date(
        sales.groupBy("store_id", "date").agg(
            marked_up_total(rate), F.max(LOAD_NO).alias(LOAD_NO)
        )
    )


def running_totals_quality_rules(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain revenue per store and day, expose only currently positive totals, and log validation results per load."""
    workspace = Workspace(spark, target)
    rate = get_markup_rate(spark)
    sales = build_load_feed(
        workspace, source, "sales_raw", "store_id", "date", "revenue", into=TABLE
    )
    deltas = sales.transform(lambda df: compute_store_day_deltas(df, rate))
    comment = "Gold: running revenue per store and day, where it is positive."
    totals = ValidatedTotals(
        workspace, TABLE, comment, *deltas.empty(), STORE_DAY_REVENUE, TOTAL_RULES
    )
    check_log = workspace.log(
        f"{TABLE}_checks",
        f"What readers saw of {TABLE} after each check.",
        CHECKS_SCHEMA,
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        totals.add(batch_df, batch)
        metric_exprs = (
            "count(*) AS visible_rows",
            "coalesce(sum(total_revenue), 0) AS visible_revenue",
        )
        metrics = totals.table.read().selectExpr(*metric_exprs).first().asDict()
        check_log.record(
            f"batch-{batch.number}",
            [result | metrics for result in totals.gate.verdicts(TABLE, batch)],
        )

    Flow(workspace.progress(TABLE), deltas, process_batch).follow()
    counts = (F.sum(name).alias(name) for name in ("passed", "failed"))
    latest_metrics = (
        max_by(name, "batch_id").alias(name)
        for name in ("visible_rows", "visible_revenue")
    )
    return cast_amounts_to_double(
        check_log.read()
        .groupBy(LOAD_NO, "rule_name", "policy")
        .agg(*counts, *latest_metrics),
        "visible_revenue",
    )
