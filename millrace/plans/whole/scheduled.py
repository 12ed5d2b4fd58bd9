"""A scheduled run that ingests all available files, even if their deliveries are incomplete."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from millrace.operators.merging import Accumulate
from millrace.plans.retail import (
    PRODUCTS,
    marked_up_total,
    get_markup_rate,
    cast_amounts_to_double,
)
from millrace.session import run_concurrently
from millrace.sinks.table import Batch
from millrace.sinks.workspace import Workspace
from millrace.sources.tables import stream_table
from millrace.streaming.cdc import Scd1Target
from millrace.streaming.flow import Flow
from millrace.streaming.ledger import RunLedger

STORE_TOTALS = Accumulate(["store_id"], {"sale_rows": "sum", "total_revenue": "sum"})
RUNS_SCHEMA = "run_no int, table_name string, new_rows bigint, table_rows bigint, amount_sum decimal(38,6), read_rows bigint"

# (source rows ingested across all runs, table row count, sum of the amount column)
RefreshMetrics = tuple[int | None, int, Decimal | None]


def refresh_sales_log(workspace: Workspace, sales: DataFrame) -> RefreshMetrics:
    """Append new sales files. Metrics come from the per-batch log entries rather than a table scan."""
    ledger = RunLedger(
        workspace,
        workspace.append_table("sales_log", "Every delivered sale."),
        amount="revenue",
    )
    ledger.run(landed_files=sales)
    return (
        ledger.log.read()
        .selectExpr("sum(appended_rows)", "max(table_rows)", "sum(appended_amount)")
        .first()
    )


def refresh_store_totals(workspace: Workspace, sales: DataFrame) -> RefreshMetrics:
    """Merge new sales files into the revenue totals per store."""

    def aggregate_by_store(df: DataFrame) -> DataFrame:
        return df.groupBy("store_id").agg(
            count("*").alias("sale_rows"),
            marked_up_total(get_markup_rate(workspace.spark)),
        )

    def upsert_batch(df: DataFrame, batch: Batch) -> None:
        totals.upsert(aggregate_by_store(df), batch.number)

    totals = workspace.merge_table(
        "store_totals", "Revenue per store.", STORE_TOTALS
    ).create(aggregate_by_store(sales).schema)
    Flow(
        workspace.progress(totals.name),
        sales.select("store_id", "revenue"),
        upsert_batch,
    ).run()
    return (
        totals.read()
        .selectExpr("sum(sale_rows)", "count(*)", "sum(total_revenue)")
        .first()
    )


def refresh_products(workspace: Workspace, changes: DataFrame) -> RefreshMetrics:
    """Apply new product change files as SCD Type 1. The latest change wins, regardless of arrival order."""
    products = Scd1Target(
        workspace,
        "products_scd1",
        "The newest state of each product.",
        changes,
        PRODUCTS,
    )
    products.flow.run()
    (received_rows,) = products.outcomes.read().agg(F.sum("received_rows")).first()
    return (
        received_rows,
        *products.table.settle().read().selectExpr("count(*)", "sum(price)").first(),
    )


def scheduled_catch_up(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest all new source files into the sales log, store totals and current products, and log run metrics.

    Progress is tracked per file, so deliveries may be partial or arrive out of order.
    """
    workspace = Workspace(spark, target)
    sales, changes = (
        stream_table(workspace.flow_session, source, name)
        for name in ("sales_raw", "products_raw")
    )
    steps = {
        "sales_log": lambda: refresh_sales_log(workspace, sales),
        "store_totals": lambda: refresh_store_totals(workspace, sales),
        "products_scd1": lambda: refresh_products(workspace, changes),
    }
    metrics = run_concurrently(spark, *steps.values())

    run_log = workspace.log(
        "catch_up_runs", "What each scheduled run read and left.", RUNS_SCHEMA
    )
    last_run = run_log.last_entry()
    run_no = max((row["run_no"] for row in last_run), default=0) + 1
    previous_read_rows = {row["table_name"]: row["read_rows"] for row in last_run}
    entry = [
        {
            "run_no": run_no,
            "table_name": name,
            "new_rows": (read_rows or 0) - previous_read_rows.get(name, 0),
            "table_rows": table_rows,
            "amount_sum": amount_sum or 0,
            "read_rows": read_rows or 0,
        }
        for name, (read_rows, table_rows, amount_sum) in zip(steps, metrics)
    ]
    run_log.record(f"run-{run_no:09d}", entry)
    return cast_amounts_to_double(run_log.read().drop("read_rows"), "amount_sum")
