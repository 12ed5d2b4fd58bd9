"""Incremental ingestion of the central sales feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.retail import build_load_feed
from millrace.sinks.workspace import Workspace
from millrace.streaming.appends import append_unseen
from millrace.streaming.flow import Flow
from millrace.streaming.ledger import RunLedger


def incremental_run_ledger(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update a streaming table after each load and once more with no new data, logging the rows appended per run."""
    workspace = Workspace(spark, target)
    table = workspace.append_table("sales", "Every delivered sale.")
    sales_feed = build_load_feed(workspace, source, "sales_raw", into=table.name)
    ledger = RunLedger(workspace, table, amount="revenue")
    for _ in sales_feed.deliveries():
        ledger.run(sales_flow=sales_feed)
    ledger.run(sales_flow=sales_feed)
    return ledger.log.read().selectExpr(
        "run_no", "load_no", "appended_rows AS new_rows", "table_rows"
    )


def stream_dedupe_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Deduplicate an at-least-once stream by ``sale_id``, keeping the first record however late duplicates arrive."""
    workspace = Workspace(spark, target)
    table = workspace.append_table(
        "unique_sales", "Silver: the first delivery of each sale.", sort_by=["sale_id"]
    )
    sales_feed = build_load_feed(workspace, source, "sales_raw", into=table.name)
    table.create(sales_feed.schema)
    Flow(
        workspace.progress(table.name),
        sales_feed,
        partial(append_unseen, table, ["sale_id"]),
    ).follow()
    return table.read()
