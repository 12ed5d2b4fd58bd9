"""Append the north and south sales streams to a shared table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from millrace.functions.money import apply_markup
from millrace.plans.retail import (
    build_load_feed,
    get_markup_rate,
    cast_amounts_to_double,
    with_parsed_date,
)
from millrace.sinks.append import AppendTable
from millrace.sinks.workspace import Workspace
from millrace.sources.tables import stream_table
from millrace.streaming.appends import build_append_flow
from millrace.streaming.flow import Flow, run_flows_concurrently
from millrace.streaming.ledger import RunLedger
from millrace.streaming.totals import RunningTotals

# Flow name for each region's sales stream.
FLOWS = {"north": "north_sales_flow", "south": "south_sales_flow"}


def read_regional_streams(workspace: Workspace, source: str) -> dict[str, DataFrame]:
    """Return the sales streams keyed by region, each with its own schema."""
    return {
        region: stream_table(workspace.flow_session, source, f"sales_{region}")
        for region in FLOWS
    }


def get_regional_sales_table(workspace: Workspace) -> AppendTable:
    return workspace.append_table(
        "regional_sales", "All columns of the regions' sales, and the flow of each."
    )


def get_total_sales_table(workspace: Workspace) -> AppendTable:
    return workspace.append_table(
        "total_sales", "The sales of all regions, as they were reported."
    )


def build_regional_flow(
    workspace: Workspace, region: str, sales: DataFrame, table: AppendTable
) -> Flow:
    """Build a flow that appends one region's sales to a shared table."""
    return build_append_flow(
        workspace, FLOWS[region], sales, table, f"Sales from the {region}."
    )


def build_labelled_flow(
    workspace: Workspace, region: str, sales: DataFrame, table: AppendTable
) -> Flow:
    """Build a regional flow that tags each row with a ``flow_name`` column."""
    return build_regional_flow(
        workspace,
        region,
        sales.select(lit(FLOWS[region]).alias("flow_name"), "*"),
        table,
    )


def regional_append_flows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append both regions' sales to one table using concurrent flows, keeping only their common columns."""
    workspace = Workspace(spark, target)
    streams = read_regional_streams(workspace, source)
    common_columns = [
        name for name in streams["north"].columns if name in streams["south"].columns
    ]
    table = get_total_sales_table(workspace)
    table.require_only(*FLOWS.values())
    table.create(streams["north"].select(common_columns).schema)
    run_flows_concurrently(
        *(
            build_regional_flow(workspace, region, sales.select(common_columns), table)
            for region, sales in streams.items()
        )
    )
    return table.read()


def append_flows_differing_columns(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append north sales, then south sales, evolving the schema to add the south's ``channel`` column."""
    workspace = Workspace(spark, target)
    table = get_regional_sales_table(workspace)
    for region, sales in read_regional_streams(workspace, source).items():
        build_labelled_flow(workspace, region, sales, table).run()
    return table.read()


def append_flow_added_later(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Add the south flow to a table that the north flow already writes to, and report what each run appended.

    The second run processes the latest north load and adds the south flow, which backfills its full history.
    The third run has no new data.
    """
    workspace = Workspace(spark, target)
    table = workspace.append_table(
        "onboarded_sales", "The sales of the regions attached so far."
    )
    ledger = RunLedger(workspace, table, amount="revenue")
    north_feed = build_load_feed(workspace, source, "sales_north", into=table.name)
    north_feed.deliver(north_feed.waiting()[:-1])
    flow_sources = {FLOWS["north"]: north_feed}
    ledger.run(**flow_sources)

    north_feed.deliver(north_feed.waiting())
    flow_sources[FLOWS["south"]] = stream_table(
        workspace.flow_session, source, "sales_south"
    )
    ledger.run(**flow_sources)
    ledger.run(**flow_sources)
    return ledger.log.read().selectExpr(
        "run_no",
        "flow_name",
        "appended_rows",
        "CAST(appended_amount AS DOUBLE) AS appended_revenue",
        "table_rows",
    )


def compare_regions(sales: DataFrame, rate: str) -> DataFrame:
    """Compute daily row counts and marked-up revenue for each region, plus the combined revenue."""
    region_filters = {
        region: col("flow_name") == flow_name for region, flow_name in FLOWS.items()
    }
    revenues = {
        region: when(region_filters[region], col("revenue")) for region in FLOWS
    } | {"total": col("revenue")}
    counts = (
        count_if(region_filters[region]).alias(f"{region}_rows") for region in FLOWS
    )
    totals = (
        apply_markup(zeroifnull(F.sum(expr)), rate).alias(f"{name}_revenue")
        for name, expr in revenues.items()
    )
    return with_parsed_date(sales).groupBy("date").agg(*counts, *totals)


def regional_daily_comparison(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Incrementally aggregate the shared regional table into daily totals comparing north and south."""
    workspace = Workspace(spark, target)
    table = get_regional_sales_table(workspace)
    streams = read_regional_streams(workspace, source)
    run_flows_concurrently(
        *(
            build_labelled_flow(workspace, region, sales, table)
            for region, sales in streams.items()
        )
    )
    gold = RunningTotals(
        workspace,
        "regional_daily",
        "Gold: northern and southern revenue per day.",
        source=table,
        keys=["date"],
        aggregate=partial(compare_regions, rate=get_markup_rate(spark)),
        few_groups=True,
    )
    gold.flow.run()
    return cast_amounts_to_double(
        gold.table.read(), "north_revenue", "south_revenue", "total_revenue"
    )
