"""Medallion sales layers as streaming tables that process each sale exactly once."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from millrace.columns import LOAD_NO
from millrace.operators.joins import line_up
from millrace.operators.merging import KeepNewest
from millrace.plans.medallion.batch import daily_revenue, with_markup
from millrace.plans.retail import (
    LOADS_PER_BATCH,
    SCANS_PER_COPY,
    build_load_feed,
    marked_up_total,
    get_markup_rate,
    cast_amounts_to_double,
    with_parsed_date,
)
from millrace.sinks.merge import MergeTable
from millrace.sinks.table import Batch
from millrace.sinks.view import register_temp_view
from millrace.sinks.workspace import Workspace
from millrace.sources.tables import stream_table
from millrace.streaming.appends import build_append_flow
from millrace.streaming.flow import Flow, Source
from millrace.streaming.totals import RunningTotals

SILVER_TABLE = "enr_sales_stream"

# Flow names for the two silver ingestion modes. A table must be populated by only one of them.
IN_PLACE, BY_LOAD = "source_files", "landed_loads"


class SilverStream:
    """Streams sales through the temp view ``src_sales_view``, applies the markup and appends to ``enr_sales_stream``."""

    def __init__(
        self, workspace: Workspace, sales: Source, rate: str, flow_name: str = BY_LOAD
    ):
        def enrich_sales(df: DataFrame) -> DataFrame:
            return with_markup(
                register_temp_view(
                    "src_sales_view", with_parsed_date(df), "Bronze: dated sales."
                ),
                rate,
            )

        self.table = workspace.append_table(
            SILVER_TABLE, "Silver: each streamed sale once, marked up."
        )
        self.table.require_only(flow_name)
        self.flow = build_append_flow(
            workspace,
            flow_name,
            sales.transform(enrich_sales),
            self.table,
            "Marks up the parsed sales.",
        )


class StreamingLayers:
    """Silver and gold flows with separate checkpoints. The silver table is the streaming source for the daily totals."""

    def __init__(
        self, workspace: Workspace, sales: Source, rate: str, flow_name: str = BY_LOAD
    ):
        self.silver = SilverStream(workspace, sales, rate, flow_name)
        self.gold = RunningTotals(
            workspace,
            "cur_sales_stream",
            "Gold: running revenue per day.",
            source=self.silver.table,
            keys=["date"],
            aggregate=daily_revenue,
            few_groups=True,
        )

    def run(self) -> None:
        """Process all available sales through silver and gold."""
        self.silver.flow.run()
        self.gold.flow.run()


def update_streaming_layers(
    workspace: Workspace,
    source: str,
    rate: str,
    loads_at_once: int = 1,
    loads: slice = slice(None),
) -> MergeTable:
    """Process the pending sales loads selected by ``loads`` through silver and gold, and return the gold table."""
    feed = build_load_feed(
        workspace,
        source,
        "sales_raw",
        into=SILVER_TABLE,
        loads_in_place=SCANS_PER_COPY * loads_at_once,
    )
    layers = StreamingLayers(workspace, feed, rate)
    for _ in feed.deliveries(loads_at_once, feed.waiting()[loads]):
        layers.run()
    return layers.gold.table


def stream_silver_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Append the sales files added since the last run to silver, reading the source in place."""
    workspace = Workspace(spark, target)
    sales = stream_table(workspace.flow_session, source, "sales_raw")
    silver = SilverStream(workspace, sales, get_markup_rate(spark, settings), IN_PLACE)
    silver.flow.run()
    return cast_amounts_to_double(silver.table.read(), "revenue")


def stream_medallion_daily_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Update daily revenue from the sales stream. The result matches the batch plan regardless of how sales arrive.

    A backlog is processed in batches of a few loads, and the totals are updated after each batch.
    """
    gold = update_streaming_layers(
        Workspace(spark, target),
        source,
        get_markup_rate(spark, settings),
        LOADS_PER_BATCH,
    )
    return cast_amounts_to_double(gold.read(), "total_revenue")


class InjectedFailure(RuntimeError):
    """Raised deliberately to test crash recovery."""


def silver_sales_crash_restart(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Test crash recovery: fail the silver flow in its last batch, restart it, and return the table.

    The failure is injected at the worst point: after the rows are written but before Spark commits the batch.
    """
    workspace = Workspace(spark, target)
    rate = get_markup_rate(spark)
    feed = build_load_feed(workspace, source, "sales_raw", into=SILVER_TABLE)
    silver = SilverStream(workspace, feed, rate)

    def append_then_fail(batch_df: DataFrame, batch: Batch) -> None:
        silver.table.append(batch_df, batch)
        if not feed.waiting():
            raise InjectedFailure(f"stopped after writing batch {batch.number}")

    with suppress(InjectedFailure):
        replace(silver.flow, sink=append_then_fail).follow()
    silver.flow.run()
    return cast_amounts_to_double(silver.table.read(), "revenue")


def full_refresh_streaming_tables(
    spark: SparkSession, source: str, target: str | None = None, new_rate: str = "1.10"
) -> DataFrame:
    """Compare daily revenue before and after a full refresh, given a markup change just before the latest load.

    An incremental run applies the new rate to new sales only; a full refresh reprocesses all history into new tables.
    """
    workspace = Workspace(spark, target)
    feed = build_load_feed(workspace, source, "sales_raw", into=SILVER_TABLE)
    pending_loads = feed.waiting()
    for rate, loads in (
        (get_markup_rate(spark), pending_loads[:-1]),
        (new_rate, pending_loads[-1:]),
    ):
        feed.deliver(loads)
        layers = StreamingLayers(workspace, feed, rate)
        layers.run()
    before = layers.gold.table.read().withColumnRenamed(
        "total_revenue", "revenue_before"
    )

    with workspace.full_refresh() as refresh_workspace:
        layers = StreamingLayers(refresh_workspace, feed, new_rate)
        layers.run()
    after = layers.gold.table.read().withColumnRenamed("total_revenue", "revenue_after")
    silver_counts = (
        layers.silver.table.read().groupBy("date").agg(count("*").alias("silver_rows"))
    )
    return cast_amounts_to_double(
        line_up(["date"], before, after, silver_counts),
        "revenue_before",
        "revenue_after",
    )


def compute_daily_deltas(sales: DataFrame, rate: str) -> DataFrame:
    """Aggregate a batch of sales into daily row count and revenue deltas."""
    by_date = with_parsed_date(sales).groupBy("date")
    return by_date.agg(
        F.max(LOAD_NO).alias(LOAD_NO),
        count("*").alias("new_rows"),
        marked_up_total(rate),
    )


def compute_restatements(deltas: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the previous and updated total for each day in ``deltas``."""
    previous_totals = totals.selectExpr(
        "date AS known_date", "total_revenue AS previous_revenue", "true AS restated"
    )
    new_total = (
        "coalesce(previous_revenue + total_revenue, previous_revenue, total_revenue)"
    )
    return deltas.join(previous_totals, expr("date <=> known_date"), "left").selectExpr(
        LOAD_NO,
        "date",
        "new_rows",
        "previous_revenue",
        f"CAST({new_total} AS DECIMAL(36, 6)) AS total_revenue",
        "coalesce(restated, false) AS restated",
    )


def daily_revenue_restatements(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Log how each load changed the daily totals, showing which reported days were restated by late sales.

    Each batch writes one row per affected day. The same rows serve as the change log and update the totals, so the
    two always stay consistent.
    """
    workspace = Workspace(spark, target)
    rate = get_markup_rate(spark)
    log = workspace.merge_table(
        "daily_restatements",
        "Daily totals and each load's effect.",
        KeepNewest(["date"]),
    )
    feed = build_load_feed(
        workspace, source, "sales_raw", "date", "revenue", into=log.name
    )
    empty_deltas = compute_daily_deltas(*feed.empty(), rate)
    log.create(compute_restatements(empty_deltas, empty_deltas).schema)

    def upsert_restatements(sales: DataFrame, batch: Batch) -> None:
        log.upsert(
            compute_restatements(compute_daily_deltas(sales, rate), log.read()),
            batch.number,
        )

    Flow(workspace.progress(log.name), feed, upsert_restatements).follow()
    return cast_amounts_to_double(
        log.changes().select(log.schema().names), "previous_revenue", "total_revenue"
    )
