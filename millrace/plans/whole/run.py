"""Single entry point for the batch, streaming, CDC and quality-checked tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from millrace.operators.expectations import ExpectationFailed
from millrace.plans.cdc.history import update_product_tables
from millrace.plans.flows.divisions import TABLE_PREFIX, copy_to_division_tables
from millrace.plans.flows.regional import regional_append_flows
from millrace.plans.medallion.batch import batch_medallion_daily_revenue
from millrace.plans.medallion.stream import stream_medallion_daily_revenue
from millrace.plans.quality.gates import STRICT_PRODUCT_RULES, products_table
from millrace.session import run_concurrently
from millrace.settings import TABLES_LIST, Settings
from millrace.sinks.checked import FAILED, PUBLISHED, QualityGate
from millrace.sinks.table import Table
from millrace.sinks.workspace import Workspace
from millrace.sources.tables import read_table, stream_table

UNCHECKED_TABLES = (
    "src_sales",
    "enr_sales",
    "cur_sales",
    "enr_sales_stream",
    "cur_sales_stream",
    "total_sales",
    "products_scd1",
    "products_scd2",
)


def run_all_datasets(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build or update all core tables, and report each table's outcome and published row count.

    The five pipelines are independent, so they run concurrently, each building its own tables in order. The
    strictly validated table is built last; if it fails, ``run_log`` records a failed run and the other tables
    remain published.
    """
    workspace = Workspace(spark, target)
    config = Settings(spark, settings)
    division_tables = [TABLE_PREFIX + name for name in config.names(TABLES_LIST)]
    sales = stream_table(workspace.flow_session, source, "sales_raw")
    run_concurrently(
        spark,
        lambda: update_product_tables(workspace, source),
        lambda: stream_medallion_daily_revenue(
            spark, source, workspace.target, settings
        ),
        lambda: batch_medallion_daily_revenue(
            spark, source, workspace.target, settings
        ),
        lambda: regional_append_flows(spark, source, workspace.target),
        lambda: copy_to_division_tables(workspace, sales, config),
    )
    products_view = products_table(workspace)
    outcome = PUBLISHED
    error = None
    try:
        QualityGate(workspace).publish(
            products_view,
            read_table(spark, source, "products_raw"),
            STRICT_PRODUCT_RULES,
        )
    except ExpectationFailed as exc:
        outcome, error = FAILED, str(exc)
    _log_run(workspace, outcome, error)

    tables = workspace.tables()
    summaries = [
        _summarize_table(tables[name], PUBLISHED)
        for name in (*UNCHECKED_TABLES, *division_tables)
    ]
    return reduce(
        DataFrame.union, [*summaries, _summarize_table(products_view, outcome)]
    )


def _log_run(workspace: Workspace, outcome: str, error: str | None) -> None:
    run_log = workspace.log(
        "run_log", "How each run ended.", "run_no int, outcome string, error string"
    )
    run_no = next((row["run_no"] for row in run_log.last_entry()), 0) + 1
    run_log.record(
        f"run-{run_no:09d}", [{"run_no": run_no, "outcome": outcome, "error": error}]
    )


def _summarize_table(table: Table, outcome: str) -> DataFrame:
    labels = (lit(table.name).alias("dataset"), lit(outcome).alias("outcome"))
    return table.read().agg(*labels, count("*").alias("row_count"))
