"""Streaming tables that other sessions read by name from the catalog."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.sql import text_literal
from millrace.plans.cdc.history import update_product_tables
from millrace.plans.flows.regional import FLOWS, get_total_sales_table
from millrace.plans.medallion.stream import update_streaming_layers
from millrace.plans.retail import (
    build_load_feed,
    get_markup_rate,
    cast_amounts_to_double,
)
from millrace.session import run_concurrently
from millrace.sinks.workspace import Workspace
from millrace.streaming.appends import build_append_flow

# Published table name -> amount column that its readers sum.
AMOUNT_COLUMNS = {
    "total_sales": "revenue",
    "cur_sales_stream": "total_revenue",
    "products_scd1": "price",
    "products_scd2": "price",
}
LOAD_FLOWS = {region: f"{region}_loads" for region in FLOWS}
QUERY_RESULTS_SCHEMA = (
    "run_no int, table_name string, row_count bigint, amount_sum decimal(38,6)"
)


def append_regional_loads(
    workspace: Workspace, source: str, region: str, loads: slice
) -> None:
    """Append the ``loads`` slice of a region's pending loads to ``total_sales``, one load per batch."""
    table = get_total_sales_table(workspace)
    flow_name = LOAD_FLOWS[region]
    table.require_only(*LOAD_FLOWS.values())
    feed = build_load_feed(workspace, source, f"sales_{region}", into=flow_name)
    build_append_flow(
        workspace, flow_name, feed, table, f"Sales from the {region}."
    ).follow(loads=feed.waiting()[loads])


def publish_streaming_tables(
    workspace: Workspace, source: str, namespace: str, loads: slice = slice(None)
) -> None:
    """Ingest a slice of each source's pending loads into the four tables, and register all tables in ``namespace``."""
    run_concurrently(
        workspace.flow_session,
        partial(update_product_tables, workspace, source, loads),
        partial(
            update_streaming_layers,
            workspace,
            source,
            get_markup_rate(workspace.spark),
            loads=loads,
        ),
        *(
            partial(append_regional_loads, workspace, source, region, loads)
            for region in LOAD_FLOWS
        ),
    )
    workspace.list_in_catalog(namespace)


def streaming_tables_by_name(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Publish four streaming tables to the catalog, and query their counts and totals with SQL from another session.

    The query runs before and after the latest load of each source is ingested. If ``namespace`` is omitted, its
    name is derived from the target.
    """
    workspace = Workspace(spark, target)
    reader_session = spark.newSession()
    namespace = (
        namespace or f"millrace_{uuid.uuid5(uuid.NAMESPACE_URL, workspace.target).hex}"
    )
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {text_literal(f'{workspace.target}/namespace')}"
    )
    results_log = workspace.log(
        "catalog_answers",
        "What another session found in the published tables.",
        QUERY_RESULTS_SCHEMA,
    )
    for loads in (slice(-1), slice(None)):
        publish_streaming_tables(workspace, source, namespace, loads)
        run_no = max((row["run_no"] for row in results_log.last_entry()), default=0) + 1
        query = " UNION ALL ".join(
            f"""SELECT {run_no} AS run_no, '{name}' AS table_name, count(*) AS row_count,
                coalesce(sum({amount_column}), 0) AS amount_sum FROM {namespace}.{name}"""
            for name, amount_column in AMOUNT_COLUMNS.items()
        )
        results_log.record(
            f"run-{run_no:09d}",
            [row.asDict() for row in reader_session.sql(query).collect()],
        )
    return cast_amounts_to_double(results_log.read(), "amount_sum")
