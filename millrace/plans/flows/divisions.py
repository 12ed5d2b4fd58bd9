"""Create one streaming table for each division in the ``tables_list`` runtime setting."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from millrace.session import empty_dataframe
from millrace.settings import TABLES_LIST, Settings
from millrace.sinks.append import AppendTable
from millrace.sinks.workspace import Workspace
from millrace.sources.tables import read_table, stream_table
from millrace.streaming.appends import build_append_flow, build_routing_flow
from millrace.streaming.flow import run_flows_concurrently

TABLE_PREFIX = "table_"
UNASSIGNED = "unassigned"
COPY_FLOW = "division_copy"
ROUTING_FLOW = "division_router"


def copy_to_division_tables(
    workspace: Workspace, sales: DataFrame, settings: Settings
) -> list[AppendTable]:
    """Copy a stream to one table per division. Separate checkpoints let a new division backfill independently."""
    divisions = settings.names(TABLES_LIST)
    tables = [
        workspace.append_table(TABLE_PREFIX + name, f"All sales, copied for {name}.")
        for name in divisions
    ]
    for table in tables:
        table.require_only(COPY_FLOW)
    run_flows_concurrently(
        *(
            build_append_flow(
                workspace, COPY_FLOW, sales, table, "Copies the sales stream."
            )
            for table in tables
        )
    )
    return tables


def parameterized_division_tables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a full copy of the sales stream to each configured division's table."""
    workspace = Workspace(spark, target)
    sales = stream_table(workspace.flow_session, source, "sales_raw")
    tables = copy_to_division_tables(workspace, sales, Settings(spark, settings))
    return _union_with_table_name(
        {table.name: table.read() for table in tables}
        or {"": empty_dataframe(spark, sales.schema)}
    )


def division_routed_tables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Route sales to their store's division table, or to ``table_unassigned`` if no configured division matches."""
    workspace = Workspace(spark, target)
    divisions = Settings(spark, settings).names(TABLES_LIST)
    tables = [
        workspace.append_table(
            TABLE_PREFIX + name, f"Sales of the stores in division: {name}."
        )
        for name in dict.fromkeys([*divisions, UNASSIGNED])
    ]
    sales = stream_table(workspace.flow_session, source, "sales_raw")
    stores = (
        read_table(spark, source, "stores")
        .filter(col("division").isin(divisions))
        .select("store_id", "division")
    )
    table_name = concat(lit(TABLE_PREFIX), coalesce("division", lit(UNASSIGNED))).alias(
        "table_name"
    )
    routed_sales = sales.join(stores, "store_id", "left").select(
        *sales.columns, table_name
    )
    for table in tables:
        table.require_only(ROUTING_FLOW)
        table.create(sales.schema)
    build_routing_flow(
        workspace, ROUTING_FLOW, routed_sales, "table_name", tables
    ).run()
    return _union_with_table_name({table.name: table.read() for table in tables})


def _union_with_table_name(dfs_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a ``table_name`` column that identifies each row's source."""
    labelled_dfs = (
        df.select(lit(name).alias("table_name"), "*")
        for name, df in dfs_by_table.items()
    )
    return reduce(DataFrame.union, labelled_dfs)
