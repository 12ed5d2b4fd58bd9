"""CDC tables with schema evolution, for a change log whose exports add and drop columns."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace.plans.cdc.tables import VENDORS_SCD1, VENDORS_SCD2
from millrace.plans.retail import build_load_feed
from millrace.sinks.workspace import Workspace
from millrace.streaming.flow import Flow, fan_out


def vendor_tables(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain the vendor log, SCD1 and SCD2 tables, evolving their schemas as new files add columns.

    Columns are never dropped. A column missing from a row's source file is null and never filled from other rows.
    Returns the union of all three tables.
    """
    workspace = Workspace(spark, target)
    changes = build_load_feed(workspace, source, "vendors_raw", into="vendor_tables")
    log = workspace.append_table(
        "vendors_log", "Every delivered vendor change."
    ).create(changes.schema)
    scd1 = VENDORS_SCD1.open(workspace, changes)
    scd2 = VENDORS_SCD2.open(workspace, changes)
    Flow(
        workspace.progress("vendor_tables"),
        changes,
        fan_out(log.append, scd1.apply, scd2.apply),
    ).follow()
    tables = log, scd1.table, scd2.table
    labelled = (
        table.read().select(lit(table.name).alias("table_name"), "*")
        for table in tables
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled
    ).drop("updated_at")
