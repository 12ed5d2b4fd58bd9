"""Flows that write to append-only tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.columns import FIRST_HOUR, LOAD_NO
from millrace.operators.lookup import prefilter_by_keys, prefilter_by_range
from millrace.operators.ranking import first_row_per_key
from millrace.sinks.append import AppendTable, append_routed
from millrace.sinks.inferred import InferredTable
from millrace.sinks.table import Batch
from millrace.sinks.workspace import Workspace
from millrace.streaming.flow import Flow, Source

FLOW_PROPERTY_PREFIX = "flow."


def build_append_flow(
    workspace: Workspace,
    name: str,
    source: Source,
    table: AppendTable,
    comment: str = "",
) -> Flow:
    """Build a flow that appends every row of ``source`` to ``table``, storing ``comment`` as a table property."""
    table.create(source.schema, **{FLOW_PROPERTY_PREFIX + name: comment})
    return Flow(workspace.progress(table.name, name), source, table.append)


def build_routing_flow(
    workspace: Workspace,
    name: str,
    source: DataFrame,
    route_column: str,
    tables: Sequence[AppendTable],
) -> Flow:
    """Build a flow that appends each row to the table in ``tables`` named by its ``route_column`` value.

    The tables must already exist, and each exposes only the columns in its own schema.
    """
    return Flow(
        workspace.progress(name),
        source,
        lambda rows, batch: append_routed(rows, route_column, tables, batch),
    )


def build_schema_inference_flow(
    workspace: Workspace, lines_df: DataFrame, column: str, table: InferredTable
) -> Flow:
    """Build a flow that appends the JSON objects in ``column`` to ``table``, adding and widening columns as needed."""
    return Flow(
        workspace.progress(table.name),
        lines_df,
        lambda rows, batch: table.add(rows, column, batch.number),
    )


def append_unseen(
    table: AppendTable, keys: Sequence[str], rows: DataFrame, batch: Batch
) -> DataFrame:
    """Append the earliest row for each key not already in ``table``, and return the appended rows as stored.

    Duplicates can arrive arbitrarily late, so no watermark can bound the deduplication state. The table itself serves
    as that state: only its key columns are read, which avoids a second copy of all keys in a state store. It should
    be sorted by an integer key, or by ``_first_hour`` if that column is present and identical across duplicates, so
    that files and pages outside the batch's range are skipped. Keys must not be null.
    """
    if not table.holds(batch):
        keys = list(keys)
        deduped_df = (
            first_row_per_key(rows, keys, [LOAD_NO])
            if LOAD_NO in rows.columns
            else rows.dropDuplicates(keys)
        )
        existing_df = table.create(rows.schema).read()
        if FIRST_HOUR in rows.columns:
            existing_df = prefilter_by_range(
                existing_df, FIRST_HOUR, FIRST_HOUR, rows.select(FIRST_HOUR)
            )
        table.append(
            deduped_df.join(
                prefilter_by_keys(existing_df.select(keys), rows.select(keys)),
                keys,
                "left_anti",
            ),
            batch,
        )
    return table.read([batch])
