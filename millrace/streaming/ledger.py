"""An audit log of what each scheduled run appended to a table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame

from millrace.operators.tally import ObservedMetrics, load_number_sql
from millrace.sinks.append import AppendTable
from millrace.sinks.table import Batch
from millrace.sinks.workspace import Workspace
from millrace.streaming.appends import build_append_flow
from millrace.streaming.flow import Source, run_flows_concurrently

RECEIPT_FILE = "_receipt.json"
LEDGER_SCHEMA = (
    "run_no int, flow_name string, load_no int, appended_rows bigint, appended_amount decimal(38,6), "
    "table_rows bigint, last_batches map<string,bigint>"
)
INITIAL_RUN_STATE = {"run_no": 0, "table_rows": 0, "last_batches": {}}


class RunLedger:
    """Stores a metrics file with each batch and aggregates the new batches' metrics into one log entry per run.

    This requires no table scan. Batches from an interrupted run are attributed to the next run.
    """

    def __init__(self, workspace: Workspace, table: AppendTable, amount: str):
        self._workspace = workspace
        self._table = table
        self._amount = amount
        self.log = workspace.log(
            f"{table.name}_runs",
            f"What each run appended to {table.name}.",
            LEDGER_SCHEMA,
        )

    def run(self, **sources: Source) -> None:
        """Run a flow for each named source from its checkpoint, and log one row per flow."""
        flows = [
            build_append_flow(self._workspace, name, source, self._table)
            for name, source in sources.items()
        ]
        run_flows_concurrently(*(replace(flow, sink=self._append) for flow in flows))
        self._record(list(sources))

    def _append(self, df: DataFrame, batch: Batch) -> None:
        if self._table.holds(batch):
            return
        agg_exprs = {
            "rows": "count(*)",
            "amount": f"coalesce(sum({self._amount}), 0)",
            "load": f"max({load_number_sql(df)})",
        }
        metrics = ObservedMetrics(df, agg_exprs)
        with self._table.staging(metrics.rows, batch) as staging_dir:
            staging_dir.write_json(RECEIPT_FILE, metrics.result())

    def _record(self, flow_names: Sequence[str]) -> None:
        previous_run = next(iter(self.log.last_entry()), INITIAL_RUN_STATE)
        last_batches = previous_run["last_batches"]
        new_batches = {
            name: [
                n
                for n in self._table.batches(name).numbers()
                if n > last_batches.get(name, -1)
            ]
            for name in flow_names
        }
        flow_metrics = [
            self._add_up(name, batch_ids) for name, batch_ids in new_batches.items()
        ]
        run = {
            "run_no": previous_run["run_no"] + 1,
            "table_rows": previous_run["table_rows"]
            + sum(metrics["appended_rows"] for metrics in flow_metrics),
            "last_batches": last_batches
            | {
                name: batch_ids[-1]
                for name, batch_ids in new_batches.items()
                if batch_ids
            },
        }
        self.log.record(
            f"run-{run['run_no']:09d}", [run | metrics for metrics in flow_metrics]
        )

    def _add_up(self, flow_name: str, batch_ids: Sequence[int]) -> dict[str, Any]:
        batch_metrics = [
            self._table.batches(flow_name)[batch_id].read_json(RECEIPT_FILE)
            for batch_id in batch_ids
        ]
        return {
            "flow_name": flow_name,
            "load_no": max(
                (
                    metrics["load"]
                    for metrics in batch_metrics
                    if metrics["load"] is not None
                ),
                default=None,
            ),
            "appended_rows": sum(metrics["rows"] for metrics in batch_metrics),
            "appended_amount": sum(
                Decimal(metrics["amount"]) for metrics in batch_metrics
            ),
        }
