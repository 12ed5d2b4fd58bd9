"""Writes validated against data quality rules, with the results recorded in a quality log."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from millrace.columns import DELETED, LOAD_NO
from millrace.operators.expectations import Audit, ExpectationFailed, AuditResult, Rule
from millrace.sinks.append import AppendTable
from millrace.sinks.merge import MergeTable
from millrace.sinks.table import Batch
from millrace.sinks.view import MaterializedView
from millrace.sinks.workspace import Workspace

PUBLISHED = "published"
FAILED = "failed"

QUALITY_LOG_SCHEMA = (
    "dataset string, writer string, batch_id bigint, load_no int, rule_name string, policy string, "
    "passed bigint, failed bigint, written_rows bigint, outcome string"
)


class QualityGate:
    """Stages a write, logs one row per rule to ``quality_log``, and publishes unless a blocking rule fails.

    On failure, the staged data is discarded and ``ExpectationFailed`` is raised. The log's ``writer`` column
    identifies the flow that appended a batch, or the run that refreshed a view.
    """

    def __init__(self, workspace: Workspace):
        self.log = workspace.log(
            "quality_log",
            "Passed and failed rows per write and rule.",
            QUALITY_LOG_SCHEMA,
        )
        self._run = f"run_{uuid.uuid4().hex}"

    def publish(
        self,
        view: MaterializedView,
        df: DataFrame,
        rules: Sequence[Rule],
        then: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Filter ``df`` by ``rules``, apply the optional row-wise transformation ``then``, and overwrite ``view``."""
        audit = Audit(df, rules)
        version = view.next_version()
        with view.staging(then(audit.kept_rows) if then else audit.kept_rows, version):
            self._judge(
                view.name,
                Batch(self._run, version),
                audit.findings(),
                attempt=uuid.uuid4().hex,
            )
        return view.read(version)

    def appender(
        self, table: AppendTable, rules: Sequence[Rule]
    ) -> Callable[[DataFrame, Batch], None]:
        """Return a sink that filters each batch by ``rules`` and appends the result to ``table``."""

        def append_batch(df: DataFrame, batch: Batch) -> None:
            if not table.holds(batch):
                audit = Audit(df, rules)
                with table.staging(audit.kept_rows, batch):
                    self._judge(table.name, batch, audit.findings())

        return append_batch

    def guard(
        self,
        dataset: str,
        rules: Sequence[Rule],
        sink: Callable[[DataFrame, Batch], object],
    ) -> Callable[[DataFrame, Batch], None]:
        """Wrap any sink, such as a CDC target, so that it receives only the rows retained by ``rules``.

        Validation runs first and reads only the columns the rules need, so a batch that fails a blocking rule
        never reaches the sink.
        """

        def validate_and_write(df: DataFrame, batch: Batch) -> None:
            audit = Audit(df, rules)
            if not self.log.holds(_log_entry_name(dataset, batch, PUBLISHED)):
                audit.all_rows.select().write.format("noop").mode("append").save()
                self._judge(dataset, batch, audit.findings())
            sink(df.filter(audit.keeps), batch)

        return validate_and_write

    def upsert(
        self, table: MergeTable, df: DataFrame, rules: Sequence[Rule], batch: Batch
    ) -> None:
        """Upsert a batch into a keyed table. Rows dropped by ``rules`` are stored as soft deletes."""
        if not table.holds(batch.number):
            audit = Audit(df, rules)
            with table.staging(
                audit.all_rows.withColumn(DELETED, ~expr(audit.keeps)).drop(LOAD_NO),
                batch.number,
            ):
                self._judge(table.name, batch, audit.findings())

    def verdicts(
        self, dataset: str, batch: Batch, outcome: str = PUBLISHED
    ) -> list[dict[str, Any]]:
        """Return the per-rule results logged for the batch attempt with the given ``outcome``."""
        return self.log.entry(_log_entry_name(dataset, batch, outcome))

    def own_entries(self) -> DataFrame:
        """Return the log rows for the view refreshes attempted through this instance."""
        return self.log.read().filter(col("writer") == self._run)

    def _judge(
        self, dataset: str, batch: Batch, result: AuditResult, attempt: str = ""
    ) -> None:
        """Log the audit result once per batch, outcome and ``attempt``, and raise if a blocking rule failed."""
        outcome = FAILED if result.blocking else PUBLISHED
        summary = {
            "dataset": dataset,
            "writer": batch.flow,
            "batch_id": batch.number,
            "load_no": result.load,
            "written_rows": 0 if result.blocking else result.kept,
            "outcome": outcome,
        }
        rule_results = [
            {
                "rule_name": rule.name,
                "policy": rule.policy,
                "passed": result.received - failed,
                "failed": failed,
            }
            for rule, failed in result.failed.items()
        ]
        self.log.record(
            _log_entry_name(dataset, batch, outcome) + attempt,
            [summary | row for row in rule_results],
        )
        if result.blocking:
            raise ExpectationFailed(dataset, result)


def _log_entry_name(dataset: str, batch: Batch, outcome: str) -> str:
    return f"{dataset}-{batch.flow}-{batch.number}-{outcome}"
