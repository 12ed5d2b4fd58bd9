"""Incrementally maintained streaming aggregates."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from millrace.columns import DELETED, LOAD_NO
from millrace.operators.expectations import Rule
from millrace.operators.merging import Accumulate, KeepNewest
from millrace.operators.tally import load_number_sql
from millrace.session import fork_session, get_shuffle_partitions
from millrace.sinks.append import AppendTable
from millrace.sinks.checked import QualityGate
from millrace.sinks.table import Batch
from millrace.sinks.workspace import Workspace
from millrace.streaming.flow import Flow

SHUFFLE_PARTITIONS_PER_SMALL_STATE = 8
MIN_STATE_PARTITIONS = 2


class RunningTotals:
    """Streams an append-only table and maintains ``aggregate`` over all its rows in a keyed table.

    Totals are kept in Spark's state store without a watermark, so late rows are never dropped. Each batch upserts the
    groups it changed. Every state partition writes a file per batch; ``few_groups`` reduces the partition count for
    low-cardinality keys such as days, where partial aggregation leaves only one row per group and task to shuffle.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        comment: str,
        source: AppendTable,
        keys: Sequence[str],
        aggregate: Callable[[DataFrame], DataFrame],
        few_groups: bool = False,
    ):
        session = workspace.flow_session
        if few_groups:
            num_partitions = max(
                get_shuffle_partitions(session) // SHUFFLE_PARTITIONS_PER_SMALL_STATE,
                MIN_STATE_PARTITIONS,
            )
            session = fork_session(
                session, {"spark.sql.shuffle.partitions": str(num_partitions)}
            )
        totals_df = aggregate(source.stream(session))
        self.table = workspace.merge_table(name, comment, KeepNewest(keys)).create(
            totals_df.schema
        )
        self.flow = Flow(
            workspace.progress(name), totals_df, self._store, output_mode="update"
        )

    def _store(self, updated_df: DataFrame, batch: Batch) -> None:
        if self.table.holds(batch.number):
            # Spark only commits a batch's state when its rows are computed, so a replayed batch must still be evaluated.
            updated_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(updated_df, batch.number)


class ValidatedTotals:
    """Running totals that are validated against data quality rules before each update becomes visible.

    A total dropped by a rule is hidden, but keeps accumulating and reappears once it passes. ``increments_df`` defines
    the input schema of ``add``: the keys and measures of ``totals``, and optionally ``load_no``.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        comment: str,
        increments_df: DataFrame,
        totals: Accumulate,
        rules: Sequence[Rule],
    ):
        self._totals, self._rules = totals, rules
        self.gate = QualityGate(workspace)
        schema = increments_df.select(
            *totals.keys, *totals.measures, lit(False).alias(DELETED)
        ).schema
        self.table = workspace.merge_table(
            name, comment, KeepNewest(totals.keys), sort_by=totals.keys
        ).create(schema)

    def add(self, increments_df: DataFrame, batch: Batch) -> None:
        """Merge one batch into the totals of its groups. Replaying an already merged batch is a no-op."""
        keys = self._totals.keys
        measures = self._totals.measures
        existing_df = self.table.rule.merge(
            self.table.stored(needed=increments_df.select(*keys))
        ).select(*keys, *measures)
        incoming_df = increments_df.selectExpr(
            *keys,
            *measures,
            f"{load_number_sql(increments_df)} AS {LOAD_NO}",
            "true AS _changed",
        )
        combined_df = incoming_df.unionByName(existing_df, allowMissingColumns=True)
        updated_df = (
            Accumulate(keys, {**measures, LOAD_NO: "max", "_changed": "max"})
            .merge(combined_df)
            .filter("_changed")
        )
        self.gate.upsert(self.table, updated_df.drop("_changed"), self._rules, batch)
