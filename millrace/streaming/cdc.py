"""Target tables for change data capture (CDC) streams.

Each class creates an empty table and provides an ``apply`` method to use as a flow's sink. A batch writes rows
only for the keys it contains.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from millrace.columns import (
    BATCH,
    METADATA_COLUMNS,
    DELETED,
    LOAD_NO,
    SEQUENCE,
    TIE_BREAKER,
)
from millrace.functions.sql import all_not_null, join_identifiers, named, quoted
from millrace.operators.changes import CHANGE_ORDER, ChangeSpec
from millrace.operators.merging import KeepNewest, MergeRule
from millrace.operators.ranking import top_row_per_key
from millrace.operators.tally import ObservedMetrics, load_number_sql
from millrace.sinks.merge import MergeTable
from millrace.sinks.table import Batch
from millrace.sinks.workspace import Workspace
from millrace.streaming.flow import Flow, Source

OUTCOMES_SCHEMA = (
    "batch_id bigint, load_no int, received_rows bigint, rejected_rows bigint, late_rows bigint, "
    "equal_rows bigint, repeated_rows bigint, applied_rows bigint, new_keys bigint"
)


class ChangeTarget(ABC):
    """A keyed table maintained from the ``changes`` stream. Each batch logs its row counts to ``outcomes``.

    All subclasses count received and rejected rows; only the SCD Type 2 target compares a batch with the stored rows
    and can report the other counts. New source columns are added to the table, and dropped ones are retained.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        comment: str,
        changes: Source,
        spec: ChangeSpec,
    ):
        self.spec = spec
        schema = changes.transform(
            lambda df: self._stored_form(spec.prepare(df))
        ).schema
        self.table = self._table(workspace, name, comment).create(schema)
        table_schema = self.table.schema()
        self._columns = table_schema.names
        self._lost_columns = {
            field.name: lit(None).cast(field.dataType)
            for field in table_schema
            if field.name not in schema.names
        }
        self.outcomes = workspace.log(
            f"{name}_outcomes",
            f"What became of the changes to {name}.",
            OUTCOMES_SCHEMA,
        )
        self.flow = Flow(workspace.progress(name), changes, self.apply)

    def apply(self, changes_df: DataFrame, batch: Batch) -> None:
        """Apply a batch of changes atomically. Replaying an already applied batch is a no-op."""
        if not self.table.holds(batch.number):
            self._apply(self._prepare(changes_df), batch.number)

    def read(self) -> DataFrame:
        """Return the reader-facing view of the table."""
        return self.table.read()

    def outcomes_of(self, batch_id: int) -> dict[str, int]:
        """Return the logged row counts of an applied batch."""
        return self.outcomes.entry(f"batch-{batch_id}")[0]

    def _prepare(self, changes_df: DataFrame) -> DataFrame:
        prepared_df = self.spec.prepare(
            changes_df, f"{load_number_sql(changes_df)} AS _load"
        )
        return (
            prepared_df.withColumns(self._lost_columns)
            if self._lost_columns
            else prepared_df
        )

    def _table(self, workspace: Workspace, name: str, comment: str) -> MergeTable:
        return workspace.merge_table(name, comment, self._rule())

    @abstractmethod
    def _rule(self) -> MergeRule:
        """Return the rule for merging a key's rows across batches."""

    def _stored_form(self, prepared_df: DataFrame) -> DataFrame:
        """Return the rows with the target table's storage schema."""
        return prepared_df

    @abstractmethod
    def _apply(self, prepared_df: DataFrame, batch_id: int) -> None:
        """Apply a batch's prepared changes to the table."""

    def _store(
        self,
        df: DataFrame,
        condition: str,
        batch_id: int,
        count_exprs: Mapping[str, str],
    ) -> None:
        """Upsert the rows matching ``condition`` and log the sums of ``count_exprs`` over all rows.

        Each row represents ``_rows`` input rows. Filtering is deferred until here because only metrics collected
        in a write's final stage stay exact when executor loss causes earlier stages to be recomputed.
        """
        count_exprs = {"received_rows": "_rows", **count_exprs}
        sum_exprs = {
            name: f"coalesce(sum({expr}), 0)" for name, expr in count_exprs.items()
        }
        metrics = ObservedMetrics(df, {"load_no": "max(_load)", **sum_exprs})
        output_df = metrics.rows.filter(condition).selectExpr(
            *map(quoted, self._columns)
        )
        with self.table.staging(output_df, batch_id):
            self.outcomes.record(
                f"batch-{batch_id}", [{"batch_id": batch_id, **metrics.result()}]
            )


class UpsertTarget(ChangeTarget):
    """A plain upsert: a batch's latest row for a key replaces the stored row, even if the stored row is newer.

    Only rows with a null key are rejected; a null sequence is treated as the oldest.
    """

    def _rule(self) -> MergeRule:
        return KeepNewest(self.spec.keys)

    def _usable(self) -> str:
        return all_not_null(self.spec.keys)

    def _apply(self, prepared_df: DataFrame, batch_id: int) -> None:
        measures = {
            "_rows": "count(*)",
            "_rejected": f"count_if(NOT ({self._usable()}))",
        }
        latest_df = top_row_per_key(prepared_df, self.spec.keys, CHANGE_ORDER, measures)
        self._store(latest_df, self._usable(), batch_id, {"rejected_rows": "_rejected"})


class Scd1Target(UpsertTarget):
    """A Type 1 slowly changing dimension: keeps each key's highest-sequence change, regardless of arrival order.

    Sequence values and delete tombstones are stored even when hidden from readers, so that a late change can neither
    overwrite a newer one nor restore a deleted key.
    """

    def _rule(self) -> KeepNewest:
        tie_breaker = f"{TIE_BREAKER}, " if self.spec.tie_break else ""
        return KeepNewest(self.spec.keys, f"struct({SEQUENCE}, {tie_breaker}-{BATCH})")

    def _usable(self) -> str:
        return self.spec.usable

    def transitions(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Return ``load_no`` and the ``before`` and ``after`` row images for each key in a batch, applied or not.

        An image is null if the key is absent at that point. The two are equal if the key's changes arrived too late.
        """
        keys = list(self.spec.keys)
        incoming_df = (
            self._prepare(changes_df)
            .filter(self.spec.usable)
            .withColumn(BATCH, lit(batch_id))
        )
        existing_df = self.table.stored(
            through=batch_id - 1, needed=incoming_df.select(*keys)
        )
        value_columns = join_identifiers(
            name for name in self._columns if name not in (*keys, *METADATA_COLUMNS)
        )
        image_expr = (
            f"max_by(IF({DELETED}, NULL, struct({value_columns})), {self._rule().rank})"
        )
        agg_exprs = {
            LOAD_NO: "max(_load)",
            "before": f"{image_expr} FILTER (WHERE {BATCH} < {batch_id})",
            "after": image_expr,
            BATCH: f"max({BATCH})",
        }
        images_df = (
            incoming_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(*named(agg_exprs))
        )
        return images_df.filter(col(BATCH) == batch_id).drop(BATCH)
