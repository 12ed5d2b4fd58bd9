"""Tables of JSON documents with schema inference and evolution."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from millrace.columns import LOAD_NO
from millrace.folder import Folder
from millrace.operators.inference import (
    Field,
    conform_to_schema,
    discover_fields,
    documents,
    table_schema,
    to_typed_rows,
)
from millrace.operators.tally import ObservedMetrics
from millrace.session import empty_dataframe
from millrace.sinks.table import BatchDirectories, Table

STATE_FILE = "_fields.json"


@dataclass(frozen=True)
class RefreshResult:
    """Schema changes and row counts for one batch. A field is retyped when it appears with a new JSON type."""

    added_fields: int
    retyped_fields: int
    full: bool
    processed_rows: int
    table_rows: int


class InferredTable(Table):
    """Stores each batch with the fields inferred so far, so data and schema are committed atomically.

    Earlier batches are not rewritten when a field is added or its type widens. Instead, widened fields are
    read from the raw documents stored alongside the typed columns.
    """

    kind = "inferred table"

    def __init__(self, folder: Folder, comment: str = ""):
        super().__init__(folder, comment)
        self._parts = BatchDirectories(folder / "rows")

    def add(
        self,
        df: DataFrame,
        json_col: str,
        batch_id: int,
        read_all: Callable[[], DataFrame] | None = None,
    ) -> RefreshResult:
        """Append the rows whose ``json_col`` is a JSON object. Replaying a committed batch returns its stored result.

        If a field is retyped and ``read_all`` is provided, the table is rebuilt from the full input it returns.
        If ``df`` has no ``load_no`` column, it defaults to the batch ID.
        """
        if batch_id in self._parts:
            return self._state(batch_id)[1]
        if LOAD_NO not in df.columns:
            df = df.withColumn(LOAD_NO, lit(batch_id).cast("int"))
        committed_ids = self._parts.numbers()
        known_fields, last_result = (
            self._state(committed_ids[-1]) if committed_ids else ({}, None)
        )
        fields = discover_fields(documents(df, json_col), known_fields)
        retyped_count = sum(
            fields[name].json_types != field.json_types
            for name, field in known_fields.items()
        )
        rebuild = retyped_count > 0 and read_all is not None
        metrics = ObservedMetrics(
            to_typed_rows(documents(read_all() if rebuild else df, json_col), fields),
            {"rows": "count(*)"},
        )
        with self._parts.staging(metrics.rows, batch_id) as staging_dir:
            row_count = metrics.result()["rows"]
            is_full_refresh = rebuild or last_result is None
            total_rows = (
                row_count if is_full_refresh else row_count + last_result.table_rows
            )
            result = RefreshResult(
                len(fields) - len(known_fields),
                retyped_count,
                is_full_refresh,
                row_count,
                total_rows,
            )
            staging_dir.write_json(
                STATE_FILE,
                {
                    "fields": [field.to_json() for field in fields.values()],
                    **asdict(result),
                },
            )
        return result

    def fields(self) -> Mapping[str, Field]:
        """Return the fields inferred so far, keyed by JSON name, in order of first appearance."""
        batch_ids = self._parts.numbers()
        return self._state(batch_ids[-1])[0] if batch_ids else {}

    def schema(self) -> StructType:
        return table_schema(self.fields())

    def read(self) -> DataFrame:
        batch_fields: dict[int, Mapping[str, Field]] = {}
        for batch_id in reversed(self._parts.numbers()):
            batch_fields[batch_id], result = self._state(batch_id)
            if result.full:
                break
        if not batch_fields:
            return empty_dataframe(self.spark, table_schema({}))
        current_fields = batch_fields[max(batch_fields)]
        dfs = (
            conform_to_schema(
                partial(self._parts.scan, list(batch_ids)),
                stored_schema,
                current_fields,
            )
            for stored_schema, batch_ids in itertools.groupby(
                batch_fields, key=lambda n: table_schema(batch_fields[n])
            )
        )
        return reduce(DataFrame.union, dfs)

    def _state(self, batch_id: int) -> tuple[dict[str, Field], RefreshResult]:
        state = self._parts[batch_id].read_json(STATE_FILE)
        fields = map(Field.from_json, state.pop("fields"))
        return {field.name: field for field in fields}, RefreshResult(**state)
