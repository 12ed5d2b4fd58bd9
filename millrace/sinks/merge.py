"""Keyed merge-on-read tables whose write cost scales with batch size rather than table size."""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame

from millrace.columns import BATCH, METADATA_COLUMNS, CLOSED, DELETED
from millrace.folder import Folder
from millrace.functions.sql import join_identifiers
from millrace.operators.lookup import prefilter_by_keys
from millrace.operators.merging import MERGE_RULES, MergeRule
from millrace.operators.ranking import top_row_per_key
from millrace.sinks.table import (
    BatchDirectories,
    Table,
    build_parquet_query,
    with_batch_column,
    read_definition,
)

# Pending batch counts at which a running flow considers compaction and forces it, respectively.
MIN_PARTS_TO_COMPACT = 10
MAX_PARTS_TO_READ = 200

OPEN_ROWS_PARTITION = f"{CLOSED}=false"
# A key can have one open row per batch since the last compaction, so each key in a batch may match this many bytes.
OPEN_BYTES_PER_KEY = 32 * MIN_PARTS_TO_COMPACT


class MergeTable(Table):
    """A merge-on-read table: a snapshot plus subsequent change batches, merged according to ``rule``.

    Parquet files are immutable, and rewriting the table for every batch would make a small batch as expensive as
    a full load, so an upsert writes only the batch's rows. Changes are compacted into a new snapshot once they
    reach half the size of the previous one, which bounds both read and write amplification.
    Each table must be written by a single flow with increasing batch IDs.
    """

    kind = "keyed table"

    def __init__(
        self,
        folder: Folder,
        comment: str = "",
        rule: MergeRule | None = None,
        sort_by: Sequence[str] = (),
    ):
        super().__init__(folder, comment)
        if rule is None:
            definition = read_definition(folder)
            rule_name, rule_kwargs = json.loads(definition["rule"])
            rule = MERGE_RULES[rule_name](**rule_kwargs)
            sort_by = definition.get("sort_by", ())
        self.rule = rule
        self._declared["rule"] = json.dumps(
            [type(rule).__name__, dataclasses.asdict(rule)]
        )
        self._declared["sort_by"] = list(sort_by)
        self._changes = BatchDirectories(folder / "changes", rule.partition_by, sort_by)
        self._snapshots = BatchDirectories(
            folder / "snapshots", rule.partition_by, sort_by
        )

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return batch_id in self._changes

    def holds_any_after(self, batch_id: int) -> bool:
        """Return whether a batch with a higher ID has been committed."""
        return any(committed_id > batch_id for committed_id in self._changes.numbers())

    @contextmanager
    def staging(self, df: DataFrame, batch_id: int) -> Iterator[None]:
        """Stage a batch of changes, then commit it unless the ``with`` block raises."""
        with self._changes.staging(df, batch_id):
            yield
            self.create(df.schema)
        if self._compaction_is_due(MIN_PARTS_TO_COMPACT):
            self.compact()

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Atomically upsert a batch of changes. Replaying a committed batch is a no-op."""
        if not self.holds(batch_id):
            with self.staging(df, batch_id):
                pass

    def settle(self) -> Self:
        """Compact at the end of a run if the pending changes would be expensive to merge on every read."""
        if self.rule.shuffles_all_rows and self._compaction_is_due(min_parts=1):
            self.compact()
        return self

    def compact(self) -> None:
        """Merge all pending changes into a snapshot that can be read with a plain scan."""
        _, pending_ids = self._live_parts()
        if pending_ids:
            self._snapshots.add(
                self.rule.merge(self.stored()).drop(BATCH), pending_ids[-1]
            )

    def read(
        self, through: int | None = None, needed: DataFrame | None = None
    ) -> DataFrame:
        """Return the visible rows as of batch ``through``, or the latest batch by default."""
        snapshot_ids, pending_ids = self._live_parts(through)
        df = self._scan(snapshot_ids, pending_ids, needed)
        return self.merged(df) if pending_ids else _select_visible_rows(df)

    def merged(self, stored_df: DataFrame) -> DataFrame:
        """Apply the merge rule to ``stored_df``, then drop deleted rows and metadata columns."""
        return _select_visible_rows(self.rule.merge(stored_df))

    def query(self) -> str:
        """Return SQL that merges the current snapshot with pending and future changes, using the current schema."""
        schema, (snapshot_ids, _) = self.schema(), self._live_parts()
        scan_sql = build_parquet_query(self._changes.folder, with_batch_column(schema))
        for batch_id in snapshot_ids:
            snapshot_sql = f"SELECT *, {batch_id} FROM ({build_parquet_query(self._snapshots[batch_id], schema)})"
            scan_sql = f"SELECT * FROM ({scan_sql}) WHERE {BATCH} > {batch_id} UNION ALL {snapshot_sql}"
        columns = join_identifiers(
            name for name in schema.names if name not in METADATA_COLUMNS
        )
        not_deleted = f"NOT {DELETED}" if DELETED in schema.names else "true"
        return f"SELECT {columns} FROM ({self.rule.query(f'({scan_sql})')}) WHERE {not_deleted}"

    def stored(
        self, through: int | None = None, needed: DataFrame | None = None
    ) -> DataFrame:
        """Return the unmerged snapshot and change rows, including tombstones and metadata columns.

        A writer can pass its batch's key columns as ``needed``. Rows with other keys may then be filtered out
        before the subsequent shuffle.
        """
        return self._scan(*self._live_parts(through), needed)

    def changes(self, batch_id: int | None = None) -> DataFrame:
        """Return the rows written by the given batch, or by all batches if ``batch_id`` is omitted."""
        batch_ids = [
            committed_id
            for committed_id in self._changes.numbers()
            if batch_id in (None, committed_id)
        ]
        return self._changes.scan(batch_ids, self.schema())

    def _scan(
        self, snapshot_ids: list[int], pending_ids: list[int], needed: DataFrame | None
    ) -> DataFrame:
        schema = self.schema()
        df = self._changes.scan(pending_ids, schema)
        if snapshot_ids:
            df = df.unionByName(self._snapshots.scan(snapshot_ids, schema))
        return df if needed is None else prefilter_by_keys(df, needed)

    def _live_parts(self, through: int | None = None) -> tuple[list[int], list[int]]:
        """Return the ID of the latest snapshot, if any, and the IDs of the change batches after it."""
        snapshot_ids, change_ids = (
            [
                batch_id
                for batch_id in batch_dirs.numbers()
                if through is None or batch_id <= through
            ]
            for batch_dirs in (self._snapshots, self._changes)
        )
        return snapshot_ids[-1:], [
            n for n in change_ids if not snapshot_ids or n > snapshot_ids[-1]
        ]

    def _compaction_is_due(self, min_parts: int) -> bool:
        snapshot_ids, pending_ids = self._live_parts()
        return _should_compact(
            [self._snapshots[n] for n in snapshot_ids],
            [self._changes[n] for n in pending_ids],
            min_parts,
        )


class HistoryTable(MergeTable):
    """A keyed history table that supports looking up each key's open version without scanning closed versions.

    Open rows are compacted separately to one row per key, so the data read by each batch scales with the
    number of keys rather than the length of their history.
    """

    def __init__(
        self, folder: Folder, comment: str, rule: MergeRule, keys: Sequence[str]
    ):
        super().__init__(folder, comment, rule, sort_by=keys)
        self._keys = keys
        self._open = BatchDirectories(folder / "open", sort_by=keys)

    @contextmanager
    def staging(self, df: DataFrame, batch_id: int) -> Iterator[None]:
        with super().staging(df, batch_id):
            yield
        snapshot_ids, pending_ids = self._open_parts()
        pending_dirs = [self._changes[n] / OPEN_ROWS_PARTITION for n in pending_ids]
        if _should_compact(
            [self._open[n] for n in snapshot_ids], pending_dirs, MIN_PARTS_TO_COMPACT
        ):
            self._open.add(self.open_versions().drop(BATCH), batch_id)

    def once_open(self, needed: DataFrame | None = None) -> DataFrame:
        """Return each key's open version, plus some stale versions that later batches have closed.

        If ``needed`` is given, rows with other keys may be filtered out.
        """
        (snapshot_ids, pending_ids), schema = self._open_parts(), self.schema()
        df = self._changes.scan(pending_ids, schema, OPEN_ROWS_PARTITION)
        if snapshot_ids:
            df = df.unionByName(self._open.scan(snapshot_ids, schema))
        return (
            df if needed is None else prefilter_by_keys(df, needed, OPEN_BYTES_PER_KEY)
        )

    def open_versions(self, needed: DataFrame | None = None) -> DataFrame:
        """Return the rows from ``once_open``, deduplicated to the latest version per key."""
        return top_row_per_key(self.once_open(needed), self._keys, BATCH)

    def _open_parts(self) -> tuple[list[int], list[int]]:
        snapshot_ids = self._open.numbers()[-1:]
        return snapshot_ids, [
            n
            for n in self._changes.numbers()
            if not snapshot_ids or n > snapshot_ids[0]
        ]


def _select_visible_rows(df: DataFrame) -> DataFrame:
    return (df.filter(f"NOT {DELETED}") if DELETED in df.columns else df).drop(
        *METADATA_COLUMNS
    )


def _should_compact(
    snapshot_dirs: Sequence[Folder], pending_dirs: Sequence[Folder], min_parts: int
) -> bool:
    if len(pending_dirs) < min_parts:
        return False
    snapshot_bytes, pending_bytes = (
        sum(folder.size_in_bytes() for folder in dirs if folder.exists())
        for dirs in (snapshot_dirs, pending_dirs)
    )
    return 2 * pending_bytes >= snapshot_bytes or len(pending_dirs) >= MAX_PARTS_TO_READ
