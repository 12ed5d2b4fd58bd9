"""Tracks the discovered files of a source table and the loads they contain."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import DataFrame

from millrace.columns import LOAD_NO
from millrace.folder import Folder

SCAN_COLUMN = "look"
MANIFEST_FILE = "_finds.json"
FILE_PATH = "_metadata.file_path"
FILE_FINGERPRINT = (
    f"xxhash64({FILE_PATH}, _metadata.file_size, _metadata.file_modification_time)"
)


class ManifestEntry(NamedTuple):
    """The row count for one load in one file. ``stamp`` is a fingerprint that changes when the file is rewritten."""

    path: str
    stamp: int
    load: int
    rows: int


class SourceChangedError(RuntimeError):
    """A source file was rewritten with a different row count for a load already ingested from it."""


class FileInventory:
    """Records a manifest in a ``look=<scan_id>`` directory for each scan of ``table`` that discovers new files.

    Progress is tracked by file rather than by load number, so the remainder of a partial load and late-arriving
    loads with lower numbers are discovered like any other data. All jobs on a target share a table's inventory.
    """

    def __init__(self, table: DataFrame, folder: Folder):
        self.table = table
        self.finds: dict[int, list[ManifestEntry]] = {}
        self._folder = folder

    def folder_of(self, scan_id: int) -> Folder:
        """Return the directory containing a scan's manifest and any data prepared for it."""
        return self._folder / f"{SCAN_COLUMN}={scan_id}"

    def update(self, prepare: Callable[[list[ManifestEntry], Folder], None]) -> None:
        """Scan for new files. Any data that ``prepare`` stages for them is committed along with the manifest."""
        while True:
            for scan_id in self._folder.numbers(SCAN_COLUMN)[len(self.finds) :]:
                self.finds[scan_id] = [
                    ManifestEntry(*row)
                    for row in self.folder_of(scan_id).read_json(MANIFEST_FILE)
                ]
            if not (new_entries := self._unseen()):
                return
            # Retry if a concurrent job commits a scan first, since the files it recorded are no longer new.
            with suppress(FileExistsError), self._folder.staging() as staging_dir:
                prepare(new_entries, staging_dir)
                staging_dir.write_json(MANIFEST_FILE, new_entries)
                staging_dir.publish_as(self.folder_of(len(self.finds)))
                self.finds[len(self.finds)] = new_entries
                return

    def rows_of(self, entries: list[ManifestEntry]) -> DataFrame:
        """Read the rows referenced by ``entries`` without opening any other files."""
        file_filter = _build_in_predicate(
            FILE_FINGERPRINT, (entry.stamp for entry in entries)
        )
        load_filter = _build_in_predicate(
            f"({FILE_FINGERPRINT} ^ CAST({LOAD_NO} AS BIGINT))",
            (entry.stamp ^ entry.load for entry in entries),
        )
        return self.table.filter(f"{file_filter} AND {load_filter}")

    def _unseen(self) -> list[ManifestEntry]:
        """Return the unrecorded entries from new and rewritten files.

        Reads only the load number column and collects one row per file and load.
        """
        known_entries = {
            (entry.path, entry.load): entry
            for entries in self.finds.values()
            for entry in entries
        }
        is_known = _build_in_predicate(
            FILE_FINGERPRINT, (entry.stamp for entry in known_entries.values())
        )
        files_df = self.table.filter(f"NOT {is_known}").selectExpr(
            f"{FILE_PATH} AS path", f"{FILE_FINGERPRINT} AS stamp", LOAD_NO
        )
        scanned_entries = sorted(
            ManifestEntry(*row)
            for row in files_df.groupBy(files_df.columns).count().collect()
        )
        for entry in scanned_entries:
            if known_entries.get((entry.path, entry.load), entry).rows != entry.rows:
                raise SourceChangedError(
                    f"load {entry.load} in {entry.path} has changed; it takes a full refresh"
                )
        return [
            entry
            for entry in scanned_entries
            if (entry.path, entry.load) not in known_entries
        ]


def _build_in_predicate(expression: str, values: Iterable[int]) -> str:
    literals = ", ".join(f"{value}L" for value in sorted(set(values)))
    return f"{expression} IN ({literals})" if literals else "false"
