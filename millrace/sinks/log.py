"""Metrics logs that store a few rows per batch and can be queried with SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from millrace.session import empty_dataframe
from millrace.sinks.table import Table


class JsonLog(Table):
    """Stores each entry as one small JSON file, so writes are idempotent and need no Spark job."""

    kind = "log"

    def record(self, entry_name: str, rows: Sequence[Mapping[str, Any]]) -> None:
        """Write ``rows`` under ``entry_name``, unless that entry already exists."""
        (self.folder / "entries").write_json(f"{entry_name}.json", list(rows))

    def holds(self, entry_name: str) -> bool:
        """Return whether the named entry exists."""
        return (self.folder / "entries" / f"{entry_name}.json").exists()

    def entry(self, entry_name: str) -> list[dict[str, Any]]:
        """Return the rows of the named entry."""
        return (self.folder / "entries").read_json(f"{entry_name}.json")

    def last_entry(self) -> list[dict[str, Any]]:
        """Return the rows of the entry whose name sorts last, or an empty list if the log is empty."""
        entries_dir = self.folder / "entries"
        names = entries_dir.names()
        return entries_dir.read_json(names[-1]) if names else []

    def read(self) -> DataFrame:
        entries_dir = self.folder / "entries"
        paths = [(entries_dir / name).path for name in entries_dir.names()]
        return (
            self.spark.read.schema(self.schema()).json(paths)
            if paths
            else empty_dataframe(self.spark, self.schema())
        )
