"""Streaming tables: append-only targets that multiple flows can write to concurrently."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from millrace.folder import Folder
from millrace.session import empty_dataframe
from millrace.sinks.table import (
    Batch,
    BatchDirectories,
    Table,
    build_parquet_query,
    write_parquet,
)
from millrace.sources.tables import bounded_file_stream_reader

FLOW_COLUMN = "_flow"


class AppendTable(Table):
    """An append-only table that stores each batch in the directory ``rows/_flow=<name>/_batch=<number>``.

    Flows write to separate paths, so they cannot conflict, and a replayed batch is skipped if its directory exists.
    New columns in a batch are added to the schema and read as null for existing rows. For tables used in lookups,
    ``sort_by`` sets the sort order of the data files.
    """

    kind = "streaming table"

    def __init__(self, folder: Folder, comment: str = "", sort_by: Sequence[str] = ()):
        super().__init__(folder, comment)
        self._sort_by = sort_by

    def flows(self) -> list[str]:
        """Return the names of the flows that have written to the table."""
        return [
            name.removeprefix(f"{FLOW_COLUMN}=")
            for name in (self.folder / "rows").names()
        ]

    def require_only(self, *allowed_flows: str) -> None:
        """Raise if any other flow has written to the table, since flows with the same input would duplicate rows."""
        if unexpected_flows := [
            name for name in self.flows() if name not in allowed_flows
        ]:
            raise ValueError(
                f"{self.name} is already filled by another job's flow, {unexpected_flows[0]}; use another target"
            )

    def batches(self, flow: str) -> BatchDirectories:
        """Return the batch directories of one flow."""
        return BatchDirectories(
            self.folder / "rows" / f"{FLOW_COLUMN}={flow}", sort_by=self._sort_by
        )

    def appended(self) -> list[Batch]:
        """Return the committed batches of all flows."""
        return [
            Batch(flow, number)
            for flow in self.flows()
            for number in self.batches(flow).numbers()
        ]

    def holds(self, batch: Batch) -> bool:
        """Return whether the batch has been committed."""
        return batch.number in self.batches(batch.flow)

    @contextmanager
    def staging(self, df: DataFrame, batch: Batch) -> Iterator[Folder]:
        """Write a batch to a staging directory, then commit it unless the ``with`` block raises."""
        with self.batches(batch.flow).staging(df, batch.number) as staging_dir:
            yield staging_dir
            self.create(df.schema)

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Append a batch atomically, skipping it if an earlier attempt already committed it."""
        if not self.holds(batch):
            with self.staging(df, batch):
                pass

    def read(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Read the whole table, or only the given batches."""
        # Spark treats scans of the same paths as identical, so list batch paths explicitly to distinguish snapshots.
        paths = [
            self.batches(flow)[number].path
            for flow, number in (self.appended() if batches is None else batches)
        ]
        if not paths:
            return empty_dataframe(self.spark, self.schema())
        return self.spark.read.schema(self.schema()).parquet(*paths)

    def read_before(self, batch: Batch) -> DataFrame:
        """Read the rows that the same flow appended before ``batch``."""
        return self.read(
            [
                Batch(batch.flow, n)
                for n in self.batches(batch.flow).numbers()
                if n < batch.number
            ]
        )

    def query(self) -> str:
        """Return a SQL query over all batches, including future ones, using the current schema."""
        return build_parquet_query(self.folder / "rows", self.schema())

    def stream(self, spark: SparkSession | None = None) -> DataFrame:
        """Read the table as a stream for a downstream flow, optionally in a separately configured session."""
        reader = bounded_file_stream_reader(spark or self.spark).schema(self.schema())
        return reader.parquet(
            (self.folder / "rows").make().path, recursiveFileLookup=True
        )


def append_routed(
    df: DataFrame, route_column: str, tables: Sequence[AppendTable], batch: Batch
) -> None:
    """Append each row to the table named in its ``route_column``, in a single pass over ``df``.

    If interrupted between table commits, a replay appends only to the tables that are missing the batch.
    """
    pending_tables = [table for table in tables if not table.holds(batch)]
    if not pending_tables:
        return
    with pending_tables[0].folder.staging() as staging_dir:
        write_parquet(df, staging_dir, [route_column])
        unknown_partitions = set(staging_dir.names()) - {
            f"{route_column}={table.name}" for table in tables
        }
        if unknown_partitions:
            raise ValueError(
                f"rows are routed to no known table: {sorted(unknown_partitions)}"
            )
        for table in pending_tables:
            partition_dir = (staging_dir / f"{route_column}={table.name}").make()
            partition_dir.publish_as(table.batches(batch.flow)[batch.number])
