"""Incremental reads of tables populated by numbered loads, in arrival order."""

from __future__ import annotations

import copy
import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple, Protocol, Self
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from millrace.columns import LOAD_NO
from millrace.folder import Folder
from millrace.functions.sql import quoted
from millrace.session import empty_dataframe
from millrace.sources.inventory import ManifestEntry, FileInventory
from millrace.sources.tables import file_stream_reader

SPLIT_COLUMN = "_split"
# Matches the partition directories and file name that follow a table's base path.
PARTITION_SUFFIX_PATTERN = re.compile(r"(/[^/]+=[^/]*)*/[^/]+$")
GLOB_METACHAR_PATTERN = re.compile(r"[\\{}\[\]*?]")


def get_load_numbers(df: DataFrame) -> list[int]:
    """Return a table's distinct load numbers in ascending order."""
    return sorted(row[LOAD_NO] for row in df.select(LOAD_NO).distinct().collect())


def get_latest_load(df: DataFrame) -> int | None:
    """Return a table's highest load number, or None if the table is empty."""
    return df.agg(F.max(LOAD_NO)).first()[0]


class PendingLoads(Protocol):
    """A backlog of loads awaiting delivery to a flow."""

    def waiting(self) -> list[int]:
        """Return the load numbers that have undelivered rows, in ascending order."""

    def deliver(self, loads: Sequence[int]) -> object:
        """Release the pending rows of ``loads`` as a single delivery."""

    def has_begun(self) -> bool:
        """Return whether anything has been delivered."""


class LoadChunk(NamedTuple):
    """Identifies the rows of one load discovered by one inventory scan of a table."""

    load: int
    look: int


class ChunkedSourceTable:
    """A source table, optionally projected to ``columns``, exposed as independently readable chunks.

    Single-load files are read in place. Multi-load files are split once for all jobs on the target, without a
    shuffle, so that no batch scans another batch's loads. If ``may_copy`` is false, or no file contains more than
    ``loads_in_place`` loads, they are also read in place, once per delivery.
    """

    def __init__(
        self,
        table: DataFrame,
        folder: Folder,
        columns: Sequence[str] = (),
        may_copy: bool = True,
        loads_in_place: int = 1,
    ):
        self.spark = table.sparkSession
        self._loads_in_place = loads_in_place
        self._schema = table.schema
        self._columns = list(map(quoted, columns or table.columns))
        self._inventory = FileInventory(table, folder)
        self._inventory.update(self._split if may_copy else lambda *_: None)
        self.pieces = {
            LoadChunk(entry.load, scan_no)
            for scan_no, entries in self._inventory.finds.items()
            for entry in entries
        }
        self._files: dict[LoadChunk, list[str]] = {}
        self._copies: dict[LoadChunk, str] = {}
        for scan_no, entries in self._inventory.finds.items():
            folder = self._inventory.folder_of(scan_no)
            split_paths = {
                LoadChunk(load, scan_no): (folder / f"{SPLIT_COLUMN}={load}").path
                for load in folder.numbers(SPLIT_COLUMN)
            }
            self._copies |= split_paths
            for entry in sorted(
                set(entries).difference(
                    _get_entries_to_split(entries) if split_paths else ()
                )
            ):
                self._files.setdefault(LoadChunk(entry.load, scan_no), []).append(
                    unquote(entry.path)
                )

    def read(self, chunks: Sequence[LoadChunk]) -> DataFrame:
        """Read ``chunks``, opening only the files that contain them, and each file only once."""
        split_paths = [self._copies[chunk] for chunk in chunks if chunk in self._copies]
        dfs = (
            [self.spark.read.schema(self._schema).parquet(*split_paths)]
            if split_paths
            else []
        )
        dfs += [
            self._in_place(files, loads)
            for loads, files in self._files_by_loads(chunks).items()
        ]
        return reduce(
            DataFrame.union,
            (df.selectExpr(*self._columns) for df in dfs or [self._no_rows()]),
        )

    def _no_rows(self) -> DataFrame:
        return empty_dataframe(self.spark, self._schema)

    def _files_by_loads(
        self, chunks: Sequence[LoadChunk]
    ) -> dict[tuple[int, ...], list[str]]:
        """Group the unsplit source files of ``chunks`` by the loads to read from them."""
        loads_by_file = defaultdict(list)
        files_by_loads = defaultdict(list)
        for chunk in chunks:
            for file in self._files.get(chunk, ()):
                loads_by_file[file].append(chunk.load)
        for file, loads in loads_by_file.items():
            files_by_loads[tuple(loads)].append(file)
        return files_by_loads

    def _in_place(self, files: list[str], loads: Sequence[int]) -> DataFrame:
        reader = self.spark.read.schema(self._schema).option(
            "basePath", PARTITION_SUFFIX_PATTERN.sub("", files[0])
        )
        df = reader.parquet(
            *(GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", file) for file in files)
        )
        return df.filter(f"{LOAD_NO} IN ({', '.join(map(str, loads))})")

    def _split(self, entries: list[ManifestEntry], staging_dir: Folder) -> None:
        if _get_entries_to_split(entries, self._loads_in_place):
            to_split = _get_entries_to_split(entries)
            self._inventory.rows_of(to_split).withColumn(
                SPLIT_COLUMN, col(LOAD_NO)
            ).write.partitionBy(SPLIT_COLUMN).parquet(staging_dir.path)


class Delivery(NamedTuple):
    """Chunks delivered together, grouped by table. Deliveries are numbered from 0 in arrival order."""

    number: int
    pieces: list[list[LoadChunk]]

    @classmethod
    def from_json(cls, notification: list) -> Delivery:
        number, chunks = notification
        return cls(
            number,
            [[LoadChunk(*chunk) for chunk in table_chunks] for table_chunks in chunks],
        )

    @property
    def load(self) -> int:
        """The highest load number in this delivery."""
        return max(chunk.load for table_chunks in self.pieces for chunk in table_chunks)


class LoadFeed:
    """Delivers one or more tables in sync, one ``load_no`` at a time, for jobs that depend on load order.

    A delivery moves no data. It writes a small notification file listing its chunks to ``folder``, and a flow streams
    these notifications. Rows added to a table after their load was delivered stay pending until a later delivery.
    """

    def __init__(self, folder: Folder, *tables: ChunkedSourceTable):
        self.spark = tables[0].spark
        self._folder, self._tables = folder.make(), tables
        self._arrived = [
            Delivery.from_json(folder.read_json(name)) for name in folder.names()
        ]
        self._steps: list[Callable[[DataFrame], DataFrame]] = []

    def transform(self, step: Callable[[DataFrame], DataFrame]) -> Self:
        """Return a copy of this feed that applies the row-wise transformation ``step`` to every read."""
        transformed = copy.copy(self)
        transformed._steps = [*self._steps, step]
        return transformed

    @property
    def schema(self) -> StructType:
        """The schema of a single-table feed."""
        (df,) = self.empty()
        return df.schema

    def empty(self) -> list[DataFrame]:
        """Return an empty DataFrame per table, for deriving target schemas before the first load."""
        return self.read()

    def read(self, *deliveries: Delivery) -> list[DataFrame]:
        """Return the rows of ``deliveries`` as one DataFrame per table."""
        dfs = (
            table.read(
                [chunk for delivery in deliveries for chunk in delivery.pieces[index]]
            )
            for index, table in enumerate(self._tables)
        )
        return [reduce(lambda acc, step: step(acc), self._steps, df) for df in dfs]

    def arrived(self) -> list[Delivery]:
        """Return all deliveries so far, in order."""
        return list(self._arrived)

    def has_begun(self) -> bool:
        return bool(self._arrived)

    def waiting(self) -> list[int]:
        return sorted(
            {
                chunk.load
                for table_chunks in self._waiting_pieces()
                for chunk in table_chunks
            }
        )

    def deliver(self, loads: Sequence[int]) -> None:
        chunks = [
            sorted(chunk for chunk in table_chunks if chunk.load in loads)
            for table_chunks in self._waiting_pieces()
        ]
        if any(chunks):
            delivery = Delivery(len(self._arrived), chunks)
            self._folder.write_json(f"{delivery.number:09d}.json", delivery)
            self._arrived.append(delivery)

    def deliveries(
        self, loads_at_once: int = 1, loads: Iterable[int] | None = None
    ) -> Iterator[Delivery]:
        """Lazily deliver the pending ``loads`` (all by default), yielding each delivery.

        On restart, the last delivery is replayed first because it may not have been fully processed.
        """
        yield from self._arrived[-1:]
        loads = self.waiting() if loads is None else sorted(loads)
        for start in range(0, len(loads), loads_at_once):
            self.deliver(loads[start : start + loads_at_once])
            yield self._arrived[-1]

    def notices(self) -> DataFrame:
        """Return the stream of delivery notifications."""
        return file_stream_reader(self.spark).text(self._folder.path)

    def announced(self, notifications_df: DataFrame) -> list[Delivery]:
        """Parse a micro-batch of notifications into deliveries, in order."""
        return sorted(
            Delivery.from_json(json.loads(line))
            for (line,) in notifications_df.collect()
        )

    def _waiting_pieces(self) -> Iterator[set[LoadChunk]]:
        for index, table in enumerate(self._tables):
            yield table.pieces.difference(
                *(delivery.pieces[index] for delivery in self._arrived)
            )


def _get_entries_to_split(
    entries: list[ManifestEntry], max_loads: int = 1
) -> list[ManifestEntry]:
    """Return the manifest entries whose file contains more than ``max_loads`` loads or is not Parquet."""
    load_counts = Counter(entry.path for entry in entries)
    return [
        entry
        for entry in entries
        if load_counts[entry.path] > max_loads or not entry.path.endswith(".parquet")
    ]
