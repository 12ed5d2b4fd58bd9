"""Streaming sources for JSON log files in a landing directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, replace, when

from millrace.columns import LOAD_NO
from millrace.folder import Folder
from millrace.sources.inventory import SCAN_COLUMN, ManifestEntry, FileInventory
from millrace.sources.loads import LoadChunk
from millrace.sources.tables import bounded_file_stream_reader, file_stream_reader

BYTE_ORDER_MARK = "\ufeff"


def stream_lines(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Return a single-column stream of lines from the files that an external system moves into ``path``."""
    return (
        bounded_file_stream_reader(spark)
        .text(path, recursiveFileLookup=True)
        .toDF(column)
    )


class LandingFolder:
    """Publishes ``log`` load by load as text files, one line per row. Line breaks in values are replaced with spaces.

    Lines are staged once, and each load is published by a rename. All jobs on a target stream the same files.
    """

    def __init__(self, log: DataFrame, column: str, folder: Folder):
        self._spark = log.sparkSession
        self._column = column
        self._landed = (folder / "landed").make()
        self._inventory = FileInventory(log, folder)
        self._inventory.update(self._write_lines)
        scan_dirs = {
            scan_no: self._inventory.folder_of(scan_no)
            for scan_no in self._inventory.finds
        }
        self._waiting = {
            LoadChunk(load, n): scan_dir / f"{LOAD_NO}={load}"
            for n, scan_dir in scan_dirs.items()
            for load in scan_dir.numbers(LOAD_NO)
        }

    def waiting(self) -> list[int]:
        return sorted({chunk.load for chunk in self._waiting})

    def deliver(self, loads: Sequence[int]) -> None:
        for chunk in sorted(chunk for chunk in self._waiting if chunk.load in loads):
            self._waiting.pop(chunk).publish_as(
                self._landed / f"{LOAD_NO}={chunk.load}" / f"{SCAN_COLUMN}={chunk.look}"
            )

    def has_begun(self) -> bool:
        return bool(self._landed.names())

    def stream(self) -> DataFrame:
        """Return a file stream of lines and their load numbers that picks up each file once it is published."""
        reader = file_stream_reader(self._spark).schema(
            f"{self._column} string, {LOAD_NO} int, {SCAN_COLUMN} int"
        )
        return (
            reader.format("text").load(self._landed.path).select(LOAD_NO, self._column)
        )

    def _write_lines(self, entries: list[ManifestEntry], staging_dir: Folder) -> None:
        line = col(self._column)
        for line_break in "\r\n":
            line = replace(line, lit(line_break), lit(" "))
        # Readers strip a byte order mark at the start of a file. Prepend a blank line to preserve it.
        line = when(
            line.startswith(BYTE_ORDER_MARK), concat(lit("\n"), line)
        ).otherwise(line)
        self._inventory.rows_of(entries).select(
            LOAD_NO, line.alias(self._column)
        ).write.partitionBy(LOAD_NO).text(staging_dir.path)
