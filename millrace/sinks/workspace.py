"""A job's target directory, which holds its tables, flow checkpoints and source file inventories."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from millrace.folder import Folder
from millrace.operators.merging import MergeRule
from millrace.session import fork_session, get_shared_dir
from millrace.sinks.append import AppendTable
from millrace.sinks.erasable import ErasableTable
from millrace.sinks.inferred import InferredTable
from millrace.sinks.log import JsonLog
from millrace.sinks.merge import HistoryTable, MergeTable
from millrace.sinks.table import Table, read_definition
from millrace.sinks.view import MaterializedView

TABLE_KINDS = {
    table.kind: table
    for table in (
        MaterializedView,
        AppendTable,
        MergeTable,
        ErasableTable,
        InferredTable,
        JsonLog,
    )
}

FLOW_SETTINGS = {
    # Accept JSON objects with duplicate keys, keeping the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Raw documents are stored alongside their typed columns, so variant shredding would be redundant.
    "spark.sql.variant.writeShredding.enabled": "false",
    # Avoid sorting by the partition columns when writing to only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Let each task hold a few years of daily sketches in memory without falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
}
# On a local filesystem, Spark's default checkpoint file manager spawns dozens of processes per batch.
LOCAL_FLOW_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def validate_name(name: str) -> str:
    """Return ``name`` if it is safe as both a directory name and a SQL identifier, or raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"a name is a letter followed by letters, digits and underscores, not {name!r}"
        )
    return name


class Workspace:
    """Provides access to the tables under ``target``. Rerunning a job with the same target resumes it.

    Jobs can share a target. If none is given, the workspace uses a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, target: str | None = None):
        self.spark = spark
        self.target = target or f"{get_shared_dir(spark)}/millrace-{uuid.uuid4().hex}"
        self._root = Folder(spark, self.target)
        self._switches = self._root / "_refreshes"
        self._generations = [
            self._root / self._switches.read_json(name)
            for name in self._switches.names()
        ]

    @cached_property
    def flow_session(self) -> SparkSession:
        """The session for this run's streams. Its temporary views and config are isolated from other runs."""
        return fork_session(
            self.spark,
            FLOW_SETTINGS | (LOCAL_FLOW_SETTINGS if self._root.is_local else {}),
        )

    def view(self, name: str, comment: str) -> MaterializedView:
        """Return a materialized view that is overwritten on each refresh."""
        return MaterializedView(self._find("tables", name), comment)

    def append_table(
        self, name: str, comment: str, sort_by: Sequence[str] = ()
    ) -> AppendTable:
        """Return a streaming table that any number of flows can append to."""
        return AppendTable(self._find("tables", name), comment, sort_by)

    def merge_table(
        self, name: str, comment: str, rule: MergeRule, sort_by: Sequence[str] = ()
    ) -> MergeTable:
        """Return a keyed table that uses ``rule`` to merge each key's rows across batches."""
        return MergeTable(self._find("tables", name), comment, rule, sort_by)

    def history_table(
        self, name: str, comment: str, rule: MergeRule, keys: Sequence[str]
    ) -> HistoryTable:
        """Return a keyed table that stores the version history of each record identified by ``keys``."""
        return HistoryTable(self._find("tables", name), comment, rule, keys)

    def erasable_table(self, name: str, comment: str) -> ErasableTable:
        """Return a copy-on-write table that applies changes by rewriting its data files."""
        return ErasableTable(self._find("tables", name), comment)

    def inferred_table(self, name: str, comment: str) -> InferredTable:
        """Return a table of JSON documents whose schema is inferred from the data."""
        return InferredTable(self._find("tables", name), comment).create(StructType())

    def log(self, name: str, comment: str, schema_ddl: str) -> JsonLog:
        """Return a log table with the given DDL schema, for a few rows of metrics per batch or run."""
        return JsonLog(self._find("tables", name), comment).create(
            StructType.fromDDL(schema_ddl)
        )

    def progress(self, consumer: str, flow: str | None = None) -> Folder:
        """Return the checkpoint directory of the flow writing to ``consumer``. Pass ``flow`` if there are several."""
        return self._find("progress", consumer) / validate_name(flow or consumer)

    def deliveries(self, consumer: str) -> Folder:
        """Return the directory that tracks deliveries to ``consumer``. Each consumer advances independently."""
        return self._find("deliveries", consumer)

    def inventory(self, consumer: str, source: str) -> Folder:
        """Return the file inventory directory for ``source``, shared by consumers rebuilt in the same full refresh."""
        base_dir = self._home(
            f"deliveries/{validate_name(consumer)}", f"progress/{consumer}"
        )
        return base_dir / "sources" / validate_name(source)

    def tables(self) -> dict[str, Table]:
        """Return all stored tables, keyed by name, for readers that did not run the job."""
        names = {
            name
            for folder in (self._root, *self._generations)
            for name in (folder / "tables").names()
        }
        folders = [self._find("tables", name) for name in sorted(names)]
        kinds = [read_definition(folder).get("kind") for folder in folders]
        return {
            folder.name: TABLE_KINDS[kind](folder)
            for folder, kind in zip(folders, kinds)
            if kind
        }

    def list_in_catalog(self, namespace: str) -> None:
        """Expose materialized views, streaming tables and keyed tables to other sessions as ``<namespace>.<name>``."""
        for table in self.tables().values():
            table.list_in_catalog(namespace)

    @contextmanager
    def full_refresh(self) -> Iterator[Workspace]:
        """Yield an empty workspace whose contents replace same-named objects here when the ``with`` block succeeds.

        This resets tables, checkpoints and streaming state together without affecting other jobs' tables. Readers
        see the old tables until the cutover, which is skipped if the block raises.
        """
        generation = self._root / f"generation-{uuid.uuid4().hex}"
        yield Workspace(self.spark, generation.path)
        self._switches.write_json(
            f"{len(self._switches.names()):06d}-{generation.name}.json", generation.name
        )
        self._generations.append(generation)

    def _find(self, kind: str, name: str) -> Folder:
        """Resolve ``<kind>/<name>`` in the latest generation that contains it, falling back to the target root."""
        relative_path = f"{kind}/{validate_name(name)}"
        return self._home(relative_path) / relative_path

    def _home(self, *paths: str) -> Folder:
        """Return the latest full-refresh generation containing any of the relative ``paths``, or the target root."""
        newest_first = reversed(self._generations)
        return next(
            (
                folder
                for folder in newest_first
                if any((folder / path).exists() for path in paths)
            ),
            self._root,
        )
