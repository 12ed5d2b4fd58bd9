"""Shared table infrastructure: table definitions, additive schema evolution and batch directories."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any, ClassVar, NamedTuple, Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from millrace.columns import BATCH, METADATA_COLUMNS
from millrace.folder import Folder
from millrace.functions.sql import quoted, text_literal
from millrace.session import empty_dataframe

# Lookups read whole Parquet pages, so sorted files use a tenth of the default page row limit.
SORTED_PAGE_ROWS = 2000


class Batch(NamedTuple):
    """Identifies one micro-batch of a flow. A replayed batch has the same identity and the same rows."""

    flow: str
    number: int


class SchemaConflictError(ValueError):
    """An incoming column's type differs from the stored type. Changing a type requires a full refresh."""


def evolve_schema(stored_schema: StructType, incoming_schema: StructType) -> StructType:
    """Return ``stored_schema`` with any new columns from ``incoming_schema`` appended as nullable."""
    fields = {field.name.lower(): field for field in stored_schema}
    for field in incoming_schema.toNullable():
        stored_field = fields.setdefault(
            field.name.lower(), StructField(field.name, field.dataType)
        )
        if stored_field.dataType.simpleString() != field.dataType.simpleString():
            raise SchemaConflictError(
                f"{stored_field.simpleString()} is stored, but {field.simpleString()} arrived"
            )
    return StructType(list(fields.values()))


def write_parquet(
    df: DataFrame,
    folder: Folder,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> None:
    """Write ``df`` to a new directory. A later rename commits the write, so no ``_SUCCESS`` marker is needed."""
    writer = df.write
    if sort_by:
        writer = df.sortWithinPartitions(*partition_by, *sort_by).write
        writer.option("parquet.page.row.count.limit", SORTED_PAGE_ROWS)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.parquet(folder.path, partitionBy=list(partition_by) or None)


def build_parquet_query(folder: Folder, schema: StructType) -> str:
    """Build a SQL query that reads the Parquet files present under ``folder`` at execution time."""
    relation = f"parquet.{quoted(folder.qualified_path)} WITH (mergeSchema 'true')"
    try:
        file_cols = {
            name.lower()
            for name in folder.spark.sql(f"SELECT * FROM {relation}").columns
        }
    except AnalysisException:
        relation, file_cols = "range(0)", set()

    def build_select_expr(field: StructField) -> str:
        name = quoted(field.name)
        if field.name.lower() in file_cols and field.name not in METADATA_COLUMNS:
            return name
        return f"CAST({name if field.name.lower() in file_cols else 'NULL'} AS {field.dataType.simpleString()}) AS {name}"

    return f"SELECT {', '.join(map(build_select_expr, schema))} FROM {relation}"


def with_batch_column(schema: StructType) -> StructType:
    """Return ``schema`` with the batch ID column appended."""
    return StructType([*schema, StructField(BATCH, LongType())])


class BatchDirectories:
    """A series of immutable Parquet directories named ``_batch=<batch_id>``. Each file is sorted by ``sort_by``."""

    def __init__(
        self,
        folder: Folder,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.folder = folder
        self.partition_by = partition_by
        self.sort_by = sort_by

    def __getitem__(self, batch_id: int) -> Folder:
        return self.folder / f"{BATCH}={batch_id}"

    def __contains__(self, batch_id: int) -> bool:
        return self[batch_id].exists()

    def numbers(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self.folder.numbers(BATCH)

    @contextmanager
    def staging(self, df: DataFrame, batch_id: int) -> Iterator[Folder]:
        """Write ``df`` to a staging directory, then commit it as one batch unless the ``with`` block raises."""
        with self.folder.staging() as staging_dir:
            write_parquet(df, staging_dir, self.partition_by, self.sort_by)
            yield staging_dir
            staging_dir.publish_as(self[batch_id])

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Commit ``df`` as one batch. Replaying a committed batch is a no-op."""
        if batch_id not in self:
            with self.staging(df, batch_id):
                pass

    def scan(
        self, batch_ids: Iterable[int], schema: StructType, partition: str | None = None
    ) -> DataFrame:
        """Read the given batches, or one ``partition`` of each, with the batch ID in the ``_batch`` column."""
        folders = [self[batch_id] for batch_id in batch_ids]
        if partition:
            folders = [
                folder / partition
                for folder in folders
                if (folder / partition).exists()
            ]
        paths = [folder.path for folder in folders]
        if not paths:
            return empty_dataframe(self.folder.spark, with_batch_column(schema))
        return (
            self.folder.spark.read.schema(with_batch_column(schema))
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )


class Table(ABC):
    """Base class for a dataset with a name, a comment and its own directory.

    Each definition change is written as a small revision file, and revisions are merged on read. Concurrent
    writers can therefore add different columns without locking.
    """

    kind: ClassVar[str]

    def __init__(self, folder: Folder, comment: str = ""):
        self.folder = folder
        self.spark = folder.spark
        self.name = folder.name
        self._declared: dict[str, Any] = {"kind": self.kind}
        if comment:
            self._declared["comment"] = comment

    def create(self, schema: StructType, **properties: Any) -> Self:
        """Create an empty table if none exists, add any missing columns, and set the given properties."""
        current = self.definition()
        if current.get("kind", self.kind) != self.kind:
            raise ValueError(
                f"{self.name} is already another job's {current['kind']}; use another target"
            )
        desired = {
            **self._declared,
            **properties,
            "schema": evolve_schema(current["schema"], schema),
        }
        if any(current.get(key) != value for key, value in desired.items()):
            revisions_dir = self.folder / "_definition"
            file_name = f"{len(revisions_dir.names()):06d}-{uuid.uuid4().hex}.json"
            revisions_dir.write_json(
                file_name, {**desired, "schema": desired["schema"].jsonValue()}
            )
        return self

    def definition(self) -> dict[str, Any]:
        """Return the stored kind, comment, schema and other properties."""
        return read_definition(self.folder)

    def schema(self) -> StructType:
        """Return the stored schema, including metadata columns hidden from readers."""
        return self.definition()["schema"]

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table's current contents. Later writes don't affect the returned DataFrame."""

    def register(self) -> None:
        """Register the table's current contents as a temporary view with the same name."""
        self.read().createOrReplaceTempView(self.name)

    def query(self) -> str | None:
        """Return SQL that reads the table from any session, or ``None`` if this table type doesn't support it."""
        return None

    def list_in_catalog(self, namespace: str) -> None:
        """Create a catalog view with the table's name and comment, so sessions without this library can query it.

        The view is replaced atomically, so readers never see a partial refresh.
        """
        if query := self.query():
            comment = text_literal(self.definition().get("comment", ""))
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {namespace}.{self.name} COMMENT {comment} AS {query}"
            )


def read_definition(folder: Folder) -> dict[str, Any]:
    """Merge all revisions of a table definition. Columns accumulate, and later properties override earlier ones."""
    revisions_dir = folder / "_definition"
    definition: dict[str, Any] = {"schema": StructType()}
    for file_name in revisions_dir.names():
        revision = revisions_dir.read_json(file_name)
        schema = evolve_schema(
            definition["schema"], StructType.fromJson(revision["schema"])
        )
        definition.update(revision, schema=schema)
    return definition
