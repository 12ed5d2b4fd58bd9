"""Materialized views, which are overwritten on each refresh, and temporary views, which store no data."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.columns import BATCH
from millrace.folder import Folder
from millrace.session import empty_dataframe
from millrace.sinks.table import BatchDirectories, Table, build_parquet_query

SCHEMA_FILE = "_schema.json"
VIEW_COMMENT = "spark.millrace.viewComment."


def register_temp_view(name: str, df: DataFrame, comment: str = "") -> DataFrame:
    """Register a batch or streaming DataFrame as a temporary view and read it back by name.

    Spark inlines the view into queries that read it. It doesn't retain comments on temporary views, so the
    comment is stored in the session config.
    """
    spark = df.sparkSession
    df.createOrReplaceTempView(name)
    spark.conf.set(VIEW_COMMENT + name, comment)
    return (spark.readStream if df.isStreaming else spark.read).table(name)


def get_view_comments(spark: SparkSession) -> dict[str, str]:
    """Return the comments of the session's temporary views, keyed by view name."""
    return {
        key.removeprefix(VIEW_COMMENT): text
        for key, text in spark.conf.getAll.items()
        if key.startswith(VIEW_COMMENT)
    }


class MaterializedView(Table):
    """A versioned query result. Readers see the latest published version, which a failed run leaves in place.

    Each version has its own schema, so a refresh may drop columns or change their types.
    """

    kind = "materialized view"

    def __init__(self, folder: Folder, comment: str = ""):
        super().__init__(folder, comment)
        self.versions = BatchDirectories(folder / "versions")

    def next_version(self) -> int:
        """Return the version number following the latest published one."""
        return max(self.versions.numbers(), default=0) + 1

    @contextmanager
    def staging(self, df: DataFrame, version: int) -> Iterator[None]:
        """Stage a version, then publish it unless the ``with`` block raises."""
        with self.versions.staging(df, version) as staging_dir:
            yield
            staging_dir.write_json(SCHEMA_FILE, df.schema.jsonValue())
            self.create(StructType())

    def publish(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the view with ``df`` and return the stored result. Republishing a ``version`` is a no-op."""
        version = self.next_version() if version is None else version
        if version not in self.versions:
            with self.staging(df, version):
                pass
        return self.read(version)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version. Defaults to the latest, or an empty DataFrame if none has been published."""
        if version is None:
            version = max(self.versions.numbers(), default=None)
        if version is None:
            return empty_dataframe(self.spark, self.schema())
        return self.spark.read.schema(self._schema_of(version)).parquet(
            self.versions[version].path
        )

    def read_versions(self, version_column: str) -> DataFrame:
        """Read all published versions using the latest schema, with each row's version in ``version_column``."""
        versions = self.versions.numbers()
        schema = self._schema_of(versions[-1]) if versions else self.schema()
        return self.versions.scan(versions, schema).withColumnRenamed(
            BATCH, version_column
        )

    def query(self) -> str | None:
        """Return SQL pinned to the current version, if any. It must be regenerated to read a later version."""
        versions = self.versions.numbers()
        return (
            build_parquet_query(
                self.versions[versions[-1]], self._schema_of(versions[-1])
            )
            if versions
            else None
        )

    def _schema_of(self, version: int) -> StructType:
        return StructType.fromJson(self.versions[version].read_json(SCHEMA_FILE))
