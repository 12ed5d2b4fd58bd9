"""Batch and streaming readers for named source tables.

A source is either a directory containing ``<name>.parquet`` files or directories, or ``catalog:<namespace>`` for
catalog tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from millrace.folder import Folder
from millrace.settings import MAX_BATCH_BYTES, Settings

CATALOG_PREFIX = "catalog:"

# By default, a file stream silently skips files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the table's current contents, merging the schemas of its files."""
    if source.startswith(CATALOG_PREFIX):
        return spark.read.table(_qualified_table_name(source, name))
    return spark.read.parquet(f"{source}/{name}.parquet", mergeSchema=True)


def stream_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Stream the table's files in place. Each run picks up unprocessed files, including any new columns."""
    reader = bounded_file_stream_reader(spark)
    if source.startswith(CATALOG_PREFIX):
        return reader.table(_qualified_table_name(source, name))
    # A file stream only accepts a directory or a glob; the braces make a glob that matches a single file.
    relative_path = (
        f"{{{name}.parquet}}"
        if Folder(spark, f"{source}/{name}.parquet").is_file()
        else f"{name}.parquet"
    )
    return reader.schema(read_table(spark, source, name).schema).parquet(
        f"{source}/{relative_path}"
    )


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that picks up every unprocessed file, regardless of age."""
    return spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)


def bounded_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a ``file_stream_reader`` that splits a large backlog into size-limited micro-batches."""
    return file_stream_reader(spark).option(
        "maxBytesPerTrigger", Settings(spark).number(MAX_BATCH_BYTES)
    )


def _qualified_table_name(source: str, name: str) -> str:
    return f"{source.removeprefix(CATALOG_PREFIX)}.{name}"
