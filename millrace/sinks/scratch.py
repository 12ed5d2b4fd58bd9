"""Temporary storage for the intermediate results of iterative jobs."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from millrace.folder import Folder
from millrace.session import get_shared_dir
from millrace.sinks.table import write_parquet

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes a DataFrame in the shared checkpoint directory and reads it back.

    This truncates lineage in a way that survives executor loss and gives the optimizer accurate size statistics.
    The tables are deleted on exit, so the final result must be written inside the ``with`` block. Each table's
    shuffle files are released as soon as it is written.
    """
    step_ids = itertools.count()
    with Folder(spark, get_shared_dir(spark)).staging() as scratch_dir:

        def materialize(df: DataFrame) -> DataFrame:
            folder = scratch_dir / f"step-{next(step_ids)}"
            with _shuffle_cleanup_enabled(df.sparkSession):
                write_parquet(df, folder)
            return spark.read.schema(df.schema).parquet(folder.path)

        yield materialize


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query. Otherwise the files accumulate until a JVM GC."""
    if spark.conf.get(SHUFFLE_CLEANUP).lower() == "true":
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, "false")
