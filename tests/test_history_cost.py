"""Cost tests for history tables. Each task adds driver overhead, so task counts should match the data volume."""

from __future__ import annotations

import pyarrow.dataset as ds
import pytest
from pyspark import TaskContext

from millrace.operators.ordered import Slices
from millrace.plans.cdc.tables import LIVE_PRODUCTS_SCD2
from millrace.session import fork_session
from millrace.settings import KEY_FILTER_MIN_BYTES
from millrace.sinks.workspace import Workspace
from tests.comparing import get_physical_plan
from tests.made_up_loads import write_loads

NUM_PARTITIONS = 300
# Below the threshold at which Spark launches a separate job to list files.
NUM_FILES = 30


def count_launched_tasks(spark) -> int:
    return (
        spark.sparkContext.parallelize([0], 1)
        .map(lambda _: TaskContext.get().taskAttemptId())
        .first()
    )


def test_hot_key_rows_are_distributed_evenly_across_partitions(spark):
    df = spark.range(1_000_000).selectExpr("IF(id < 500000, 0, id) AS key", "id")
    hot_df = Slices.of(df, ["key"], "id").hot_rows(df, ["key"])
    sizes = [
        size
        for _, size in hot_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(sizes) == 500_000 and len(sizes) > 1 and max(sizes) < 1.1 * min(sizes)


def test_open_version_lookup_for_most_keys_avoids_broadcast_and_prunes_closed_files(
    spark, tmp_path
):
    source = write_loads(tmp_path, 1, products_raw=15_000)
    workspace = Workspace(fork_session(spark, {KEY_FILTER_MIN_BYTES: "0"}))
    table = LIVE_PRODUCTS_SCD2.update(workspace, source).table
    most_keys_df, few_keys_df = (
        table.once_open(workspace.spark.range(n).toDF("product_id"))
        for n in (15_000, 10)
    )
    assert (
        "Broadcast" not in get_physical_plan(most_keys_df)
        and most_keys_df.count() == 10_001
    )
    assert all("_closed=false" in file for file in most_keys_df.inputFiles())
    assert few_keys_df.count() == 7
