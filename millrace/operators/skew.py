"""Detect hot keys that have too many rows for one task. The estimates affect query plans, never results."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc

from millrace.session import estimate_size_bytes, get_shuffle_partitions
from millrace.settings import UNSALTED_MAX_BYTES, Settings

SALT_BUCKETS_PER_SHUFFLE_PARTITION = 8
# A key is hot if it fills half a shuffle partition.
HOT_KEY_BUCKET_THRESHOLD = SALT_BUCKETS_PER_SHUFFLE_PARTITION // 2

# Hot keys are estimated from a sample, like the bounds of Spark's own range partitioning.
BASE_SAMPLE_BYTES = 2 << 20
SAMPLE_BYTES_PER_BUCKET = 8 << 10
MIN_SAMPLE_FRACTION = 1e-4
MIN_SAMPLE_ROWS_PER_BUCKET = 32
MAX_SAMPLING_TASKS = 128

# Target on-disk bytes per task for rows selected from many files.
SELECTED_BYTES_PER_TASK = 2 << 20


def fits_one_task(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough that key skew cannot cause a straggler task."""
    return estimate_size_bytes(df) <= Settings(df.sparkSession).number(
        UNSALTED_MAX_BYTES
    )


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets for a key that accounts for every row."""
    return SALT_BUCKETS_PER_SHUFFLE_PARTITION * get_shuffle_partitions(spark)


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample enough of ``df`` to estimate the size of a salt bucket."""
    target_bytes = _target_sample_bytes(df.sparkSession)
    return df.sample(
        max(
            target_bytes / max(estimate_size_bytes(df), target_bytes),
            MIN_SAMPLE_FRACTION,
        ),
        seed=0,
    )


def get_sampling_task_count(spark: SparkSession) -> int:
    """Return the task count for a sampling query. More tasks would mostly add driver overhead."""
    return min(_target_sample_bytes(spark) // BASE_SAMPLE_BYTES, MAX_SAMPLING_TASKS)


def estimate_task_count(df: DataFrame, fraction: float) -> int:
    """Estimate the task count for a ``fraction`` of ``df``, capped at that fraction of the shuffle partitions."""
    total_tasks = min(
        estimate_size_bytes(df) // SELECTED_BYTES_PER_TASK,
        get_shuffle_partitions(df.sparkSession),
    )
    return max(math.ceil(fraction * total_tasks), 1)


def estimate_hot_key_buckets(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map each hot key's hash to its estimated salt bucket count. The total is at most ``get_salt_bucket_count``."""
    bucket_count = get_salt_bucket_count(df.sparkSession)
    counts_with_total = (
        sample_for_skew(df.select(key_hash.alias("hash"))).rollup("hash").count()
    )
    counts = dict(
        counts_with_total.orderBy(desc("count")).take(
            1 + bucket_count // HOT_KEY_BUCKET_THRESHOLD
        )
    )
    bucket_size = max(counts.pop(None, 0) / bucket_count, MIN_SAMPLE_ROWS_PER_BUCKET)
    return {
        hashed: int(count / bucket_size)
        for hashed, count in counts.items()
        if count >= HOT_KEY_BUCKET_THRESHOLD * bucket_size
    }


def _target_sample_bytes(spark: SparkSession) -> int:
    return BASE_SAMPLE_BYTES + get_salt_bucket_count(spark) * SAMPLE_BYTES_PER_BUCKET
