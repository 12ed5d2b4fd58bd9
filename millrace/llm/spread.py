"""Helpers for distributing work evenly across the cluster and persisting results so they survive executor loss."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, shiftrightunsigned, xxhash64

from millrace.folder import Folder
from millrace.llm.arrays import (
    offsets_from_lengths,
    encode_varints,
    slice_batches,
    decode_varints,
)
from millrace.operators.lookup import KEY_FILTER_WORDS, apply_bloom_filter, lookup
from millrace.session import get_shared_dir
from millrace.sinks.table import write_parquet

Materializer = Callable[[DataFrame], DataFrame]

# Number of most frequent keys to broadcast join. Any other key accounts for at most 1 / HOT_KEYS of the rows.
HOT_KEYS = 4096
COUNTERS_PER_ROW = 1 << 14
# With 64-bit words, this gives the Bloom filter a false positive rate of about 1 in 16.
KEYS_PER_FILTER_WORD = 4


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a new table in the shared checkpoint directory, left in place for the caller to read."""
    spark = rows.sparkSession
    folder = Folder(spark, get_shared_dir(spark)) / f"result-{uuid.uuid4().hex}"
    write_parquet(rows, folder)
    return spark.read.schema(rows.schema).parquet(folder.path)


def num_partitions_for(total: int | None, max_per_partition: int) -> int:
    """Return the number of partitions needed to hold ``total`` at ``max_per_partition`` each (at least one)."""
    return max(1, math.ceil((total or 0) / max_per_partition))


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudorandom value strictly between 0 and 1 that is deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def join_group_stats(
    rows: DataFrame, group_stats: DataFrame, key: str, size: str
) -> DataFrame:
    """Join ``rows`` to ``group_stats``, which has one row per ``key`` with its row count in the ``size`` column.

    This is a null-safe inner join. The largest groups are broadcast joined to avoid skew, so only the remaining
    rows are shuffled. Both inputs are read twice, so they should be materialized.
    """
    group_stats = group_stats.withColumnRenamed(key, "_key")
    join_condition = col(key).eqNullSafe(col("_key"))
    hot_groups = broadcast(group_stats.orderBy(desc(size), "_key").limit(HOT_KEYS))
    shuffle_joined = rows.join(hot_groups, join_condition, "left_anti").join(
        group_stats, join_condition
    )
    return (
        rows.join(hot_groups, join_condition).unionByName(shuffle_joined).drop("_key")
    )


def join_pair_endpoints(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """Join both endpoints of the materialized pairs ``(a, b)`` to ``table``, using its first column as the join key.

    The other columns are added as ``<name>_a`` and ``<name>_b``. A skewed endpoint is salted with the other endpoint.
    ``a`` is joined last so that, if it is the skewed one, its row is not reshuffled once per pair.
    """
    joined = pairs
    for endpoint, other_endpoint in ("ba", "ab"):
        renamed = table.toDF(
            endpoint, *(f"{name}_{endpoint}" for name in table.columns[1:])
        )
        joined = lookup(
            joined, renamed, [endpoint], "inner", spread_by=other_endpoint, probed=pairs
        )
    return joined


def bloom_prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop most ``rows`` whose key is not in ``keys`` without a shuffle, using a size-capped Bloom filter."""
    return apply_bloom_filter(
        rows,
        keys,
        min(num_partitions_for(keys.count(), KEYS_PER_FILTER_WORD), KEY_FILTER_WORDS),
    )


def count_slots(
    rows: DataFrame,
    get_slots: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Return a histogram of the indices in ``[0, size)`` that ``get_slots`` yields for ``rows``.

    Each task computes partial counts, a shuffle sums them by index range, and only the totals are collected.
    """

    def encode_counts(start: int, counters: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "start": [start],
                "counters": encode_varints(
                    counters, offsets_from_lengths([len(counters)])
                ),
            }
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(size, np.int64)
        for indices in get_slots(batches):
            np.add.at(counters, indices, 1)
        for start in range(0, size, COUNTERS_PER_ROW) if counters.any() else ():
            yield encode_counts(start, counters[start : start + COUNTERS_PER_ROW])

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            decode_varints(batch["counters"])[0].reshape(len(batch), -1)
            for batch in slice_batches(batches, "counters")
        )
        yield encode_counts(
            key[0].as_py(), sum(partial.sum(axis=0) for partial in partials)
        )

    schema = "start long, counters binary"
    sums = (
        rows.mapInArrow(count_partition, schema)
        .groupBy("start")
        .applyInArrow(merge_counts, schema)
        .toArrow()
    )
    totals = np.zeros(size, np.int64)
    for row_index, start in enumerate(sums["start"].to_pylist()):
        totals[start : start + COUNTERS_PER_ROW], _ = decode_varints(
            sums["counters"].slice(row_index, 1)
        )
    return totals
