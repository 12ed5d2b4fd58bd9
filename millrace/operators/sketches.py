"""Mergeable, bounded-size sketches for approximate aggregations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    hll_sketch_agg,
    kll_sketch_agg_bigint,
    when,
    xxhash64,
)

# 2 ** 14 registers give a standard error of 0.8% in at most 8 KiB.
DISTINCT_SKETCH_BITS = 14

# The normalized rank error is below 0.14% with 99% confidence.
QUANTILE_SKETCH_SIZE = 2048


def distinct_sketch(value: Column) -> Column:
    """Aggregate the distinct non-null values of any type, including empty strings, into an HLL sketch."""
    return hll_sketch_agg(
        when(value.isNotNull(), xxhash64(value)), DISTINCT_SKETCH_BITS
    )


def quantile_sketch(value: Column) -> Column:
    """Aggregate 64-bit integers into a KLL sketch. Its quantiles are input values, with no loss of precision."""
    return kll_sketch_agg_bigint(value, QUANTILE_SKETCH_SIZE)


def update_frequent_items(
    items: DataFrame, summary: DataFrame | None, max_items: int
) -> DataFrame:
    """Merge the non-null values of the single-column ``items`` into a summary of up to ``max_items`` frequent items.

    A summary is one row: ``total_rows`` and ``counts``, an array of ``(rows, item)``. When there are too many
    items, the largest evicted count is subtracted from all counts, so no item is undercounted by more
    than ``total_rows / (max_items + 1)`` (Misra and Gries, 1982; merged as in Agarwal et al., 2012).
    """
    non_null_items = items.toDF("item").filter("item IS NOT NULL")
    counts = non_null_items.selectExpr(
        "1L AS rows", "explode(array(item, NULL)) AS item"
    )
    if summary is not None:
        counts = counts.union(summary.selectExpr("inline(counts)")).union(
            summary.selectExpr("total_rows", "NULL")
        )
    # The null item holds the total row count, so it sorts first.
    top_items = (
        counts.groupBy("item")
        .agg(F.sum("rows").alias("rows"))
        .orderBy(desc("rows"), "item")
        .limit(max_items + 2)
    )
    ranked = top_items.selectExpr(
        "coalesce(max(rows), 0) AS total_rows",
        "sort_array(collect_list(IF(item IS NULL, NULL, struct(rows, item))), false) AS counts",
    ).selectExpr("*", f"coalesce(get(counts, {max_items}).rows, 0) AS cut")
    return ranked.selectExpr(
        "total_rows",
        "transform(filter(counts, c -> c.rows > cut), c -> struct(c.rows - cut AS rows, c.item AS item)) AS counts",
    )
