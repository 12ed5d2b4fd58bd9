"""Range predicates that use Parquet statistics to skip data that is irrelevant to a batch."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

# A batch's values are grouped into roughly MAX_CELLS buckets, which are merged into at most MAX_RANGES ranges.
MAX_CELLS = 1 << 13
MAX_RANGES = 256
CELL_BITS = range(0, 64, 4)

Range = tuple[int, int]


def covering_ranges(values: DataFrame, max_ranges: int = MAX_RANGES) -> list[Range]:
    """Return sorted, inclusive ranges that cover a one-column integer DataFrame, excluding its widest gaps.

    Each range adds scan overhead, so the narrowest gaps are merged as long as the covered span at most doubles.
    """
    values = values.toDF("value").selectExpr("CAST(value AS BIGINT) AS value").dropna()
    bucket_counts = values.selectExpr(
        *(f"approx_count_distinct(value >> {shift}, 0.2)" for shift in CELL_BITS)
    ).first()
    shift = next(
        shift for shift, count in zip(CELL_BITS, bucket_counts) if count <= MAX_CELLS
    )
    buckets = sorted(
        row[1:]
        for row in values.groupBy(shiftright("value", shift))
        .agg(F.min("value"), F.max("value"))
        .collect()
    )
    if not buckets:
        return []
    gaps = {
        index: buckets[index][0] - buckets[index - 1][1] - 1
        for index in range(1, len(buckets))
    }
    gap_indices = sorted(gaps, key=gaps.get, reverse=True)[: max_ranges - 1][::-1]
    covered_span = buckets[-1][1] - buckets[0][0] + 1 - sum(map(gaps.get, gap_indices))
    cumulative_gaps = accumulate(map(gaps.get, gap_indices))
    starts = [
        0,
        *sorted(
            index
            for index, gap_total in zip(gap_indices, cumulative_gaps)
            if gap_total > covered_span
        ),
    ]
    return [
        (buckets[start][0], buckets[stop - 1][1])
        for start, stop in zip(starts, [*starts[1:], len(buckets)])
    ]


def overlap_predicate(first: str, last: str, ranges: Sequence[Range]) -> str:
    """Build a pushdown-compatible SQL predicate for whether integer interval ``[first, last]`` overlaps any range."""
    if not ranges:
        return "false"
    return f"({last} >= {ranges[0][0]} AND {first} <= {ranges[-1][1]} AND {_binary_search_predicate(first, last, ranges)})"


def _binary_search_predicate(first: str, last: str, ranges: Sequence[Range]) -> str:
    """Build the predicate as a binary search, so each row is compared with only a few ranges."""
    if len(ranges) == 1:
        return "true"
    lower_half = ranges[: len(ranges) // 2]
    upper_half = ranges[len(ranges) // 2 :]
    lower_predicate = f"{first} <= {lower_half[-1][1]} AND {_binary_search_predicate(first, last, lower_half)}"
    upper_predicate = f"{last} >= {upper_half[0][0]} AND {_binary_search_predicate(first, last, upper_half)}"
    return f"({lower_predicate} OR {upper_predicate})"
