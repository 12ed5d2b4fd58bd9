"""Skew-tolerant window operations over the ordered rows of each key.

``Window.partitionBy(key)`` sorts all rows of a key in one task. This module range-partitions hot keys into slices
on the order column and runs windows per key and slice. The state a slice needs from the key's other slices, its
boundary value, is aggregated from hot-key rows only. Without hot keys, every function falls back to a plain window.

Callers can pass a smaller or cheaper DataFrame that yields the same boundary values as ``contributing``. Rows with
a null key are kept, but their results are undefined.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    nanvl,
    percentile_approx,
    rand,
    row_number,
    sequence,
    struct,
    substring,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from millrace.columns import SLICE
from millrace.functions.dates import epoch_micros
from millrace.functions.search import constant_array, count_at_most
from millrace.functions.sql import join_identifiers, named, quoted
from millrace.operators.ranking import top_row_per_key
from millrace.operators.skew import (
    HOT_KEY_BUCKET_THRESHOLD,
    fits_one_task,
    sample_for_skew,
    get_sampling_task_count,
    get_salt_bucket_count,
    estimate_task_count,
)

# Strings are sliced on a prefix of this length. Strings with the same prefix share a slice and are sorted within it.
CUT_CHARS = 64
DRAWN_TEXTS_PER_CUT = 16

BOUNDARY = "_border"
EDGE_SLICE = -1


@contextmanager
def reused(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for plans that read them repeatedly, unless the input is small. Lost partitions are recomputed."""
    if fits_one_task(rows):
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class Slices:
    """Range partitioning that distributes hot keys across tasks. The choice of slices never affects results.

    Attributes:
        hot_hashes: Hashes of the keys to slice.
        cuts: Split points on the order column.
        has_crowded_value: Whether too many rows may share a key and order value, which slicing cannot separate.
        hot_tasks: Number of tasks needed for the hot-key rows.
    """

    hot_hashes: Sequence[int] = ()
    cuts: Sequence[float | str] = ()
    has_crowded_value: bool = False
    hot_tasks: int = 1

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], order_by: str) -> Slices:
        """Detect keys that would fill half a shuffle partition, and split ``order_by`` into much smaller ranges.

        Sampling is skipped if the input fits in one task or the order column's type cannot be sliced.
        """
        if fits_one_task(rows):
            return cls()
        sort_key = _to_sort_key(col(order_by), rows.schema[order_by].dataType)
        if sort_key is None:
            return cls()
        bucket_count = get_salt_bucket_count(rows.sparkSession)
        probabilities = [index / bucket_count for index in range(1, bucket_count)]
        relative_error = 0.25 / bucket_count
        sample = sample_for_skew(rows).select(
            F.hash(*keys).alias("hash"), sort_key.alias("position")
        )
        sample = sample.repartition(get_sampling_task_count(rows.sparkSession))
        if isinstance(sample.schema["position"].dataType, StringType):
            (hashes,) = _approx_quantiles(
                sample.select("hash"), probabilities, relative_error
            )
            split_points = _approx_text_quantiles(sample, "position", probabilities)
        else:
            numeric_sample = sample.withColumn(
                "position", coalesce("position", lit(-math.inf))
            )
            hashes, split_points = _approx_quantiles(
                numeric_sample, probabilities, relative_error
            )
        hot_hashes = [int(key_hash) for key_hash in _find_skewed_values(hashes)]
        buckets_per_hash = Counter(hashes)
        return cls(
            hot_hashes,
            sorted(set(split_points) - {-math.inf, math.inf}),
            bool(hot_hashes and _find_skewed_values(split_points)),
            estimate_task_count(
                rows,
                sum(buckets_per_hash[key_hash] for key_hash in hot_hashes)
                / bucket_count,
            ),
        )

    def __bool__(self) -> bool:
        return bool(self.hot_hashes and self.cuts)

    @property
    def count(self) -> int:
        """Number of slices per hot key. Slices are numbered from 0."""
        return len(self.cuts) + 1

    def is_hot(self, keys: Sequence[str]) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return expr(
            f"hash({join_identifiers(keys)}) IN ({', '.join(map(str, self.hot_hashes))})"
        )

    def hot_rows(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the hot-key rows, repartitioned evenly to avoid one downstream task per scanned file."""
        return rows.filter(self.is_hot(keys)).repartition(self.hot_tasks)

    def assign(self, rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
        """Add ``_slice`` if it is missing. It increases with ``order_by`` for hot keys and is 0 for all others."""
        if SLICE in rows.columns:
            return rows
        sort_key = _to_sort_key(col(order_by), rows.schema[order_by].dataType)
        slice_index = count_at_most(
            sort_key, self.cuts, "string" if str in map(type, self.cuts) else "double"
        )
        return rows.withColumn(SLICE, when(self.is_hot(keys), slice_index).otherwise(0))


def deduplicate_by_position(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    rank: str,
    slices: Slices,
    measures: Mapping[str, str] | None = None,
) -> DataFrame:
    """Deduplicate by key and ``order_by`` value like ``top_row_per_key``, as input for this module's windows.

    Shares its shuffle with those windows and may add ``_slice`` to do so. Only a skewed order value needs a separate
    shuffle, which is preceded by map-side deduplication.
    """
    if slices.has_crowded_value:
        return top_row_per_key(rows, [*keys, order_by], rank, measures)
    if slices:
        rows = slices.assign(rows, keys, order_by)
        keys = [*keys, SLICE]
    rank_window = Window.partitionBy(*keys, order_by).orderBy(expr(rank).desc())
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregates = {
        name: expr(aggregate).over(full_window)
        for name, aggregate in (measures or {}).items()
    }
    ranked = rows.repartition(*keys).withColumns(
        {**aggregates, "_place": row_number().over(rank_window)}
    )
    return ranked.filter("_place = 1").drop("_place")


def with_key_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    aggregate: str,
    name: str,
    slices: Slices,
    contributing: DataFrame | None = None,
) -> DataFrame:
    """Add column ``name`` with the SQL ``aggregate`` computed over all rows of the key."""
    agg_expr = expr(aggregate)
    if not slices:
        return rows.withColumn(name, agg_expr.over(Window.partitionBy(*keys)))
    hot_rows = (rows if contributing is None else contributing).filter(
        slices.is_hot(keys)
    )
    boundaries = hot_rows.groupBy(*keys).agg(
        agg_expr.alias(BOUNDARY), _slice_range(lit(0), lit(slices.count - 1))
    )
    slice_aggregate = agg_expr.over(Window.partitionBy(*keys, SLICE))
    result = when(slices.is_hot(keys), col(BOUNDARY)).otherwise(slice_aggregate)
    return _combine_across_slices(
        rows, keys, order_by, slices, boundaries, {name: result}
    )


def with_next_value(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value: str,
    name: str,
    slices: Slices,
    contributing: DataFrame | None = None,
) -> DataFrame:
    """Add column ``name`` with the SQL expression ``value`` from the key's next row, or null for its last row.

    ``value`` must be non-null, and ``order_by`` must be unique within a key.
    """
    next_value = lead(expr(value))
    if not slices:
        return rows.withColumn(
            name, next_value.over(Window.partitionBy(*keys).orderBy(order_by))
        )
    hot_slices = _group_hot_slices(
        rows if contributing is None else contributing, keys, order_by, slices
    )
    # A slice's first row follows the last row of the previous non-empty slice.
    previous_slice = lag(SLICE).over(Window.partitionBy(*keys).orderBy(SLICE))
    boundaries = hot_slices.agg(min_by(expr(value), order_by).alias(BOUNDARY)).select(
        *keys, BOUNDARY, _slice_range(previous_slice, previous_slice)
    )
    result = coalesce(
        next_value.over(Window.partitionBy(*keys, SLICE).orderBy(order_by)), BOUNDARY
    )
    return _combine_across_slices(
        rows, keys, order_by, slices, boundaries, {name: result}
    )


def collapse_runs(
    rows: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    tracked: Sequence[str],
    count_column: str,
    slices: Slices,
    extra_measures: Mapping[str, str] | None = None,
) -> DataFrame:
    """Collapse a key's consecutive rows with equal ``tracked`` columns into one row, using null-safe equality.

    ``start`` must be unique within a key. ``end`` is set to the next run's start and ``count_column`` to the run's
    row count. ``extra_measures`` maps additional columns to SQL aggregates that can be reapplied to their own results.
    """
    measures = {count_column: f"sum({count_column})", **(extra_measures or {})}
    null_end = lit(None).cast(rows.schema[start].dataType)
    runs = rows.select(
        *keys,
        *tracked,
        start,
        null_end.alias(end),
        lit(1).alias(count_column),
        *(extra_measures or ()),
    )
    if not slices:
        return _merge_adjacent_runs(runs, keys, start, end, tracked, measures)
    slice_runs = _merge_adjacent_runs(
        slices.assign(runs, keys, start), [*keys, SLICE], start, end, tracked, measures
    )
    colocated_runs = _colocate_edge_rows(
        slice_runs, keys, start, is_last=col(end).isNull()
    )
    return _merge_adjacent_runs(
        colocated_runs, [*keys, SLICE], start, end, tracked, measures
    ).drop(SLICE)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slices: Slices,
    sums: Mapping[str, str] | None = None,
    forward_fills: Mapping[str, str] | None = None,
    contributing: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates over each key's rows up to the current row. Slicing uses ``order_by[0]``.

    ``sums`` maps output columns to source columns to sum cumulatively. ``forward_fills`` maps output columns to
    source columns whose last non-null value is carried forward.
    """
    sums, forward_fills = sums or {}, forward_fills or {}
    partition_by = [*keys, SLICE] if slices else keys
    running_window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_aggregates = _running_aggregate_columns(running_window, sums, forward_fills)
    if not slices:
        return rows.withColumns(local_aggregates)

    def last_non_null(source: str) -> Column:
        return max_by(source, when(isnotnull(source), struct(*order_by)))

    summaries = _group_hot_slices(
        rows if contributing is None else contributing, keys, order_by[0], slices
    ).agg(
        *(F.sum(source).alias(name) for name, source in sums.items()),
        *(last_non_null(source).alias(name) for name, source in forward_fills.items()),
    )
    slice_window = Window.partitionBy(*keys).orderBy(SLICE)
    end_values = _running_aggregate_columns(
        slice_window,
        {name: name for name in sums},
        {name: name for name in forward_fills},
    )
    # A slice's end values seed the following slices, up to and including the next one with its own summary.
    target_slices = _slice_range(
        col(SLICE) + 1, lead(SLICE, default=slices.count).over(slice_window)
    )
    boundaries = summaries.withColumns(end_values).select(
        *keys, struct(*end_values).alias(BOUNDARY), target_slices
    )
    results = {
        name: local_aggregates[name] + zeroifnull(col(BOUNDARY)[name]) for name in sums
    }
    results |= {
        name: coalesce(local_aggregates[name], col(BOUNDARY)[name])
        for name in forward_fills
    }
    return _combine_across_slices(rows, keys, order_by[0], slices, boundaries, results)


def _running_aggregate_columns(
    window: WindowSpec, sums: Mapping[str, str], forward_fills: Mapping[str, str]
) -> dict[str, Column]:
    totals = {
        name: coalesce(F.sum(source).over(window), lit(0))
        for name, source in sums.items()
    }
    return totals | {
        name: F.last(source, ignorenulls=True).over(window)
        for name, source in forward_fills.items()
    }


def _group_hot_slices(
    rows: DataFrame, keys: Sequence[str], order_by: str, slices: Slices
) -> GroupedData:
    return slices.assign(rows.filter(slices.is_hot(keys)), keys, order_by).groupBy(
        *keys, SLICE
    )


def _slice_range(first: Column, last: Column) -> Column:
    """Return the array of slices that a boundary value applies to."""
    return sequence(first, last).alias(SLICE)


def _combine_across_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    slices: Slices,
    boundaries: DataFrame,
    results: Mapping[str, Column],
) -> DataFrame:
    """Add ``results``, which combine a per-slice window with its boundary value. Join and window share one shuffle.

    The window needs that shuffle anyway, so a broadcast would send the boundaries through the driver for no benefit.
    """
    slice_boundaries = boundaries.withColumn(SLICE, explode(SLICE)).hint("merge")
    joined = slices.assign(rows, keys, order_by).join(
        slice_boundaries, [*keys, SLICE], "left"
    )
    return joined.select(
        *map(quoted, rows.columns),
        *(result.alias(name) for name, result in results.items()),
    )


def _approx_quantiles(
    rows: DataFrame, probabilities: Sequence[float], relative_error: float
) -> list[list[float]]:
    """Estimate quantiles of each numeric column. Unlike ``approxQuantile``, this merges sketches on the executors."""
    percentages = constant_array(probabilities, "double")
    accuracy = round(1 / relative_error)
    numeric_columns = (
        nanvl(col(name).cast("double"), lit(None)) for name in rows.columns
    )
    estimates = rows.agg(
        *(
            percentile_approx(column, percentages, accuracy)
            for column in numeric_columns
        )
    ).first()
    return [quantiles or [] for quantiles in estimates]


def _approx_text_quantiles(
    rows: DataFrame, column: str, probabilities: Sequence[float]
) -> list[str]:
    """Estimate string quantiles from a small sample, as Spark's sketch is numeric only. Nulls count as empty."""
    sample = (
        rows.select(column)
        .orderBy(rand(seed=0))
        .take(DRAWN_TEXTS_PER_CUT * len(probabilities))
    )
    values = sorted(value or "" for (value,) in sample)
    return [
        values[int(probability * len(values))]
        for probability in probabilities
        if values
    ]


def _find_skewed_values(quantiles: Sequence[float | str]) -> list[float | str]:
    """Return the values that span enough quantiles for their rows to fill half a shuffle partition."""
    return [
        value
        for value, bucket_count in Counter(quantiles).items()
        if bucket_count >= HOT_KEY_BUCKET_THRESHOLD
    ]


def _to_sort_key(value: Column, data_type: DataType) -> Column | None:
    """Map ``value`` to a non-decreasing numeric or hex key, or None for unsupported types such as collated strings."""
    if isinstance(data_type, StructType):
        return _to_sort_key(value[data_type[0].name], data_type[0].dataType)
    if isinstance(data_type, TimestampNTZType):
        return epoch_micros(value).cast("double")
    if isinstance(data_type, DateType):
        return unix_date(value).cast("double")
    if isinstance(data_type, NumericType | TimestampType):
        return value.cast("double")
    if data_type in (StringType(), BinaryType()):
        return F.hex(substring(value, 1, CUT_CHARS))
    return None


def _colocate_edge_rows(
    rows: DataFrame, keys: Sequence[str], order_by: str, is_last: Column
) -> DataFrame:
    """Move the first and last row of each of a key's slices into one extra slice."""
    is_first = (
        row_number().over(Window.partitionBy(*keys, SLICE).orderBy(order_by)) == 1
    )
    return rows.withColumn(
        SLICE, when(is_first | is_last, EDGE_SLICE).otherwise(col(SLICE))
    )


def _merge_adjacent_runs(
    runs: DataFrame,
    partition_by: Sequence[str],
    start: str,
    end: str,
    tracked: Sequence[str],
    measures: Mapping[str, str],
) -> DataFrame:
    """Merge adjacent runs with equal ``tracked`` values. An open-ended run extends to the next in its partition."""
    window = Window.partitionBy(*partition_by).orderBy(start)
    values = struct(*tracked)
    is_adjacent = coalesce(lag(end).over(window), col(start)) == col(start)
    continues_run = is_adjacent & lag(values).over(window).eqNullSafe(values)
    flagged = runs.withColumns(
        {"_opens": ~continues_run, end: coalesce(end, lead(start).over(window))}
    )
    return (
        flagged.withColumn("_run", count_if("_opens").over(window))
        .groupBy(*partition_by, *tracked, "_run")
        .agg(F.min(start).alias(start), max_by(end, start).alias(end), *named(measures))
        .drop("_run")
    )
