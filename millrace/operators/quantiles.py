"""Exact quantiles per key, without collecting all of a key's values in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from millrace.operators.ordered import (
    Slices,
    with_running_aggregates,
    with_key_aggregate,
)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, Fraction],
    count_column: str,
    slices: Slices | None = None,
) -> DataFrame:
    """Return each key's row count and, for each probability ``p``, the value at ascending rank ``ceil(p * count)``.

    Keys and values must be non-null. Values are counted first, so only distinct values are sorted.
    """
    counts = df.groupBy(*keys, value_column).agg(count("*").alias("_rows"))
    slices = Slices.of(df, keys, value_column) if slices is None else slices
    sliced = slices.assign(counts, keys, value_column) if slices else counts
    with_totals = with_key_aggregate(
        sliced, keys, value_column, "sum(_rows)", count_column, slices
    )
    ranked = with_running_aggregates(
        with_totals,
        keys,
        [value_column],
        slices,
        sums={"_rows_so_far": "_rows"},
        contributing=counts,
    )

    def build_quantile_expr(probability: Fraction) -> Column:
        reaches_rank = (
            col("_rows_so_far") * probability.denominator
            >= col(count_column) * probability.numerator
        )
        return F.min(when(reaches_rank, col(value_column)))

    quantiles = (
        build_quantile_expr(probability).alias(name)
        for name, probability in probabilities.items()
    )
    return ranked.groupBy(*keys, count_column).agg(*quantiles)
