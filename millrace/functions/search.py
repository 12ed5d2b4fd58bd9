"""Binary search over sorted constants as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    lit,
    split,
    transform,
    try_element_at,
    when,
)


def constant_array(values: Sequence[object], sql_type: str) -> Column:
    """Build a non-empty array of numbers, dates or timestamps. One literal keeps planning fast for large arrays."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{sql_type}>")


def count_at_most(
    value: Column, sorted_values: Sequence[object], sql_type: str
) -> Column:
    """Count the ascending ``sorted_values`` that are at most ``value``, using binary search. Returns 0 for null."""
    if not sorted_values:
        return lit(0)
    bounds = constant_array(sorted_values, sql_type)
    strides = constant_array(
        [1 << power for power in reversed(range(len(sorted_values).bit_length()))],
        "int",
    )

    def binary_search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return when(
                try_element_at(bounds, index + stride) <= target, index + stride
            ).otherwise(index)

        return aggregate(strides, lit(0), advance)

    # Bind the value to a lambda variable so it is evaluated once instead of at every step.
    return transform(array(value), binary_search)[0]
