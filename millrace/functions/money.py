"""Exact arithmetic on monetary amounts.

Amounts stay decimal until they are reported, so totals never depend on aggregation order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, nullif, try_divide


def apply_markup(amount: Column, rate: str) -> Column:
    """Multiply ``amount`` by ``rate`` without rounding. The rate has a fixed type, so changing it keeps the schema."""
    if not re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,4})?", rate):
        raise ValueError(
            f"a markup rate is a number below 1000 with at most four decimals, not {rate!r}"
        )
    return amount * expr(f"CAST('{rate}' AS DECIMAL(7, 4))")


def mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` as a double, or null if ``count`` is 0. Decimal division would round too early."""
    return try_divide(total.cast("double"), count)


def to_cents(amount: Column) -> Column:
    """Convert an amount with two decimal places to integer cents."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to an exact decimal amount."""
    return cents.cast("decimal(20,0)") * expr("0.01BD")


def unit_price_cents(amount: Column, quantity: Column) -> Column:
    """Return the unit price in integer cents, rounded half up. ``amount`` and ``quantity`` must be positive."""
    units = quantity.cast("bigint")
    return call_function("div", to_cents(amount) * 2 + units, nullif(units * 2, lit(0)))
