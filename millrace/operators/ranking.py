"""Top-1 and top-N row selection per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from millrace.functions.sql import join_identifiers, quoted


def top_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    rank: str,
    measures: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return each key's full row with the highest value of the SQL expression ``rank``.

    Map-side aggregation leaves one row per key and task before the shuffle, regardless of skew.
    ``measures`` maps additional output columns to SQL aggregates over all of a key's rows.
    """
    measures = measures or {}
    value_columns = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*map(quoted, keys)).agg(
        expr(f"max_by(struct({join_identifiers(value_columns)}), {rank}) AS _row"),
        *(expr(f"{aggregate} AS {name}") for name, aggregate in measures.items()),
    )
    return grouped.selectExpr(
        *(
            quoted(name) if name in keys else f"_row.{quoted(name)}"
            for name in df.columns
        ),
        *measures,
    )


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's first row in ascending order of the integer columns ``order_by``."""
    return top_row_per_key(df, keys, lowest_first_rank(order_by))


def lowest_first_rank(columns: Sequence[str]) -> str:
    """Build a rank that reverses the order of the integer ``columns``. Unlike negation, ``~`` cannot overflow."""
    return "struct(" + ", ".join(f"~{quoted(name)}" for name in columns) + ")"


def top_rows_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return each key's first ``limit`` rows sorted by ``order_by``, numbered from 1.

    Spark pushes the limit below the shuffle, so a task sends at most ``limit`` rows per key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(col(rank_column) <= limit)
