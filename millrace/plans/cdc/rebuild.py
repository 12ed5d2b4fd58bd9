"""Product tables built from the full change log in one batch, for an initial load or a rebuild."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from millrace.columns import END_AT, IS_CURRENT, START_AT
from millrace.functions.money import mean
from millrace.operators.changes import (
    current_rows,
    build_history,
    rows_as_of,
    build_tracked_history,
)
from millrace.operators.joins import overlapping_periods
from millrace.operators.ordered import Slices
from millrace.plans.retail import (
    LIVE_PRODUCTS,
    LIVE_STOCK,
    PRODUCTS,
    cast_amounts_to_double,
)
from millrace.session import run_concurrently
from millrace.sinks.scratch import scratch_tables
from millrace.sinks.workspace import Workspace
from millrace.sources.tables import read_table


def month_starts(year: int, month: int, count: int) -> tuple[datetime.date, ...]:
    """Return the first day of each of ``count`` consecutive months."""
    return tuple(
        datetime.date(year + index // 12, index % 12 + 1, 1)
        for index in range(month - 1, month - 1 + count)
    )


REPORTED_MONTHS = month_starts(2023, 10, count=8)


def latest_change_per_product(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the change log to the latest row per product, preserving all columns."""
    return current_rows(read_table(spark, source, "products_raw"), PRODUCTS)


def scd2_history_rebuild(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the product SCD2 history in event-time order, including all late-arriving changes."""
    view = Workspace(spark, target).view(
        "products_history", "Every version of every product, rebuilt whole."
    )
    return view.publish(
        build_history(
            read_table(spark, source, "products_raw"), PRODUCTS.without("updated_at")
        )
    )


def scd2_tracked_columns(spark: SparkSession, source: str) -> DataFrame:
    """Build a compact SCD2 history that opens a version only when a product's status or price changes."""
    return build_tracked_history(
        read_table(spark, source, "products_raw"),
        PRODUCTS,
        ["status", "price"],
        "change_count",
    )


def catalog_as_of_month_starts(
    spark: SparkSession, source: str, days: Sequence[datetime.date] = REPORTED_MONTHS
) -> DataFrame:
    """Summarize the product catalog by category as of midnight on each of ``days``."""
    spec = LIVE_PRODUCTS.keeping("category", "status", "price")
    return (
        rows_as_of(read_table(spark, source, "products_raw"), spec, days, "instant")
        .groupBy(col("instant").cast("date").alias("snapshot_date"), "category")
        .agg(
            F.count("*").alias("products"),
            count_if(col("status") == "active").alias("active_products"),
            mean(F.sum("price"), F.count("price")).alias("average_price"),
        )
    )


def stock_price_timeline(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish stock level and value over time per store and product, with a period for each stock or price change."""
    view = Workspace(spark, target).view(
        "stock_timeline", "Units on hand and their value, per store and product."
    )
    with scratch_tables(spark) as materialize:
        stock, prices = run_concurrently(
            spark,
            lambda: materialize(
                build_history(
                    read_table(spark, source, "stock_raw"),
                    LIVE_STOCK.keeping("on_hand"),
                )
            ),
            lambda: materialize(
                build_history(
                    read_table(spark, source, "products_raw"),
                    LIVE_PRODUCTS.keeping("price"),
                )
            ),
        )
        start_times = stock.select("product_id", START_AT).union(
            prices.select("product_id", START_AT)
        )
        buckets = Slices.of(start_times, ["product_id"], START_AT)
        periods = overlapping_periods(
            stock.drop(IS_CURRENT),
            prices.drop(IS_CURRENT),
            ["product_id"],
            START_AT,
            END_AT,
            buckets,
        )
        timeline = periods.selectExpr(
            "store_id",
            "product_id",
            f"{START_AT} AS valid_from",
            f"{END_AT} AS valid_to",
            "on_hand",
            "price",
            "on_hand * price AS stock_value",
        )
        return cast_amounts_to_double(view.publish(timeline), "stock_value")
