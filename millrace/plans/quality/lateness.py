"""Profiles of late-arriving data and the impact of dropping it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from millrace.columns import END_AT, LOAD_NO, START_AT
from millrace.functions.dates import epoch_micros
from millrace.functions.sql import named
from millrace.operators.changes import build_history
from millrace.operators.lookup import lookup
from millrace.plans.retail import PRODUCTS
from millrace.sinks.workspace import Workspace
from millrace.sources.tables import read_table

# The event-time column of each source table.
EVENT_TIME_COLUMNS = {
    "sales_raw": "sold_at",
    "sale_corrections": "corrected_at",
    "products_raw": "updated_at",
    "stock_raw": "updated_at",
    "sensor_readings": "read_at",
}
# Maps each count column of the late-arrival profile to its allowed lateness.
LATENESS_THRESHOLDS = {
    "late_rows": "0 DAYS",
    "over_1_day": "1 DAY",
    "over_7_days": "7 DAYS",
    "over_30_days": "30 DAYS",
}


def compute_prior_watermarks(df: DataFrame, key_col: str, time_col: str) -> DataFrame:
    """Return the watermark ``mark`` per key and load: the key's maximum ``time_col`` in earlier loads, or null."""
    prior_loads = (
        Window.partitionBy(key_col)
        .orderBy(LOAD_NO)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_event_times = df.groupBy(key_col, LOAD_NO).agg(F.max(time_col).alias("highest"))
    return max_event_times.select(
        key_col, LOAD_NO, F.max("highest").over(prior_loads).alias("mark")
    )


def late_arrival_profile(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count rows older than the maximum event time of earlier loads, per source, load and lateness threshold.

    A watermark with that delay would drop these rows, so the counts show whether a source can safely use one.
    The watermarks are materialized first, so Spark knows the table is small and joins it without shuffling the sources.
    """
    source_dfs = (
        read_table(spark, source, name).select(
            lit(name).alias("dataset"), LOAD_NO, col(time_col).alias("happened_at")
        )
        for name, time_col in EVENT_TIME_COLUMNS.items()
    )
    events = reduce(DataFrame.union, source_dfs)
    view = Workspace(spark, target).view(
        "arrival_marks", "The newest time that each source had before each load."
    )
    watermarks = view.publish(
        compute_prior_watermarks(events, "dataset", "happened_at")
    )
    late_count_exprs = {
        name: f"count_if(happened_at < mark - INTERVAL {delay})"
        for name, delay in LATENESS_THRESHOLDS.items()
    }
    return (
        lookup(events, watermarks, ["dataset", LOAD_NO])
        .groupBy("dataset", LOAD_NO)
        .agg(
            *named(
                {
                    "row_count": "count(*)",
                    "untimed_rows": "count_if(happened_at IS NULL)",
                    **late_count_exprs,
                }
            )
        )
    )


def late_change_impact(spark: SparkSession, source: str) -> DataFrame:
    """List the products whose history is wrong if late changes are ignored, to help decide when to rebuild it.

    ``misreported_seconds`` is the total time for which the missed versions were valid.
    """
    change_log = read_table(spark, source, "products_raw")
    watermarks = compute_prior_watermarks(change_log, "product_id", "updated_at")
    is_late = col(START_AT) < col("mark")
    duration_micros = epoch_micros(col(END_AT)) - epoch_micros(col(START_AT))
    return (
        lookup(
            build_history(change_log, PRODUCTS.keeping(LOAD_NO)),
            watermarks,
            ["product_id", LOAD_NO],
            spread_by=START_AT,
            probed=change_log,
        )
        .groupBy("product_id")
        .agg(
            count("*").alias("versions"),
            count_if(is_late).alias("missed_versions"),
            F.min(when(is_late, col(START_AT))).alias("wrong_since"),
            (F.sum(when(is_late, duration_micros)) / 1e6).alias("misreported_seconds"),
        )
        .filter("missed_versions > 0")
    )
