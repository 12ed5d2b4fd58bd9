"""Clean and aggregate cold-chain sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trim

from millrace.functions.dates import floor_to_minutes
from millrace.functions.money import mean
from millrace.functions.text import ascii_lower, parse_reading
from millrace.operators.merging import Accumulate
from millrace.plans.retail import build_load_feed, cast_amounts_to_double
from millrace.sinks.table import Batch
from millrace.sinks.view import register_temp_view
from millrace.sinks.workspace import Workspace
from millrace.sources.tables import stream_table
from millrace.streaming.appends import build_append_flow, append_unseen
from millrace.streaming.flow import Flow

HOUR_KEYS = ("sensor_id", "metric", "hour_start")
HOURLY_STATS = Accumulate(
    HOUR_KEYS,
    {"readings": "sum", "min_value": "min", "max_value": "max", "total": "sum"},
)


def clean_readings(readings: DataFrame) -> DataFrame:
    """Normalize ``metric`` and ``reading``, then drop rows without a sensor, timestamp, metric or numeric value."""
    normalized_columns = {
        "metric": ascii_lower(trim("metric")),
        "reading": parse_reading(trim("reading")),
    }
    is_valid = "sensor_id IS NOT NULL AND read_at IS NOT NULL AND metric <> '' AND reading IS NOT NULL"
    return readings.withColumns(normalized_columns).filter(is_valid)


def aggregate_hourly_stats(readings: DataFrame) -> DataFrame:
    """Compute partial aggregates per sensor, metric and hour that can be merged across batches."""
    readings_with_hour = clean_readings(readings).withColumn(
        "hour_start", floor_to_minutes(col("read_at"), 60)
    )
    return readings_with_hour.groupBy(*HOURLY_STATS.keys).agg(
        count("*").alias("readings"),
        F.min("reading").alias("min_value"),
        F.max("reading").alias("max_value"),
        F.sum("reading").alias("total"),
    )


def sensor_stream_cleanup(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Filter, clean, cast and rename raw readings in a temporary view, then append the valid rows to silver."""
    workspace = Workspace(spark, target)
    cleaned = clean_readings(
        stream_table(workspace.flow_session, source, "sensor_readings")
    ).selectExpr(
        "reading_id",
        "sensor_id AS device_id",
        "store_id",
        "metric",
        "reading AS measured_value",
        "read_at AS measured_at",
    )
    view = register_temp_view("clean_readings_view", cleaned)
    table = workspace.append_table(
        "device_metrics", "Silver: the usable sensor readings, typed."
    )
    build_append_flow(
        workspace,
        "clean_readings",
        view,
        table,
        "Stores the readings that pass the view.",
    ).run()
    return table.read()


def stream_hourly_sensor_metrics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain hourly statistics per sensor and metric, deduplicating readings and including all late arrivals."""
    workspace = Workspace(spark, target)
    deduped = workspace.append_table(
        "unique_readings", "The first delivery of each sensor reading.", ["reading_id"]
    )
    hourly_table = workspace.merge_table(
        "hourly_metrics", "Gold: readings per sensor, metric and hour.", HOURLY_STATS
    )
    columns = ("reading_id", "sensor_id", "metric", "reading", "read_at")
    feed = build_load_feed(
        workspace, source, "sensor_readings", *columns, into=hourly_table.name
    )
    hourly_table.create(aggregate_hourly_stats(*feed.empty()).schema)

    def process_batch(df: DataFrame, batch: Batch) -> None:
        hourly_table.upsert(
            aggregate_hourly_stats(append_unseen(deduped, ["reading_id"], df, batch)),
            batch.number,
        )

    Flow(workspace.progress(hourly_table.name), feed, process_batch).follow()
    hourly_stats = (
        hourly_table.settle()
        .read()
        .withColumn("mean_value", mean(col("total"), col("readings")))
    )
    return cast_amounts_to_double(hourly_stats.drop("total"), "min_value", "max_value")
