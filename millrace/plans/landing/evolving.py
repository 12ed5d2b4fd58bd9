"""Ingest JSON with schema inference and evolution, inferring columns and types from every input line."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, struct

from millrace.columns import LOAD_NO
from millrace.functions.sql import quoted
from millrace.operators.inference import OTHER_FIELDS, Field
from millrace.operators.merging import Accumulate
from millrace.plans.landing.typed import land_payloads
from millrace.plans.retail import build_load_feed
from millrace.sinks.inferred import InferredTable
from millrace.sinks.workspace import Workspace
from millrace.streaming.appends import build_schema_inference_flow

COLUMN_REPORT_SCHEMA = "array<struct<column_name: string, first_load: int, filled_rows: bigint, null_rows: bigint>>"
REFRESH_LOG_SCHEMA = "load_no int, added_fields int, retyped_fields int, refresh_mode string, processed_rows bigint, view_rows bigint"
# A multi-part load counts as a full refresh if any part was one: min picks 'full', which sorts before 'incremental'.
REFRESH_STATS_PER_LOAD = Accumulate(
    [LOAD_NO],
    {
        "added_fields": "sum",
        "retyped_fields": "sum",
        "refresh_mode": "min",
        "processed_rows": "sum",
        "view_rows": "max",
    },
)


def ingest_with_schema_inference(
    workspace: Workspace,
    source: str,
    source_table: str = "web_landing",
    target_table: str = "web_documents",
) -> InferredTable:
    """Ingest new landing files from ``source_table`` into ``target_table``, one batch per load."""
    table = workspace.inferred_table(
        target_table, f"Bronze: a column for every field of {source_table}."
    )
    landing = land_payloads(workspace, source, source_table, into=target_table)
    build_schema_inference_flow(workspace, landing.stream(), "payload", table).follow(
        landing
    )
    return table


def landing_inferred_table(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest JSON objects into a fully typed table, inferring structs and arrays for nested fields.

    Integers widen to decimals, or to doubles when the cast is lossless. Other type conflicts fall back to string.
    """
    return ingest_with_schema_inference(Workspace(spark, target), source).read()


def shipment_inferred_table(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest carrier shipment notices, widening numeric types and adding struct fields without data loss."""
    return ingest_with_schema_inference(
        Workspace(spark, target), source, "shipment_landing", "shipments"
    ).read()


def landing_schema_evolution(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Add a bronze column for each new field, and report each field's first load and its non-null and null counts."""
    table = ingest_with_schema_inference(Workspace(spark, target), source)
    df = table.read()
    stats_expr = array(*map(_column_stats, table.fields().values())).cast(
        COLUMN_REPORT_SCHEMA
    )
    report = df.agg(stats_expr.alias("report")).selectExpr("inline(report)")
    if OTHER_FIELDS not in df.columns:
        return report
    other_field_stats = (
        df.select(LOAD_NO, explode(OTHER_FIELDS))
        .groupBy("key")
        .agg(F.min(LOAD_NO), count("*").alias("filled"))
    )
    return report.union(
        other_field_stats.withColumn("null_rows", df.count() - col("filled"))
    )


def refresh_mode_on_schema_change(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh a view incrementally for additive schema changes or fully for type changes, and log the mode used."""
    workspace = Workspace(spark, target)
    view = workspace.inferred_table(
        "web_fields", "Every field of the web log, rebuilt when one changes type."
    )
    log = workspace.log(
        "web_fields_refreshes",
        "How each load refreshed web_fields.",
        REFRESH_LOG_SCHEMA,
    )
    feed = build_load_feed(workspace, source, "web_landing", "payload", into=view.name)
    for delivery in feed.deliveries():
        refresh = view.add(
            *feed.read(delivery),
            "payload",
            delivery.number,
            lambda: feed.read(*feed.arrived())[0],
        )
        outcome = {
            "refresh_mode": "full" if refresh.full else "incremental",
            "view_rows": refresh.table_rows,
        }
        log.record(
            f"delivery-{delivery.number}",
            [{LOAD_NO: delivery.load, **asdict(refresh), **outcome}],
        )
    return REFRESH_STATS_PER_LOAD.merge(log.read())


def _column_stats(field: Field) -> Column:
    non_null_count = count(quoted(field.column))
    return struct(
        lit(field.name),
        lit(field.first_load),
        non_null_count,
        count("*") - non_null_count,
    )
