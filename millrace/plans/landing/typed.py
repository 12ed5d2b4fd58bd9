"""Ingest JSON with an explicit schema. A malformed field does not affect the other fields in its record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from millrace.columns import LOAD_NO
from millrace.functions.json import DOCUMENT, has_value, with_json_fields
from millrace.sinks.workspace import Workspace
from millrace.sources.landing import LandingFolder
from millrace.sources.tables import read_table
from millrace.streaming.appends import build_append_flow, build_routing_flow

EVENT_FIELDS = {
    "id": "bigint",
    "ts": "timestamp_ntz",
    "visitor": "string",
    "action": "string",
    "customer_id": "bigint",
    "product_id": "bigint",
    "url": "string",
}


def land_payloads(
    workspace: Workspace, source: str, source_table: str, into: str
) -> LandingFolder:
    """Return a landing folder that stages source payloads as JSON Lines files, load by load, for the table ``into``."""
    source_df = read_table(workspace.flow_session, source, source_table)
    return LandingFolder(
        source_df, "payload", workspace.inventory(into, f"{source_table}_lines")
    )


def parse_events(lines: DataFrame) -> DataFrame:
    """Drop blank lines and parse each payload into a JSON document and the ``EVENT_FIELDS`` columns."""
    return with_json_fields(
        lines.filter("trim(payload) <> ''"), "payload", EVENT_FIELDS
    )


def rejection_reason() -> Column:
    """Return the first validation error for a parsed event, or null if it is valid."""
    is_invalid_customer, is_invalid_product = (
        has_value(name) & isnull(name) for name in ("customer_id", "product_id")
    )
    return (
        when(isnull(DOCUMENT), "not_an_object")
        .when(isnull("id"), "bad_id")
        .when(isnull("ts"), "bad_ts")
        .when(is_invalid_customer | is_invalid_product, "wrong_type")
    )


def landing_json_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append each landing file once to a typed bronze table, keeping malformed lines in ``corrupt_line``."""
    workspace = Workspace(spark, target)
    bronze = workspace.append_table(
        "web_events", "Bronze: every line of the web log, typed."
    )
    landing = land_payloads(workspace, source, "web_landing", into=bronze.name)
    corrupt_line = when(isnull(DOCUMENT), col("payload")).alias("corrupt_line")
    events = parse_events(landing.stream()).select(LOAD_NO, *EVENT_FIELDS, corrupt_line)
    build_append_flow(
        workspace, "landed_files", events, bronze, "Reads newly landed files."
    ).follow(landing)
    return bronze.read()


def landing_bad_line_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine malformed or mistyped lines instead of writing them to bronze, and return them with the reason.

    Parsing dominates the cost, so each line is parsed once and routed rather than filtered separately per table.
    """
    workspace = Workspace(spark, target)
    bronze = workspace.append_table(
        "valid_web_events", "Bronze: the sound lines of the web log."
    )
    quarantine = workspace.append_table(
        "quarantined_web_lines", "Web log lines that need repair, as landed."
    )
    landing = land_payloads(workspace, source, "web_landing", into="web_line_triage")
    is_valid = isnull("reason")
    routed_events = (
        parse_events(landing.stream())
        .select(LOAD_NO, *EVENT_FIELDS, "payload", rejection_reason().alias("reason"))
        .withColumn("payload", when(~is_valid, col("payload")))
        .withColumn(
            "table_name", when(is_valid, bronze.name).otherwise(quarantine.name)
        )
    )
    bronze.create(routed_events.select(LOAD_NO, *EVENT_FIELDS).schema)
    quarantine.create(routed_events.select(LOAD_NO, "payload", "reason").schema)
    build_routing_flow(
        workspace, "web_line_triage", routed_events, "table_name", [bronze, quarantine]
    ).follow(landing)
    return quarantine.read()
