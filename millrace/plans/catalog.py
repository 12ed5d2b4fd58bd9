"""Registry of jobs by name, and the reference SQL that defines their expected results."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from millrace.plans.cdc import current, guarded, history, rebuild, vendors
from millrace.plans.estimates import learned, sketched
from millrace.plans.events import clicks, enrichment, sensors
from millrace.plans.flows import central, divisions, erasure, regional
from millrace.plans.landing import evolving, typed
from millrace.plans.medallion import batch, stream
from millrace.plans.quality import audits, gates, lateness, streams, totals
from millrace.plans.refresh import corrections, full, incremental
from millrace.plans.reports import customers, products, revenue
from millrace.plans.whole import published, run, scheduled

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        batch.bronze_sales,
        batch.silver_sales,
        batch.batch_medallion_daily_revenue,
        batch.explore_daily_revenue,
        batch.layer_reconciliation,
        stream.stream_silver_sales,
        stream.stream_medallion_daily_revenue,
        stream.silver_sales_crash_restart,
        stream.full_refresh_streaming_tables,
        stream.daily_revenue_restatements,
        regional.regional_append_flows,
        regional.append_flows_differing_columns,
        regional.append_flow_added_later,
        regional.regional_daily_comparison,
        divisions.parameterized_division_tables,
        divisions.division_routed_tables,
        central.incremental_run_ledger,
        central.stream_dedupe_sales,
        erasure.customer_erasure,
        rebuild.latest_change_per_product,
        rebuild.scd2_history_rebuild,
        rebuild.scd2_tracked_columns,
        rebuild.catalog_as_of_month_starts,
        rebuild.stock_price_timeline,
        current.products_cdc_scd1,
        current.products_merge_upsert,
        current.scd1_with_deletes,
        current.stock_scd1_composite_key,
        current.scd1_change_feed,
        history.products_cdc_scd2,
        history.scd2_current_versions,
        history.scd2_with_deletes,
        history.customers_scd2_by_version,
        history.scd2_late_history_repair,
        history.stream_scd2_tracked_columns,
        history.cdc_outcome_audit,
        history.products_cdc_fan_out,
        vendors.vendor_tables,
        guarded.cdc_quality_rules,
        gates.products_quality_gate,
        gates.publish_rollback_last_good,
        gates.strict_date_gate,
        gates.quarantine_bad_sales,
        gates.readmit_corrected_sales,
        streams.expect_warn_keep_all,
        streams.expect_drop_positive_revenue,
        streams.quality_violation_log,
        streams.stream_fail_and_resume,
        totals.running_totals_quality_rules,
        audits.customer_email_validity,
        audits.email_audit_by_domain,
        audits.duplicate_sale_audit,
        audits.orphan_reference_audit,
        lateness.late_arrival_profile,
        lateness.late_change_impact,
        typed.landing_json_ingest,
        typed.landing_bad_line_quarantine,
        evolving.landing_inferred_table,
        evolving.shipment_inferred_table,
        evolving.landing_schema_evolution,
        evolving.refresh_mode_on_schema_change,
        incremental.incremental_refresh_store_daily,
        incremental.refresh_after_dimension_change,
        corrections.refresh_filtered_view,
        corrections.refresh_after_corrections,
        full.full_refresh_moving_median,
        full.top_products_per_day,
        full.promotion_window_revenue,
        sensors.sensor_stream_cleanup,
        sensors.stream_hourly_sensor_metrics,
        clicks.stream_web_sessions,
        clicks.stream_view_to_sale_attribution,
        enrichment.sales_at_list_price_as_of,
        enrichment.stream_enrich_with_current_product,
        revenue.gold_daily_average,
        revenue.gold_revenue_by_dimensions,
        revenue.trusted_daily_revenue,
        customers.gold_customer_dimension,
        customers.customer_identity_clusters,
        products.stock_value_by_store,
        products.product_successor_resolution,
        sketched.approx_distinct_customers,
        sketched.approx_revenue_quantiles,
        sketched.approx_frequent_products,
        sketched.approx_source_profile,
        learned.learned_price_bounds,
        learned.estimate_missing_revenue,
        learned.daily_revenue_forecast,
        learned.suggest_quality_rules,
        run.run_all_datasets,
        scheduled.scheduled_catch_up,
        published.streaming_tables_by_name,
    )
}


def get_expected_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query over the source tables, if one is stored next to its module."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]


def writes_tables(job: Job) -> bool:
    """Return whether a job takes a ``target`` directory. Jobs without one are read-only."""
    return "target" in inspect.signature(job).parameters
