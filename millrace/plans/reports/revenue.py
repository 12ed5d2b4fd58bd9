"""Revenue by day and by dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from millrace.columns import LOAD_NO
from millrace.functions.money import mean
from millrace.operators.changes import current_rows
from millrace.operators.lookup import lookup
from millrace.operators.ranking import lowest_first_rank, top_row_per_key
from millrace.operators.tally import ObservedMetrics
from millrace.plans.refresh.corrections import apply_corrections
from millrace.plans.retail import (
    CUSTOMERS,
    PRODUCTS,
    union_sales_feeds,
    read_parsed_sales,
    marked_up_total,
    get_markup_rate,
    cast_amounts_to_double,
    with_parsed_date,
)
from millrace.sinks.workspace import Workspace
from millrace.sources.tables import read_table

IS_REPORTABLE = "coalesce(date IS NOT NULL AND revenue > 0, false)"

# Row count reconciliation across all feeds: the last four counts sum to ``received_rows``.
CLEANING_COUNTS = {
    "received_rows": "coalesce(sum(deliveries), 0)",
    "repeated_rows": "coalesce(sum(deliveries - 1), 0)",
    "deleted_sales": "count_if(cancelled)",
    "dropped_sales": f"count_if(NOT cancelled AND NOT {IS_REPORTABLE})",
    "trusted_sales": f"count_if(NOT cancelled AND {IS_REPORTABLE})",
}


def gold_daily_average(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the average marked-up sale per day. Sales with null revenue are counted but not averaged."""
    by_date = read_parsed_sales(spark, source).groupBy("date")
    averages = by_date.agg(
        count("*").alias("sale_rows"),
        count("revenue").alias("priced_rows"),
        mean(marked_up_total(get_markup_rate(spark)), count("revenue")).alias(
            "average_revenue"
        ),
    )
    return (
        Workspace(spark, target)
        .view("daily_average", "Gold: the average sale per day.")
        .publish(averages)
    )


def gold_revenue_by_dimensions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish revenue by store division, product category and customer segment, grouping unknown values under null.

    Sales are pre-aggregated by division, segment and product, so the product join sees only a few rows per product.
    """
    divisions = read_table(spark, source, "stores").select("store_id", "division")
    segments = current_rows(
        read_table(spark, source, "customers_raw"), CUSTOMERS.keeping("segment")
    )
    categories = current_rows(
        read_table(spark, source, "products_raw"), PRODUCTS.keeping("category")
    )
    revenue_totals = (
        read_table(spark, source, "sales_raw")
        .transform(lookup, segments, ["customer_id"], spread_by="sale_id")
        .transform(lookup, divisions, ["store_id"])
        .groupBy("division", "segment", "product_id")
        .agg(count("*").alias("sale_rows"), F.sum("revenue").alias("revenue"))
        .transform(lookup, categories, ["product_id"])
        .groupBy("division", "category", "segment")
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            marked_up_total(get_markup_rate(spark)),
        )
    )
    view = Workspace(spark, target).view(
        "revenue_by_dimensions", "Gold: revenue by division, category and segment."
    )
    return cast_amounts_to_double(view.publish(revenue_totals), "total_revenue")


def publish_trusted_sales(
    workspace: Workspace, bronze: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Replace silver with deduplicated, corrected, valid sales, and log counts of excluded bronze rows by reason."""
    silver = workspace.view(
        "trusted_sales", "Silver: each valid sale once, as corrected."
    )
    log_schema = ", ".join(f"{name} bigint" for name in ("version", *CLEANING_COUNTS))
    audit_log = workspace.log(
        "trusted_sales_log",
        "Why rows of all_sales are not in trusted_sales.",
        log_schema,
    )

    projected = bronze.select("sale_id", LOAD_NO, "feed_no", "date", "revenue")
    deduplicated = top_row_per_key(
        projected,
        ["sale_id"],
        lowest_first_rank([LOAD_NO, "feed_no"]),
        {"deliveries": "count(*)"},
    )
    metrics = ObservedMetrics(
        with_parsed_date(apply_corrections(deduplicated, corrections)), CLEANING_COUNTS
    )
    valid_sales = metrics.rows.filter(f"NOT cancelled AND {IS_REPORTABLE}").drop(
        "cancelled", "deliveries"
    )
    version = silver.next_version()
    with silver.staging(valid_sales, version):
        audit_log.record(
            f"version-{version}", [{"version": version, **metrics.result()}]
        )
    return silver.read(version)


def trusted_daily_revenue(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish daily revenue from all sales feeds after deduplication, correction and validation."""
    workspace = Workspace(spark, target)
    bronze = workspace.view(
        "all_sales", "Bronze: the rows of all sales feeds."
    ).publish(union_sales_feeds(spark, source))
    silver = publish_trusted_sales(
        workspace, bronze, read_table(spark, source, "sale_corrections")
    )
    daily_revenue = silver.groupBy("date").agg(
        count("*").alias("sale_count"), marked_up_total(get_markup_rate(spark))
    )
    return cast_amounts_to_double(
        workspace.view("trusted_daily", "Gold: trusted revenue per day.").publish(
            daily_revenue
        ),
        "total_revenue",
    )
