"""Aggregates updated incrementally from each load, without rescanning historical sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from millrace.columns import LOAD_NO
from millrace.functions.money import apply_markup, mean
from millrace.functions.sql import named
from millrace.operators.changes import CHANGE_ORDER
from millrace.operators.merging import Accumulate
from millrace.plans.retail import (
    PRODUCT_LOG_COLUMNS,
    PRODUCTS,
    build_multi_table_feed,
    build_load_feed,
    marked_up_total,
    get_markup_rate,
    cast_amounts_to_double,
    with_parsed_date,
)
from millrace.sinks.workspace import Workspace

# Metric name -> (aggregate expression for one load, function that merges partial aggregates).
STORE_DAY_METRICS = {
    "sale_rows": ("count(*)", "sum"),
    "priced_rows": ("count(revenue)", "sum"),
    "total_revenue": ("sum(revenue)", "sum"),
    "min_revenue": ("min(revenue)", "min"),
    "max_revenue": ("max(revenue)", "max"),
    "refreshed_load": (f"max({LOAD_NO})", "max"),
}
STORE_DAY_AMOUNT_COLUMNS = ("total_revenue", "min_revenue", "max_revenue")
STORE_DAYS = Accumulate(
    ["store_id", "date"],
    {name: merge_func for name, (_, merge_func) in STORE_DAY_METRICS.items()},
)

# ``placement`` is a (change rank, category) struct, so its max holds the latest category.
PRODUCT_TOTALS = Accumulate(
    ["product_id"], {"sale_rows": "sum", "revenue": "sum", "placement": "max"}
)


def aggregate_by_store_day(sales: DataFrame, rate: str) -> DataFrame:
    """Compute mergeable partial aggregates of ``sales`` per store and day.

    Dates are parsed once per group, after aggregation. Each distinct malformed date string therefore produces
    its own null-date row; the merge combines these rows.
    """
    agg_exprs = named(
        {name: agg_expr for name, (agg_expr, _) in STORE_DAY_METRICS.items()}
    )
    daily_metrics = with_parsed_date(sales.groupBy(*STORE_DAYS.keys).agg(*agg_exprs))
    return daily_metrics.withColumns(
        {name: apply_markup(col(name), rate) for name in STORE_DAY_AMOUNT_COLUMNS}
    )


def incremental_refresh_store_daily(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Incrementally refresh the daily summary per store from new sales, including late-arriving ones.

    Averages cannot be merged, so the underlying sum and count are stored instead.
    """
    workspace = Workspace(spark, target)
    rate = get_markup_rate(spark)
    table = workspace.merge_table(
        "store_daily", "Marked-up sales per store and day.", STORE_DAYS
    )
    feed = build_load_feed(
        workspace, source, "sales_raw", "store_id", "date", "revenue", into=table.name
    )
    table.create(aggregate_by_store_day(*feed.empty(), rate).schema)
    for delivery in feed.deliveries():
        table.upsert(
            aggregate_by_store_day(*feed.read(delivery), rate), delivery.number
        )
    average = mean(col("total_revenue"), col("priced_rows")).alias("average_revenue")
    summary = (
        table.settle()
        .read()
        .select(
            *STORE_DAYS.keys,
            "sale_rows",
            *STORE_DAY_AMOUNT_COLUMNS,
            average,
            "refreshed_load",
        )
    )
    return cast_amounts_to_double(summary, *STORE_DAY_AMOUNT_COLUMNS)


def aggregate_by_product(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each product's sales totals and latest category as separate rows for the merge to combine."""
    sales_totals = sales.groupBy("product_id").agg(
        count("*").alias("sale_rows"), F.sum("revenue").alias("revenue")
    )
    latest_category = expr(
        f"max(struct({CHANGE_ORDER} AS rank, category)) AS placement"
    )
    return sales_totals.unionByName(
        PRODUCTS.accepted(changes).groupBy("product_id").agg(latest_category),
        allowMissingColumns=True,
    )


def aggregate_category_revenue(product_totals: DataFrame, rate: str) -> DataFrame:
    """Roll up product totals by each product's current category."""
    by_category = product_totals.filter("sale_rows > 0").groupBy("placement.category")
    return by_category.agg(F.sum("sale_rows").alias("sale_rows"), marked_up_total(rate))


def refresh_after_dimension_change(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish revenue per category after each load, restating past sales when a product changes category.

    The state between loads is one row per product with its cumulative sales and latest category. Sales and product
    changes both update that row, so recategorizing a product moves its total without rescanning historical sales.
    If a load arrived in several deliveries, only the version after the last one is returned.
    """
    workspace = Workspace(spark, target)
    rate = get_markup_rate(spark)
    product_totals = workspace.merge_table(
        "product_totals",
        "Each product's sales so far and its category.",
        PRODUCT_TOTALS,
    )
    view = workspace.view(
        "category_revenue", "Revenue per category, a version for each load."
    )
    required_columns = {
        "sales_raw": ("product_id", "revenue"),
        "products_raw": (*PRODUCT_LOG_COLUMNS, "category"),
    }
    feed = build_multi_table_feed(
        workspace, source, required_columns, into=product_totals.name
    )
    product_totals.create(aggregate_by_product(*feed.empty()).schema)

    def build_snapshot(load_no: int) -> DataFrame:
        return aggregate_category_revenue(product_totals.read(), rate).select(
            lit(load_no).alias(LOAD_NO), "*"
        )

    view.create(build_snapshot(0).schema)
    for delivery in feed.deliveries():
        product_totals.upsert(
            aggregate_by_product(*feed.read(delivery)), delivery.number
        )
        view.publish(build_snapshot(delivery.load), delivery.number)
    latest_version_by_load = {
        delivery.load: delivery.number for delivery in feed.arrived()
    }
    versions = view.read_versions("version").filter(
        col("version").isin(list(latest_version_by_load.values()))
    )
    return cast_amounts_to_double(versions.drop("version"), "total_revenue")
