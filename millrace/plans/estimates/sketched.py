"""Approximate distinct counts, quantiles and frequent items using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    isnull,
    kll_sketch_get_quantile_bigint,
    lit,
    struct,
)

from millrace.columns import LOAD_NO
from millrace.functions.money import from_cents, to_cents
from millrace.operators.merging import Accumulate
from millrace.operators.sketches import (
    update_frequent_items,
    distinct_sketch,
    quantile_sketch,
)
from millrace.plans.retail import LOADS_PER_BATCH, build_load_feed, with_parsed_date
from millrace.sinks.table import Batch
from millrace.sinks.workspace import Workspace
from millrace.sources.tables import read_table
from millrace.streaming.flow import Flow

PERIOD_GRAINS_SQL = "stack(3, 'day', date, 'month', trunc(date, 'MONTH'), 'all', NULL) AS (grain, period_start)"
BUYERS_PER_PERIOD = Accumulate(
    ["grain", "period_start"], {"sale_rows": "sum", "buyers": "hll_union_agg"}
)
REVENUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# With 2,000 counters, counts are underestimated by at most 0.05% of the total row count. A 0.4% threshold therefore
# reports every product with at least 0.5% of the rows and none with less than 0.4%.
PRODUCT_COUNTERS = 2000
FREQUENT_ITEM_THRESHOLD = 0.004


def build_buyer_sketches(
    sales: DataFrame, existing_sketches: DataFrame | None = None
) -> DataFrame:
    """Compute daily, monthly and overall row counts, buyer sketches and estimates, merging in ``existing_sketches``."""
    agg_exprs = (
        count("*").alias("sale_rows"),
        distinct_sketch(col("customer_id")).alias("buyers"),
    )
    daily_sketches = with_parsed_date(
        sales.filter("customer_id IS NOT NULL").groupBy("date").agg(*agg_exprs)
    )
    period_sketches = daily_sketches.filter("date IS NOT NULL").selectExpr(
        PERIOD_GRAINS_SQL, "sale_rows", "buyers"
    )
    if existing_sketches is not None:
        period_sketches = period_sketches.union(
            existing_sketches.select(period_sketches.columns)
        )
    return BUYERS_PER_PERIOD.merge(period_sketches).selectExpr(
        "*", "hll_sketch_estimate(buyers) AS approx_customers"
    )


def approx_distinct_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Incrementally update approximate distinct buyer counts per day, per month and overall.

    Distinct counts are not additive, but their sketches can be merged across loads and rolled up from days to months.
    """
    workspace = Workspace(spark, target)
    view = workspace.view(
        "distinct_buyers", "Sketched distinct customers per day, month and overall."
    )
    feed = build_load_feed(
        workspace, source, "sales_raw", "date", "customer_id", into=view.name
    )
    view.create(build_buyer_sketches(*feed.empty()).schema)
    sketches = view.read()
    for delivery in feed.deliveries():
        sketches = view.publish(
            build_buyer_sketches(*feed.read(delivery), sketches),
            version=delivery.number,
        )
    return sketches.drop("buyers")


def approx_revenue_quantiles(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the approximate p50, p90 and p99 sale amounts for each store."""
    sales = read_table(spark, source, "sales_raw").filter("revenue IS NOT NULL")
    sketch = quantile_sketch(to_cents(col("revenue")))
    quantiles_in_cents = kll_sketch_get_quantile_bigint(
        sketch, lit(list(REVENUE_QUANTILES.values()))
    )
    store_stats = sales.groupBy("store_id").agg(
        count("*").alias("sale_rows"), quantiles_in_cents.alias("cents")
    )
    quantile_columns = {
        name: from_cents(col("cents")[index]).cast("decimal(18,2)")
        for index, name in enumerate(REVENUE_QUANTILES)
    }
    view = Workspace(spark, target).view(
        "revenue_quantiles", "Sketched quantiles of sale amounts per store."
    )
    return view.publish(store_stats.withColumns(quantile_columns).drop("cents"))


def approx_frequent_products(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Track the most frequent products in the sales stream using a fixed number of counters."""
    workspace = Workspace(spark, target)
    view = workspace.view(
        "product_counters", "Bounded counts of the most frequent products."
    )
    feed = build_load_feed(workspace, source, "sales_raw", "product_id", into=view.name)
    product_feed = feed.transform(lambda sales: sales.select("product_id"))
    view.create(
        update_frequent_items(*product_feed.empty(), None, PRODUCT_COUNTERS).schema
    )

    def update_counters(products: DataFrame, batch: Batch) -> None:
        view.publish(
            update_frequent_items(products, view.read(), PRODUCT_COUNTERS),
            version=batch.number,
        )

    Flow(workspace.progress(view.name), product_feed, update_counters).follow(
        loads_at_once=LOADS_PER_BATCH
    )
    counters = view.read().selectExpr(
        "inline(counts) AS (approx_rows, product_id)", "total_rows"
    )
    frequent_products = counters.filter(
        col("approx_rows") >= FREQUENT_ITEM_THRESHOLD * col("total_rows")
    )
    return frequent_products.select("product_id", "approx_rows", "total_rows")


def approx_source_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile every column of each sales load in one pass to detect drift before a data quality rule fails."""
    sales = read_table(spark, source, "sales_raw")
    profiles = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_rows"),
            hll_sketch_estimate(distinct_sketch(col(name))).alias("approx_distinct"),
        )
        for name in sales.columns
        if name != LOAD_NO
    )
    return (
        sales.groupBy(LOAD_NO)
        .agg(array(*profiles).alias("profiles"))
        .selectExpr(LOAD_NO, "inline(profiles)")
    )
