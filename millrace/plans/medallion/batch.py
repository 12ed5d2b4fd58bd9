"""Batch medallion pipeline for sales. Each layer is a materialized view built from the previous persisted layer."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from millrace.functions.money import apply_markup
from millrace.operators.joins import line_up
from millrace.plans.retail import (
    read_parsed_sales,
    marked_up_total,
    get_markup_rate,
    cast_amounts_to_double,
)
from millrace.sinks.view import MaterializedView
from millrace.sinks.workspace import Workspace

DAILY_REVENUE_DESC_SQL = """
    SELECT date,
           CAST(total_revenue AS DOUBLE) AS total_revenue,
           CAST(row_number() OVER (ORDER BY date DESC NULLS LAST) AS BIGINT) AS row_no
    FROM cur_sales
    ORDER BY date DESC NULLS LAST"""


def with_markup(sales: DataFrame, rate: str) -> DataFrame:
    """Multiply each sale's revenue by ``rate`` for the silver layer."""
    return sales.withColumn("revenue", apply_markup(col("revenue"), rate))


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Compute exact daily revenue totals for the gold layer from a batch or streaming DataFrame."""
    return sales.groupBy("date").agg(F.sum("revenue").alias("total_revenue"))


def get_bronze_view(workspace: Workspace) -> MaterializedView:
    return workspace.view("src_sales", "Bronze: every delivered sale, its date parsed.")


def get_gold_view(workspace: Workspace) -> MaterializedView:
    return workspace.view("cur_sales", "Gold: marked-up revenue per day.")


def publish_bronze(workspace: Workspace, source: str) -> DataFrame:
    """Overwrite the bronze layer and return the persisted data."""
    return get_bronze_view(workspace).publish(
        read_parsed_sales(workspace.spark, source)
    )


def publish_silver(
    workspace: Workspace, bronze: DataFrame, settings: Mapping[str, str] | None
) -> DataFrame:
    """Overwrite the silver layer and return the persisted data."""
    rate = get_markup_rate(workspace.spark, settings)
    return workspace.view(
        "enr_sales", f"Silver: sales with revenue times {rate}."
    ).publish(with_markup(bronze, rate))


def bronze_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish only the bronze layer: all raw sales, with a parsed date that is null if malformed."""
    return publish_bronze(Workspace(spark, target), source)


def silver_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish bronze and silver, and return the marked-up sales used by row-level reports."""
    workspace = Workspace(spark, target)
    return cast_amounts_to_double(
        publish_silver(workspace, publish_bronze(workspace, source), settings),
        "revenue",
    )


def batch_medallion_daily_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish the bronze, silver and gold layers from raw sales, and return daily revenue.

    No rows are filtered out: sales with a missing or malformed date are grouped under a null date.
    """
    workspace = Workspace(spark, target)
    silver = publish_silver(workspace, publish_bronze(workspace, source), settings)
    return cast_amounts_to_double(
        get_gold_view(workspace).publish(daily_revenue(silver)), "total_revenue"
    )


def explore_daily_revenue(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish daily revenue, then query the registered view with SQL in descending date order.

    The unpartitioned ``row_number`` window runs in a single task, which is safe because there is only one row per day.
    """
    gold = get_gold_view(Workspace(spark, target))
    gold.publish(
        read_parsed_sales(spark, source)
        .groupBy("date")
        .agg(marked_up_total(get_markup_rate(spark)))
    )
    gold.register()
    return spark.sql(DAILY_REVENUE_DESC_SQL)


def layer_reconciliation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reconcile daily row counts and revenue across layers when silver keeps only sales with positive revenue.

    Each metric is computed from its own persisted layer, so row loss in any layer appears in the report.
    """
    workspace = Workspace(spark, target)
    has_positive_revenue = coalesce(col("revenue") > 0, lit(False))
    bronze = publish_bronze(workspace, source)
    positive_sales = with_markup(
        bronze.filter(has_positive_revenue), get_markup_rate(spark)
    )
    silver = workspace.view(
        "earning_sales", "Silver: the sales with positive revenue, marked up."
    ).publish(positive_sales)
    gold = workspace.view("earning_days", "Gold: positive revenue per day.").publish(
        daily_revenue(silver)
    )

    bronze_stats = bronze.groupBy("date").agg(
        count("*").alias("bronze_rows"),
        F.sum("revenue").alias("bronze_revenue"),
        F.sum(when(~has_positive_revenue, col("revenue"))).alias("dropped_revenue"),
    )
    silver_stats = silver.groupBy("date").agg(count("*").alias("silver_rows"))
    gold_stats = gold.withColumnRenamed("total_revenue", "gold_revenue")
    amount_columns = ("bronze_revenue", "dropped_revenue", "gold_revenue")
    report = cast_amounts_to_double(
        line_up(["date"], bronze_stats, silver_stats, gold_stats), *amount_columns
    ).fillna(0)
    return report.selectExpr(
        "date",
        "bronze_rows",
        "silver_rows",
        "bronze_rows - silver_rows AS dropped_rows",
        *amount_columns,
    )
