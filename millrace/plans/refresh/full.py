"""Views that cannot be updated incrementally, so each refresh recomputes and overwrites them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    countDistinct,
    desc,
    explode,
    expr,
    month,
    sequence,
    sort_array,
    unix_date,
    year,
    zeroifnull,
)

from millrace.columns import LOAD_NO
from millrace.functions.money import apply_markup
from millrace.functions.search import constant_array, count_at_most
from millrace.operators.ranking import top_rows_per_key
from millrace.plans.retail import (
    read_parsed_sales,
    marked_up_total,
    get_markup_rate,
    cast_amounts_to_double,
)
from millrace.sinks.workspace import Workspace
from millrace.sources.loads import get_latest_load
from millrace.sources.tables import read_table

MEDIAN_WINDOW_DAYS = 7


def compute_store_trends(sales: DataFrame, rate: str) -> DataFrame:
    """Compute each store's daily total, running total and moving median. Windows run over one row per store and day."""
    daily_totals = sales.groupBy("store_id", "date").agg(marked_up_total(rate)).dropna()
    store_window = Window.partitionBy("store_id").orderBy(unix_date("date"))
    trailing_totals = sort_array(
        collect_list("total_revenue").over(
            store_window.rangeBetween(1 - MEDIAN_WINDOW_DAYS, 0)
        )
    )
    trends = daily_totals.withColumns(
        {
            "running_revenue": F.sum("total_revenue").over(store_window),
            "week": trailing_totals,
        }
    )
    median = "CAST(week[(size(week) - 1) div 2] + week[size(week) div 2] AS DOUBLE) / 2"
    return trends.withColumn("median_7d", expr(median)).drop("week")


def full_refresh_moving_median(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish store trends without the latest load, then fully refresh them, since a late sale affects all later days."""
    view = Workspace(spark, target).view(
        "store_trends", "Running and median daily revenue per store."
    )
    sales = read_parsed_sales(spark, source)
    rate = get_markup_rate(spark)
    if not view.versions.numbers():
        view.publish(
            compute_store_trends(
                sales.filter(col(LOAD_NO) < get_latest_load(sales)), rate
            )
        )
    return cast_amounts_to_double(
        view.publish(compute_store_trends(sales, rate)),
        "total_revenue",
        "running_revenue",
    )


def top_products_per_day(
    spark: SparkSession, source: str, target: str | None = None, places: int = 10
) -> DataFrame:
    """Publish each day's best-selling products with their share of that day's total revenue."""
    sales = read_parsed_sales(spark, source).filter(
        "revenue > 0 AND product_id IS NOT NULL AND date IS NOT NULL"
    )
    product_totals = sales.groupBy("date", "product_id").agg(
        marked_up_total(get_markup_rate(spark))
    )
    top_products = top_rows_per_key(
        product_totals,
        ["date"],
        [desc("total_revenue"), asc("product_id")],
        places,
        "rank_no",
    )
    daily_totals = product_totals.groupBy("date").agg(
        F.sum("total_revenue").cast("double").alias("day_revenue")
    )
    ranking = top_products.join(daily_totals, "date").selectExpr(
        "date",
        "rank_no",
        "product_id",
        "total_revenue",
        "CAST(total_revenue AS DOUBLE) / day_revenue AS revenue_share",
    )
    view = Workspace(spark, target).view(
        "top_products", f"The {places} best-selling products of each day."
    )
    return cast_amounts_to_double(view.publish(ranking), "total_revenue")


def band_floor(revenue: Column, promotions: DataFrame) -> Column:
    """Round ``revenue`` down to the nearest promotion band boundary, which falls in the same bands.

    This lets sales aggregate to a few rows per day. Promotions are a fixed list, so their boundaries are safe to collect.
    """
    boundaries_df = (
        promotions.selectExpr("explode(array(min_revenue, max_revenue))")
        .dropna()
        .distinct()
    )
    boundaries = sorted(row[0] for row in boundaries_df.collect())
    lower_sentinel = min(boundaries, default=0) - 1
    return constant_array([lower_sentinel, *boundaries], "decimal(20,2)")[
        count_at_most(revenue, boundaries, "decimal(18,2)")
    ]


def match_promotions(promotions: DataFrame, totals: DataFrame) -> DataFrame:
    """Range join each promotion to the ``totals`` within its date range and amount band.

    The month is the join key: each promotion is exploded to one row per month that overlaps the sales date range,
    and each row is compared only with that month's totals.
    """
    date_range = totals.agg(
        expr("struct(min(date) AS first_day, max(date) AS last_day)")
    ).scalar()
    promotion_months = (
        promotions.withColumn("span", date_range)
        .selectExpr(
            "*",
            "greatest(first_day, span.first_day) AS since",
            "least(last_day, span.last_day) AS until",
        )
        .filter("since <= until")
        .withColumn(
            "month", explode(sequence(_month_number("since"), _month_number("until")))
        )
    )
    return (
        promotion_months.join(
            totals.withColumn("month", _month_number("date")), "month"
        )
        .filter("date BETWEEN since AND until")
        .filter(
            "coalesce(amount >= min_revenue, true) AND coalesce(amount < max_revenue, true)"
        )
    )


def promotion_window_revenue(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish sales totals per promotion, matching on date and amount ranges since there is no shared join key.

    Sales are pre-aggregated by day and amount band, so the join size does not grow with the number of sales.
    """
    workspace = Workspace(spark, target)
    promotions = read_table(spark, source, "promotions")
    banded_sales = (
        read_parsed_sales(spark, source)
        .filter("revenue IS NOT NULL AND date IS NOT NULL")
        .groupBy("date", band_floor(col("revenue"), promotions).alias("amount"))
        .agg(count("*").alias("sales"), F.sum("revenue").alias("revenue"))
    )
    totals = workspace.view(
        "banded_daily_sales", "Sales per day and promotion amount band."
    ).publish(banded_sales)
    promotion_totals = (
        match_promotions(promotions, totals)
        .groupBy("promo_id")
        .agg(
            F.sum("sales").alias("sales"),
            countDistinct("date").alias("days"),
            F.sum("revenue").alias("revenue"),
        )
    )
    result = promotions.join(promotion_totals, "promo_id", "left").select(
        "promo_id",
        "promo_name",
        zeroifnull("sales").alias("sale_rows"),
        zeroifnull("days").alias("sale_days"),
        apply_markup(zeroifnull("revenue"), get_markup_rate(spark)).alias(
            "total_revenue"
        ),
    )
    view = workspace.view(
        "promotion_revenue", "The sales that fall under each promotion."
    )
    return cast_amounts_to_double(view.publish(result), "total_revenue")


def _month_number(date_col: str) -> Column:
    return year(date_col) * 12 + month(date_col)
