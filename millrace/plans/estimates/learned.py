"""Price and revenue models, fitted with aggregations so that training rows are never collected or exported."""

from __future__ import annotations

from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    zeroifnull,
)

from millrace.columns import LOAD_NO
from millrace.functions.money import from_cents, apply_markup, unit_price_cents
from millrace.functions.sql import all_not_null
from millrace.operators.lookup import lookup
from millrace.operators.quantiles import exact_quantiles
from millrace.operators.rule_mining import evaluate_suggested_rules
from millrace.operators.trend import (
    aggregate_by_weekday,
    forecast_with_weekly_seasonality,
)
from millrace.plans.retail import deduplicate_sales, get_markup_rate
from millrace.session import run_concurrently
from millrace.sinks.workspace import Workspace
from millrace.sources.loads import get_latest_load
from millrace.sources.tables import read_table

MIN_TRAINING_ROWS = 10
OUTLIER_FENCE_MULTIPLIER = 3
MEDIAN = Fraction(1, 2)

FORECAST_DAYS = 14

PROFILED_TABLES = ("sales_raw", "products_raw", "customers_raw")


def learned_price_bounds(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Fit unit price bounds for each product on earlier loads, and count the outliers in the latest load.

    The bounds lie three interquartile ranges beyond the quartiles, which are robust to historical outliers.
    """
    sales = read_table(spark, source, "sales_raw")
    is_latest = col(LOAD_NO) == get_latest_load(sales)
    prices = sales.filter(
        "product_id IS NOT NULL AND revenue > 0 AND quantity > 0"
    ).select(
        "sale_id",
        LOAD_NO,
        "product_id",
        unit_price_cents(col("revenue"), col("quantity")).alias("cents"),
    )
    quartiles = exact_quantiles(
        prices.filter(~is_latest),
        ["product_id"],
        "cents",
        {"q1": Fraction(1, 4), "q3": Fraction(3, 4)},
        "training_rows",
    )
    fences = quartiles.filter(f"training_rows >= {MIN_TRAINING_ROWS}").selectExpr(
        "product_id",
        "training_rows",
        f"q1 - {OUTLIER_FENCE_MULTIPLIER} * (q3 - q1) AS low_cents",
        f"q3 + {OUTLIER_FENCE_MULTIPLIER} * (q3 - q1) AS high_cents",
    )
    bounds = (
        Workspace(spark, target)
        .view("price_bounds", "The plausible unit prices of each product.")
        .publish(fences)
    )

    is_outlier = ~col("cents").between(col("low_cents"), col("high_cents"))
    outlier_counts = (
        lookup(
            prices.filter(is_latest),
            bounds,
            ["product_id"],
            "inner",
            spread_by="sale_id",
        )
        .groupBy("product_id")
        .agg(
            count("*").alias("checked_rows"), count_if(is_outlier).alias("flagged_rows")
        )
    )
    return bounds.join(outlier_counts, "product_id", "left").select(
        "product_id",
        "training_rows",
        from_cents(col("low_cents")).cast("double").alias("low_price"),
        from_cents(col("high_cents")).cast("double").alias("high_price"),
        zeroifnull("checked_rows").alias("checked_rows"),
        zeroifnull("flagged_rows").alias("flagged_rows"),
    )


def estimate_missing_revenue(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate revenue for sales where it is missing, and for the latest load, which is held out as a test set.

    An estimate is the quantity times the product's median unit price in earlier loads; medians are robust to
    amounts entered 100 times too high. Unseen products fall back to the overall median, a null or zero
    quantity counts as one unit, and a negative quantity gives a refund.
    """
    raw_sales = read_table(spark, source, "sales_raw")
    is_latest = col(LOAD_NO) == get_latest_load(raw_sales)
    workspace = Workspace(spark, target)
    examples = deduplicate_sales(
        raw_sales, "product_id", "quantity", "revenue"
    ).selectExpr(
        "sale_id",
        LOAD_NO,
        "product_id",
        "revenue",
        "coalesce(nullif(quantity, 0), 1) AS units",
    )
    sales = workspace.view(
        "revenue_examples", "Each sale once, with the revenue model's inputs."
    ).publish(examples)

    training = sales.filter(~is_latest & isnotnull("revenue")).selectExpr(
        "stack(2, true, 0L, false, product_id) AS (is_overall, product_id)",
        "rint(CAST(revenue AS DOUBLE) * 100 / units) / 100 AS price",
    )
    medians = exact_quantiles(
        training.dropna(),
        ["is_overall", "product_id"],
        "price",
        {"unit_price": MEDIAN},
        "sales",
    )
    model = workspace.view(
        "unit_prices", "The median unit price per product and overall."
    ).publish(medians)

    overall_median = model.filter("is_overall").agg(F.max("unit_price")).scalar()
    product_medians = model.filter("NOT is_overall").select("product_id", "unit_price")
    to_score = lookup(
        sales.filter(is_latest | isnull("revenue")),
        product_medians,
        ["product_id"],
        spread_by="sale_id",
    )
    estimate = col("units") * coalesce("unit_price", overall_median, lit(0.0))
    return to_score.select(
        "sale_id", LOAD_NO, "revenue", estimate.alias("estimated_revenue")
    )


def daily_revenue_forecast(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Forecast two weeks of daily revenue per store from a least-squares linear trend with weekly seasonality."""
    sales = read_table(spark, source, "sales_raw").selectExpr(
        "store_id", "CAST(sold_at AS DATE) AS day", "revenue"
    )
    view = Workspace(spark, target).view(
        "weekday_sums", "The sums behind each store's revenue forecast."
    )
    sums = view.publish(
        aggregate_by_weekday(
            sales.filter(all_not_null(sales.columns)), "store_id", "day", "revenue"
        )
    )
    return forecast_with_weekly_seasonality(sums, "store_id", FORECAST_DAYS).select(
        "store_id",
        "forecast_date",
        apply_markup(col("forecast"), get_markup_rate(spark)).alias("forecast_revenue"),
    )


def suggest_quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Suggest quality rules that held in earlier loads of the main sources, and evaluate each on the latest load.

    Each ``condition`` is a SQL expression that can be passed directly to ``expect``.
    """

    def profile_table(name: str) -> DataFrame:
        df = read_table(spark, source, name)
        return evaluate_suggested_rules(df, col(LOAD_NO) == get_latest_load(df)).select(
            lit(name).alias("dataset"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(profile_table, name) for name in PROFILED_TABLES)
        ),
    )
