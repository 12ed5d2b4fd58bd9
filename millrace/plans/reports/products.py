"""Stock valuation and product successor reports based on the current product table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, zeroifnull

from millrace.operators.changes import current_rows
from millrace.operators.links import resolve_chains
from millrace.operators.lookup import lookup
from millrace.plans.retail import (
    LIVE_PRODUCTS,
    LIVE_STOCK,
    PRODUCTS,
    cast_amounts_to_double,
)
from millrace.sinks.scratch import scratch_tables
from millrace.sinks.workspace import Workspace
from millrace.sources.tables import read_table


def stock_value_by_store(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish each store's stock value at current list prices and its count of unpriced products."""
    stock = current_rows(
        read_table(spark, source, "stock_raw"), LIVE_STOCK.keeping("on_hand")
    ).filter("on_hand > 0")
    prices = current_rows(
        read_table(spark, source, "products_raw"), LIVE_PRODUCTS.keeping("price")
    )
    store_totals = (
        lookup(stock, prices, ["product_id"])
        .groupBy("store_id")
        .agg(
            count("*").alias("products"),
            F.sum("on_hand").alias("units"),
            count_if(isnull("price")).alias("unpriced_products"),
            zeroifnull(F.sum(col("on_hand") * col("price"))).alias("stock_value"),
        )
    )
    enriched = lookup(
        store_totals,
        read_table(spark, source, "stores").select("store_id", "store_name"),
        ["store_id"],
    )
    view = Workspace(spark, target).view(
        "stock_value", "Gold: the value of each store's current stock."
    )
    return cast_amounts_to_double(
        view.publish(
            enriched.select("store_id", "store_name", *store_totals.columns[1:])
        ),
        "stock_value",
    )


def product_successor_resolution(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Follow ``replaced_by`` from each product to its final successor, so that reports can span ID changes.

    The outcome is ``resolved``, ``unknown`` if the chain ends at a nonexistent product ID, or ``loop`` for a cycle.
    """
    view = Workspace(spark, target).view(
        "product_successors", "Gold: the final successor of each product."
    )
    with scratch_tables(spark) as materialize:
        products = materialize(
            current_rows(
                read_table(spark, source, "products_raw"),
                PRODUCTS.keeping("replaced_by"),
            )
        )
        edges = products.filter("replaced_by IS NOT NULL").selectExpr(
            "product_id AS id", "replaced_by AS next_id"
        )
        chains = resolve_chains(edges, materialize).withColumnRenamed(
            "id", "product_id"
        )
        successors = lookup(products, chains, ["product_id"]).selectExpr(
            "product_id",
            "IF(replaced_by IS NULL, product_id, end_id) AS final_product_id",
            "IF(replaced_by IS NULL, 0, hops) AS hops",
        )
        known_ids = products.selectExpr(
            "product_id AS final_product_id", "true AS known"
        )
        outcome_expr = "CASE WHEN hops IS NULL THEN 'loop' WHEN known THEN 'resolved' ELSE 'unknown' END AS outcome"
        terminal_ids = chains.selectExpr("end_id AS final_product_id")
        flagged_successors = lookup(
            successors,
            known_ids,
            ["final_product_id"],
            spread_by="product_id",
            probed=terminal_ids,
        )
        return view.publish(
            flagged_successors.selectExpr(
                "product_id", outcome_expr, "final_product_id", "hops"
            )
        )
