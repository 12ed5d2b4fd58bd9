"""Enrich sales with product attributes as of event time or processing time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.columns import DELETED, LOAD_NO, SEQUENCE
from millrace.operators.joins import as_of_join
from millrace.operators.lookup import lookup
from millrace.operators.ordered import Slices
from millrace.plans.cdc.tables import PRODUCT_LOOKUP
from millrace.plans.retail import LIVE_PRODUCTS, build_multi_table_feed
from millrace.sinks.table import Batch
from millrace.sinks.workspace import Workspace
from millrace.sources.tables import read_table
from millrace.streaming.flow import Flow

SALE_COLUMNS = ("sale_id", LOAD_NO, "product_id", "revenue")


def sales_at_list_price_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Join each sale to the product version valid at ``sold_at`` and compute its discount from that list price."""
    sales = read_table(spark, source, "sales_raw").select(
        *SALE_COLUMNS, "quantity", "sold_at"
    )
    spec = LIVE_PRODUCTS.keeping("category", "price")
    changes = spec.accepted(read_table(spark, source, "products_raw"))
    offer_expr = f"IF({DELETED}, NULL, struct({SEQUENCE} AS valid_from, category, price AS list_price)) AS offer"
    versions = spec.one_per_sequence(changes).selectExpr(
        "product_id", SEQUENCE, offer_expr
    )

    event_times = (
        sales.select("product_id", "sold_at")
        .union(changes.select("product_id", SEQUENCE))
        .dropna()
    )
    time_slices = Slices.of(event_times, ["product_id"], "sold_at")
    priced_sales = as_of_join(
        sales, versions, ["product_id"], "sold_at", SEQUENCE, time_slices
    )
    discount_expr = "CAST(offer.list_price * quantity - revenue AS DOUBLE) AS discount"
    return priced_sales.selectExpr(*SALE_COLUMNS, "offer.*", discount_expr)


def enrich_with_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Left join sales to the current-state product table, flagging matches in ``product_found``."""
    joined = lookup(
        sales,
        products.selectExpr("*", "true AS found"),
        ["product_id"],
        spread_by="sale_id",
    )
    return joined.selectExpr(
        *SALE_COLUMNS,
        "found IS NOT NULL AS product_found",
        *PRODUCT_LOOKUP.spec.columns,
    )


def stream_enrich_with_current_product(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append streamed sales with their product state at processing time; later changes are not backfilled.

    A single flow processes both streams, so a replayed sales batch joins against the same product state as before.
    """
    workspace = Workspace(spark, target)
    enriched = workspace.append_table(
        "enriched_sales", "Sales with their product as known on arrival."
    )
    source_columns = {
        "products_raw": PRODUCT_LOOKUP.log_columns,
        "sales_raw": ("sale_id", "product_id", "revenue"),
    }
    feed = build_multi_table_feed(workspace, source, source_columns, into=enriched.name)
    empty_changes, empty_sales = feed.empty()
    products = PRODUCT_LOOKUP.open(workspace, empty_changes)
    enriched.create(enrich_with_product(empty_sales, products.read()).schema)

    def process_batch(changes: DataFrame, sales: DataFrame, batch: Batch) -> None:
        products.apply(changes, batch)
        enriched.append(
            enrich_with_product(
                sales, products.table.read(needed=sales.select("product_id"))
            ),
            batch,
        )

    Flow(workspace.progress(enriched.name), feed, process_batch).follow()
    return enriched.read()
