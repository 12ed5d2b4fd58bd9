"""Current-state (SCD1) tables maintained from a change stream, one batch per load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.columns import LOAD_NO
from millrace.plans.cdc.tables import (
    CURRENT_STOCK,
    LIVE_PRODUCTS_SCD1,
    MERGED_PRODUCTS,
    PRODUCT_OFFERS,
    PRODUCTS_SCD1,
)
from millrace.sinks.table import Batch
from millrace.sinks.workspace import Workspace
from millrace.streaming.flow import Flow, fan_out


def products_cdc_scd1(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain each product's latest state, ignoring out-of-order and duplicate changes."""
    return PRODUCTS_SCD1.update(Workspace(spark, target), source).read()


def products_merge_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert each batch's latest row per product, for sources whose most recent load is authoritative."""
    return MERGED_PRODUCTS.update(Workspace(spark, target), source).read()


def scd1_with_deletes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain the latest state of non-deleted products. Only a change newer than the delete restores a product."""
    return LIVE_PRODUCTS_SCD1.update(Workspace(spark, target), source).read()


def stock_scd1_composite_key(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain the current stock level of each product in each store."""
    return CURRENT_STOCK.update(Workspace(spark, target), source).read()


def compute_net_changes(transitions: DataFrame) -> DataFrame:
    """Derive net inserts, updates and deletes from the product states before and after a batch."""
    unchanged = "(before IS NULL) = (after IS NULL) AND before.status <=> after.status AND before.price <=> after.price"
    return transitions.filter(f"NOT ({unchanged})").selectExpr(
        LOAD_NO,
        "product_id",
        "CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete' ELSE 'update' END AS change_type",
        "before.status AS old_status",
        "before.price AS old_price",
        "after.status AS new_status",
        "after.price AS new_price",
    )


def scd1_change_feed(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish each load's net changes to product status and price, for downstream refreshes."""
    workspace = Workspace(spark, target)
    feed = PRODUCT_OFFERS.feed(workspace, source)
    offers = PRODUCT_OFFERS.open(workspace, feed)
    output_table = workspace.append_table(
        "product_offer_changes", "The net effect of each load on product_offers."
    )
    output_table.create(
        compute_net_changes(offers.transitions(*feed.empty(), 0)).schema
    )

    def publish_changes(changes: DataFrame, batch: Batch) -> None:
        output_table.append(
            compute_net_changes(offers.transitions(changes, batch.number)), batch
        )

    Flow(
        workspace.progress(output_table.name),
        feed,
        fan_out(offers.apply, publish_changes),
    ).follow()
    return output_table.read()
