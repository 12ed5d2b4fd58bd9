"""Shared definitions of the CDC tables maintained from the retail chain's change logs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Generic, TypeVar

from millrace.columns import LOAD_NO
from millrace.operators.changes import ChangeSpec
from millrace.plans.retail import (
    LIVE_CUSTOMERS,
    LIVE_PRODUCTS,
    LIVE_STOCK,
    PRODUCT_LOG_COLUMNS,
    PRODUCTS,
    VENDORS,
    build_load_feed,
)
from millrace.sinks.workspace import Workspace
from millrace.sources.loads import LoadFeed
from millrace.streaming.cdc import ChangeTarget, Scd1Target, UpsertTarget
from millrace.streaming.flow import Source
from millrace.streaming.history import History, RepairedHistory, TrackedHistory

Target = TypeVar("Target", bound=ChangeTarget)

PRODUCT_ATTRIBUTES = (
    "change_id",
    "product_name",
    "category",
    "status",
    "price",
    "replaced_by",
)


@dataclass(frozen=True)
class ChangeTable(Generic[Target]):
    """A CDC table of type ``kind`` that reads ``log_columns`` (all by default) from the source table ``log``.

    Tables that one job may update together use the same ``deliveries`` name, so that their batches are aligned.
    """

    name: str
    comment: str
    kind: Callable[..., Target]
    log: str
    spec: ChangeSpec
    log_columns: Sequence[str] = ()
    deliveries: str | None = None

    def feed(self, workspace: Workspace, source: str) -> LoadFeed:
        """Build a feed that reads the change log one load at a time."""
        return build_load_feed(
            workspace,
            source,
            self.log,
            *self.log_columns,
            into=self.deliveries or self.name,
        )

    def open(self, workspace: Workspace, changes: Source) -> Target:
        """Open the table as the target for ``changes``, creating it empty if it does not exist."""
        return self.kind(workspace, self.name, self.comment, changes, self.spec)

    def update(self, workspace: Workspace, source: str) -> Target:
        """Apply all unprocessed loads from the change log, one batch per load."""
        target = self.open(workspace, self.feed(workspace, source))
        target.flow.follow()
        target.table.settle()
        return target


PRODUCTS_SCD1 = ChangeTable(
    name="products_scd1",
    comment="The newest state of each product.",
    kind=Scd1Target,
    log="products_raw",
    spec=PRODUCTS.without("updated_at"),
    deliveries="product_tables",
)
LIVE_PRODUCTS_SCD1 = ChangeTable(
    name="live_products",
    comment="The newest state of each product that is not deleted.",
    kind=Scd1Target,
    log="products_raw",
    spec=LIVE_PRODUCTS.keeping(*PRODUCT_ATTRIBUTES),
)
PRODUCT_OFFERS = ChangeTable(
    name="product_offers",
    comment="The status and price of each product that is not deleted.",
    kind=Scd1Target,
    log="products_raw",
    spec=LIVE_PRODUCTS.keeping("status", "price"),
    log_columns=(*PRODUCT_LOG_COLUMNS, "status", "price"),
)
PRODUCT_LOOKUP = ChangeTable(
    name="product_lookup",
    comment="What sales learn of their product on arrival.",
    kind=Scd1Target,
    log="products_raw",
    spec=LIVE_PRODUCTS.keeping("category", "status", "price"),
    log_columns=(*PRODUCT_LOG_COLUMNS, "category", "status", "price"),
)
MERGED_PRODUCTS = ChangeTable(
    name="products_merged",
    comment="Each product as its latest delivery had it.",
    kind=UpsertTarget,
    log="products_raw",
    spec=PRODUCTS,
)
VENDORS_SCD1 = ChangeTable(
    name="vendors_scd1",
    comment="The newest state of each vendor.",
    kind=Scd1Target,
    log="vendors_raw",
    spec=VENDORS.without("updated_at"),
)
CURRENT_STOCK = ChangeTable(
    name="current_stock",
    comment="Units on hand per store and product.",
    kind=Scd1Target,
    log="stock_raw",
    spec=LIVE_STOCK.keeping("change_id", "on_hand", "updated_at"),
)

PRODUCTS_SCD2 = ChangeTable(
    name="products_scd2",
    comment="A version of a product for each change that arrived in order.",
    kind=History,
    log="products_raw",
    spec=PRODUCTS.without("updated_at"),
    deliveries="product_tables",
)
LIVE_PRODUCTS_SCD2 = ChangeTable(
    name="live_products_history",
    comment="The versions of each product while it existed.",
    kind=History,
    log="products_raw",
    spec=LIVE_PRODUCTS.keeping(*PRODUCT_ATTRIBUTES),
)
PRODUCT_CHANGE_TIMES = ChangeTable(
    name="product_change_times",
    comment="When each product changed, as far as changes arrived in order.",
    kind=History,
    log="products_raw",
    spec=PRODUCTS.keeping(),
    log_columns=PRODUCT_LOG_COLUMNS,
)
REPAIRED_PRODUCTS_SCD2 = ChangeTable(
    name="repaired_products_history",
    comment="Every version of every product, late ones included.",
    kind=RepairedHistory,
    log="products_raw",
    spec=PRODUCTS.keeping("change_id", "status", "price"),
    log_columns=(*PRODUCT_LOG_COLUMNS, "status", "price"),
)
TRACKED_PRODUCTS_SCD2 = ChangeTable(
    name="tracked_products_history",
    comment="A version of a product for each change of its status or price.",
    kind=partial(TrackedHistory, tracked=["status", "price"]),
    log="products_raw",
    spec=PRODUCTS.keeping("change_id", "product_name", "category", "status", "price"),
)
VENDORS_SCD2 = ChangeTable(
    name="vendors_scd2",
    comment="A version of a vendor for each change that arrived in order.",
    kind=History,
    log="vendors_raw",
    spec=VENDORS.without("updated_at"),
)
CUSTOMERS_SCD2 = ChangeTable(
    name="customers_history",
    comment="The versions of each customer.",
    kind=History,
    log="customers_raw",
    spec=LIVE_CUSTOMERS.without("change_id", LOAD_NO, "op", "version_no"),
)
