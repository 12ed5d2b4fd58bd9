"""Erase deleted customers' personal data from streaming tables without stopping the streams."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, when

from millrace.columns import LOAD_NO
from millrace.operators.lookup import lookup
from millrace.operators.merging import Accumulate
from millrace.operators.ordered import reused
from millrace.plans.retail import (
    IS_DELETE,
    build_multi_table_feed,
    marked_up_total,
    get_markup_rate,
    cast_amounts_to_double,
)
from millrace.session import run_concurrently
from millrace.sinks.table import Batch
from millrace.sinks.workspace import Workspace
from millrace.streaming.appends import append_unseen
from millrace.streaming.flow import Flow

CUSTOMER_KEY = "customer_id"
CUSTOMER_TOTALS = Accumulate([CUSTOMER_KEY], {"total_revenue": "sum"})
AMOUNT_COLUMNS = ("anonymous_revenue", "total_revenue")
COUNTS_SCHEMA = (
    "batch_id bigint, load_no int, erased_customers bigint, customer_rows bigint, sale_rows bigint, total_rows bigint, "
    "anonymous_sales bigint, noted_sales bigint, anonymous_revenue decimal(38,6), total_revenue decimal(38,6)"
)


def anonymise_erased_customers(
    df: DataFrame,
    erased_ids: DataFrame,
    *pii_columns: str,
    spread_by: str | None = None,
) -> DataFrame:
    """Set the customer ID and ``pii_columns`` to null for customers in ``erased_ids``."""
    flagged_df = lookup(
        df,
        erased_ids.selectExpr(CUSTOMER_KEY, "true AS _erased"),
        [CUSTOMER_KEY],
        spread_by=spread_by,
    )
    masked_columns = {
        name: when(isnull("_erased"), col(name))
        for name in (CUSTOMER_KEY, *pii_columns)
    }
    return flagged_df.withColumns(masked_columns).drop("_erased")


class CustomerTables:
    """The customer change log, sales and per-customer totals, with erased customers' personal data removed.

    Incoming rows are filtered or anonymised before they are written. A batch rewrites only the files that contain
    a newly erased customer, plus the totals files for customers with new sales.
    """

    def __init__(
        self, workspace: Workspace, customers: DataFrame, sales: DataFrame, rate: str
    ):
        self._rate = rate
        self.erased = workspace.append_table(
            "erased_customers", "The ids of erased customers.", sort_by=[CUSTOMER_KEY]
        )
        self.customers = workspace.erasable_table(
            "customers_log", "The changes of customers who are not erased."
        )
        self.sales = workspace.erasable_table(
            "sales_log", "All sales, those of erased customers without id and note."
        )
        self.totals = workspace.erasable_table(
            "customer_totals", "Revenue per customer; null for guests and the erased."
        )
        self.erased.create(customers.select(CUSTOMER_KEY).schema)
        for table, df in (
            (self.customers, customers),
            (self.sales, sales),
            (self.totals, self._totals_of(sales)),
        ):
            table.create(df.schema)

    def apply(self, customers: DataFrame, sales: DataFrame, batch: Batch) -> None:
        """Write one batch and apply its erasures. Tables that have already committed the batch are unchanged."""
        newly_erased_ids = append_unseen(
            self.erased,
            [CUSTOMER_KEY],
            customers.filter(IS_DELETE).select(CUSTOMER_KEY).dropna(),
            batch,
        )
        erased_ids = self.erased.read()
        new_customers = lookup(
            customers, erased_ids, [CUSTOMER_KEY], "left_anti", spread_by="change_id"
        )
        new_sales = anonymise_erased_customers(
            sales, erased_ids, "note", spread_by="sale_id"
        )
        batch_totals = anonymise_erased_customers(self._totals_of(sales), erased_ids)
        changed_total_keys = newly_erased_ids.selectExpr(
            f"explode(array({CUSTOMER_KEY}, NULL)) AS {CUSTOMER_KEY}"
        ).union(batch_totals.select(CUSTOMER_KEY))

        def update_customers(existing_df: DataFrame) -> DataFrame:
            retained_df = lookup(
                existing_df,
                newly_erased_ids,
                [CUSTOMER_KEY],
                "left_anti",
                spread_by="change_id",
            )
            return retained_df.unionByName(new_customers, allowMissingColumns=True)

        def update_sales(existing_df: DataFrame) -> DataFrame:
            anonymised_df = anonymise_erased_customers(
                existing_df, newly_erased_ids, "note", spread_by="sale_id"
            )
            return anonymised_df.unionByName(new_sales, allowMissingColumns=True)

        def update_totals(existing_df: DataFrame) -> DataFrame:
            return CUSTOMER_TOTALS.merge(
                anonymise_erased_customers(existing_df, newly_erased_ids).union(
                    batch_totals
                )
            )

        with reused(batch_totals):
            run_concurrently(
                sales.sparkSession,
                lambda: self.customers.revise(
                    batch.number, newly_erased_ids, update_customers
                ),
                lambda: self.sales.revise(batch.number, newly_erased_ids, update_sales),
                lambda: self.totals.revise(
                    batch.number, changed_total_keys, update_totals
                ),
            )

    def counts(self) -> dict[str, object]:
        """Return the tables' current row counts and revenue totals."""
        metric_dfs = (
            self.erased.read().selectExpr("count(*) AS erased_customers"),
            self.customers.read().selectExpr("count(*) AS customer_rows"),
            self.sales.read().selectExpr(
                "count(*) AS sale_rows",
                f"count(*) - count({CUSTOMER_KEY}) AS anonymous_sales",
                "count(note) AS noted_sales",
            ),
            self.totals.read().selectExpr(
                "count(*) AS total_rows",
                f"coalesce(sum(total_revenue) FILTER (WHERE {CUSTOMER_KEY} IS NULL), 0) AS anonymous_revenue",
                "coalesce(sum(total_revenue), 0) AS total_revenue",
            ),
        )
        rows = run_concurrently(self.sales.spark, *(df.first for df in metric_dfs))
        return {name: value for row in rows for name, value in row.asDict().items()}

    def leftovers(self) -> list[str]:
        """List stale files from earlier runs that were replaced during erasure but have not been deleted yet."""
        return [
            path
            for table in (self.customers, self.sales, self.totals)
            for path in table.leftovers()
        ]

    def _totals_of(self, sales: DataFrame) -> DataFrame:
        return sales.groupBy(CUSTOMER_KEY).agg(marked_up_total(self._rate))


def customer_erasure(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Erase deleted customers from the customer, sales and totals tables, and report table metrics after each load.

    Their sales are retained with a null customer ID and note to preserve total revenue. Source data is never copied.
    Warns if files from earlier runs were replaced; ``python -m millrace leftovers`` lists them for deletion.
    """
    workspace = Workspace(spark, target)
    log = workspace.log(
        "customer_erasures",
        "What the customer tables held after each batch.",
        COUNTS_SCHEMA,
    )
    feed = build_multi_table_feed(
        workspace,
        source,
        {"customers_raw": (), "sales_raw": ()},
        into=log.name,
        may_copy=False,
    )
    tables = CustomerTables(workspace, *feed.empty(), get_markup_rate(spark))

    def process_batch(customers: DataFrame, sales: DataFrame, batch: Batch) -> None:
        tables.apply(customers, sales, batch)
        metrics = {
            "batch_id": batch.number,
            LOAD_NO: feed.arrived()[batch.number].load,
            **tables.counts(),
        }
        log.record(f"batch-{batch.number}", [metrics])

    Flow(workspace.progress(log.name), feed, process_batch).follow()
    if stale_files := tables.leftovers():
        warnings.warn(
            f"{len(stale_files)} replaced files of earlier runs may hold erased values",
            stacklevel=2,
        )
    latest_per_load = (
        log.read().groupBy(LOAD_NO).agg(expr("max_by(struct(*), batch_id) AS counts"))
    )
    return cast_amounts_to_double(
        latest_per_load.select("counts.*").drop("batch_id"), *AMOUNT_COLUMNS
    )
