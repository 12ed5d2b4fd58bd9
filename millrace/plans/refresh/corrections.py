"""Incrementally maintained views that handle updates and cancellations of previously processed sales."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, nullif

from millrace.columns import DELETED, LOAD_NO
from millrace.functions.money import apply_markup
from millrace.functions.sql import named
from millrace.operators.changes import CHANGE_ORDER
from millrace.operators.joins import new_and_earlier
from millrace.operators.lookup import lookup, prefilter_by_keys
from millrace.operators.merging import Accumulate, Retract
from millrace.plans.retail import (
    CORRECTIONS,
    SCANS_PER_COPY,
    build_multi_table_feed,
    get_markup_rate,
    cast_amounts_to_double,
    with_parsed_date,
)
from millrace.session import run_concurrently
from millrace.sinks.merge import MergeTable
from millrace.sinks.table import Batch
from millrace.sinks.workspace import Workspace
from millrace.sources.loads import Delivery

# A sale's original state, and an aggregate expression that returns its state after the latest correction.
ORIGINAL_STATE_SQL = "struct(false AS cancelled, date, revenue)"
CORRECTED_STATE_SQL = (
    f"max_by(struct({DELETED} AS cancelled, date, revenue), {CHANGE_ORDER})"
)

SALES_PER_AMOUNT = Accumulate(["date", "revenue"], {"sale_rows": "sum"})
DAILY_METRICS = Accumulate(
    ["date"],
    {
        "sale_rows": "sum",
        "priced_rows": "sum",
        "total_revenue": "sum",
        "max_revenue": "max",
        "max_lost": "max",
    },
)


def apply_corrections(sales: DataFrame, corrections: DataFrame) -> DataFrame:
    """Update each sale's date and revenue from its latest correction, if any, and add a ``cancelled`` flag."""
    latest_corrections = (
        CORRECTIONS.accepted(corrections)
        .groupBy("sale_id")
        .agg(expr(f"{CORRECTED_STATE_SQL} AS standing"))
    )
    states = lookup(sales, latest_corrections, ["sale_id"]).withColumn(
        "state", expr(f"coalesce(standing, {ORIGINAL_STATE_SQL})")
    )
    corrected = states.withColumns(
        {name: col("state")[name] for name in ("date", "revenue", "cancelled")}
    )
    return corrected.drop("standing", "state")


class CorrectedSales:
    """Convert each delivery of sales and corrections into before/after change records.

    The columns needed by later deliveries are stored for both inputs, sorted by ``sale_id`` so that lookups can
    skip unrelated pages. Storing them is the only source scan per delivery, so files containing a few loads can
    be read in place without a staging copy.
    """

    def __init__(self, workspace: Workspace, source: str, *columns: str, into: str):
        columns_by_table = {
            "sales_raw": ("sale_id", "date", "revenue", *columns),
            "sale_corrections": (),
        }
        self.feed = build_multi_table_feed(
            workspace, source, columns_by_table, into, loads_in_place=SCANS_PER_COPY
        )
        self._flow = into
        self._columns = ("sale_id", LOAD_NO, *columns)
        self._sales, self._corrections = (
            workspace.append_table(
                f"{into}_{name}", f"What {into} needs of {name}.", ["sale_id"]
            ).create(df.schema)
            for name, df in zip(columns_by_table, self.feed.empty())
        )

    def apply(
        self,
        delivery: Delivery,
        table: MergeTable,
        build_updates: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Store a delivery for later lookups, then transform its changes with ``build_updates`` and upsert them."""
        sales, corrections = self.feed.read(delivery)
        batch = Batch(self._flow, delivery.number)
        run_concurrently(
            self.feed.spark,
            lambda: self._sales.append(sales, batch),
            lambda: self._corrections.append(
                corrections.filter("sale_id IS NOT NULL"), batch
            ),
        )
        table.upsert(build_updates(self._effect(batch)), batch.number)

    def no_effect(self) -> DataFrame:
        """Return an empty DataFrame with the change record schema."""
        return self._sales.read([]).selectExpr(
            *self._columns,
            f"{ORIGINAL_STATE_SQL} AS before",
            f"{ORIGINAL_STATE_SQL} AS after",
        )

    def _effect(self, batch: Batch) -> DataFrame:
        """Return the sales a batch inserts or changes, with their ``before`` (null if new) and ``after`` states.

        Earlier batches are only needed for the sales this batch corrects and prior corrections to sales it references.
        """
        new_sales = self._sales.read([batch])
        new_corrections = self._corrections.read([batch])
        corrected_ids = new_corrections.select("sale_id")
        referenced_ids = corrected_ids.union(new_sales.select("sale_id"))
        sales = new_and_earlier(
            new_sales, prefilter_by_keys(self._sales.read_before(batch), corrected_ids)
        )
        corrections = new_and_earlier(
            new_corrections,
            prefilter_by_keys(self._corrections.read_before(batch), referenced_ids),
        )

        state_exprs = {
            "previous": f"{CORRECTED_STATE_SQL} FILTER (WHERE NOT is_new)",
            "standing": CORRECTED_STATE_SQL,
        }
        corrected_states = (
            CORRECTIONS.accepted(corrections)
            .groupBy("sale_id")
            .agg(*named(state_exprs))
        )
        affected = lookup(sales, corrected_states, ["sale_id"]).filter(
            "is_new OR NOT previous <=> standing"
        )
        return affected.selectExpr(
            *self._columns,
            f"IF(is_new, NULL, coalesce(previous, {ORIGINAL_STATE_SQL})) AS before",
            f"coalesce(standing, {ORIGINAL_STATE_SQL}) AS after",
        )


def view_edits(effect: DataFrame, min_amount: int) -> DataFrame:
    """Emit a tombstone for each changed row that was in the large sales view, and an upsert for each that now is."""
    state = expr(f"IF({DELETED}, before, after)")
    return (
        effect.selectExpr("*", f"explode(array(true, false)) AS {DELETED}")
        .filter(~state["cancelled"] & (state["revenue"] >= min_amount))
        .selectExpr(
            "sale_id",
            LOAD_NO,
            "store_id",
            "after.date AS booked_on",
            "after.revenue AS amount",
            DELETED,
        )
    )


def refresh_filtered_view(
    spark: SparkSession, source: str, target: str | None = None, min_amount: int = 100
) -> DataFrame:
    """Incrementally refresh the view of sales of at least ``min_amount`` from inserts, updates and cancellations."""
    workspace = Workspace(spark, target)
    view = workspace.merge_table(
        "large_sales",
        f"Sales of at least {min_amount}, as corrected.",
        Retract(["sale_id"]),
    )
    sales = CorrectedSales(workspace, source, "store_id", into=view.name)
    view.create(view_edits(sales.no_effect(), min_amount).schema)
    for delivery in sales.feed.deliveries():
        sales.apply(delivery, view, partial(view_edits, min_amount=min_amount))
    return view.settle().read()


def signed_counts(effect: DataFrame) -> DataFrame:
    """Return the net change in sale count per day and amount for the change records in ``effect``."""
    states = effect.selectExpr(
        "stack(2, before, -1L, after, 1L) AS (state, sale_rows)"
    ).filter("NOT state.cancelled")
    return SALES_PER_AMOUNT.merge(
        with_parsed_date(states.select("state.date", "state.revenue", "sale_rows"))
    )


def compute_daily_metric_deltas(counts: DataFrame, rate: str) -> DataFrame:
    """Convert signed counts per day and amount to daily metric deltas, with retracted amounts in ``max_lost``."""
    total = expr("CAST(revenue * CAST(sale_rows AS DECIMAL(15)) AS DECIMAL(28, 2))")
    return counts.select(
        "date",
        "sale_rows",
        expr("IF(revenue IS NULL, 0, sale_rows) AS priced_rows"),
        apply_markup(total, rate).alias("total_revenue"),
        apply_markup(expr("IF(sale_rows > 0, revenue, NULL)"), rate).alias(
            "max_revenue"
        ),
        apply_markup(expr("IF(sale_rows < 0, revenue, NULL)"), rate).alias("max_lost"),
    )


def update_daily_metrics(
    metrics: DataFrame, counts: MergeTable, batch_number: int, rate: str
) -> DataFrame:
    """Return the daily ``metrics`` after applying batch ``batch_number`` of ``counts``.

    A day's maximum is recomputed from the stored counts only if a sale at that maximum was retracted.
    """
    deltas = compute_daily_metric_deltas(counts.changes(batch_number), rate)
    metrics = DAILY_METRICS.merge(
        deltas.unionByName(metrics, allowMissingColumns=True)
    ).filter("sale_rows > 0")
    stale_dates = [
        day
        for (day,) in metrics.filter("max_lost = max_revenue").select("date").collect()
    ]
    date_literals = "".join(f", DATE '{day}'" for day in stale_dates if day)
    stored_counts = counts.stored(through=batch_number).filter(
        f"date IN (NULL{date_literals}) OR (date IS NULL AND {None in stale_dates})"
    )
    max_candidates = compute_daily_metric_deltas(
        SALES_PER_AMOUNT.merge(stored_counts), rate
    ).select("date", "max_revenue")
    without_stale_max = metrics.withColumn(
        "max_revenue", nullif("max_revenue", "max_lost")
    )
    updated = (
        DAILY_METRICS.merge(
            without_stale_max.unionByName(max_candidates, allowMissingColumns=True)
        )
        if stale_dates
        else metrics
    )
    return updated.withColumn(
        "total_revenue", expr("IF(priced_rows > 0, total_revenue, NULL)")
    ).drop("max_lost")


def refresh_after_corrections(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Incrementally refresh daily revenue when past sales change amount or date, or are cancelled.

    A correction retracts a sale from its old day and amount and adds it to the new ones. Deltas are enough to update
    counts and sums but not a maximum, so sale counts per day and amount are also stored to recompute retracted maxima.
    """
    workspace = Workspace(spark, target)
    rate = get_markup_rate(spark)
    counts = workspace.merge_table(
        "daily_amounts",
        "Corrected sales per day and amount.",
        SALES_PER_AMOUNT,
        ["date"],
    )
    view = workspace.view("corrected_daily", "Marked-up revenue per day, as corrected.")
    sales = CorrectedSales(workspace, source, into=counts.name)
    counts.create(signed_counts(sales.no_effect()).schema)
    view.create(
        compute_daily_metric_deltas(counts.read(), rate).drop("max_lost").schema
    )
    for delivery in sales.feed.deliveries():
        sales.apply(delivery, counts, signed_counts)
        if delivery.number not in view.versions:
            view.publish(
                update_daily_metrics(view.read(), counts, delivery.number, rate),
                delivery.number,
            )
    return cast_amounts_to_double(
        view.read().drop("priced_rows"), "total_revenue", "max_revenue"
    )
