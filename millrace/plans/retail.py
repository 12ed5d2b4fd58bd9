"""Shared CDC specs, data quality rules and helpers for the retail chain's source tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from millrace.columns import LOAD_NO
from millrace.functions.dates import parse_booking_date
from millrace.functions.money import apply_markup
from millrace.operators.changes import ChangeSpec
from millrace.operators.ranking import first_row_per_key
from millrace.session import run_concurrently
from millrace.settings import MARKUP_RATE, Settings
from millrace.sinks.workspace import Workspace
from millrace.sources.loads import ChunkedSourceTable, LoadFeed
from millrace.sources.tables import read_table

# Sales source tables, highest priority first.
SALES_FEEDS = ("sales_raw", "sales_north", "sales_south")

# Tie-breaker for changes with the same sequence value: the earliest arrival wins.
ARRIVAL_ORDER = (LOAD_NO, "change_id")
IS_DELETE = "op = 'DELETE'"

# Specs without ``delete_when`` treat ``op`` as a regular column; in the others a DELETE removes its key.
PRODUCTS = ChangeSpec(["product_id"], "updated_at", ARRIVAL_ORDER)
CUSTOMERS = ChangeSpec(["customer_id"], "version_no", ARRIVAL_ORDER)
VENDORS = ChangeSpec(["vendor_id"], "updated_at", ARRIVAL_ORDER)
LIVE_PRODUCTS = replace(PRODUCTS, delete_when=IS_DELETE)
LIVE_CUSTOMERS = replace(CUSTOMERS, delete_when=IS_DELETE)
LIVE_STOCK = ChangeSpec(
    ["store_id", "product_id"], "updated_at", ARRIVAL_ORDER, delete_when=IS_DELETE
)
CORRECTIONS = ChangeSpec(
    ["sale_id"], "corrected_at", ARRIVAL_ORDER, delete_when=IS_DELETE
)

# Product change log columns required by the specs, in addition to the load number.
PRODUCT_LOG_COLUMNS = ("change_id", "product_id", "op", "updated_at")

# Data quality rules for product records, keyed by name.
PRODUCT_RULES = {
    "valid_product_id": "product_id IS NOT NULL",
    "valid_timestamp": "updated_at IS NOT NULL",
}

# When batch boundaries don't affect the result, a backlog is processed several loads at a time.
LOADS_PER_BATCH = 3
# When each batch is read once, rescanning a file for this many batches is cheaper than rewriting it split by load.
SCANS_PER_COPY = 4


def build_load_feed(
    workspace: Workspace,
    source: str,
    table_name: str,
    *columns: str,
    into: str,
    loads_in_place: int = 1,
) -> LoadFeed:
    """Build a per-load feed from one source table to the table or flow ``into``, optionally selecting ``columns``."""
    return build_multi_table_feed(
        workspace, source, {table_name: columns}, into, loads_in_place=loads_in_place
    )


def build_multi_table_feed(
    workspace: Workspace,
    source: str,
    columns_by_table: Mapping[str, Sequence[str]],
    into: str,
    may_copy: bool = True,
    loads_in_place: int = 1,
) -> LoadFeed:
    """Build a feed of several source tables, aligned by load. Their new files are discovered concurrently."""
    session = workspace.flow_session

    def build_source_table(name: str, columns: Sequence[str]) -> ChunkedSourceTable:
        df = read_table(session, source, name)
        return ChunkedSourceTable(
            df,
            workspace.inventory(into, name),
            columns and (LOAD_NO, *columns),
            may_copy,
            loads_in_place,
        )

    tables = run_concurrently(
        session,
        *(partial(build_source_table, *item) for item in columns_by_table.items()),
    )
    return LoadFeed(workspace.deliveries(into), *tables)


def union_sales_feeds(spark: SparkSession, source: str) -> DataFrame:
    """Union all sales feeds by column name, adding each feed's index as ``feed_no``."""
    feeds = (
        read_table(spark, source, name).withColumn("feed_no", lit(feed_no))
        for feed_no, name in enumerate(SALES_FEEDS)
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), feeds)


def with_parsed_date(sales: DataFrame) -> DataFrame:
    """Parse the ``date`` string column into a date. Malformed values become null."""
    return sales.withColumn("date", parse_booking_date(col("date")))


def read_parsed_sales(spark: SparkSession, source: str) -> DataFrame:
    """Read the central sales feed and parse its dates."""
    return with_parsed_date(read_table(spark, source, "sales_raw"))


def deduplicate_sales(sales: DataFrame, *columns: str) -> DataFrame:
    """Keep each sale's row from its earliest load, selecting the sale ID, load number and ``columns``."""
    return first_row_per_key(
        sales.select("sale_id", LOAD_NO, *columns), ["sale_id"], [LOAD_NO]
    )


def get_markup_rate(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> str:
    """Return the multiplier that converts source revenue to reported revenue for this run."""
    return Settings(spark, settings).text(MARKUP_RATE)


def marked_up_total(rate: str) -> Column:
    """Build the ``total_revenue`` aggregate. Marking up the exact sum is equivalent to marking up every sale."""
    return apply_markup(F.sum("revenue"), rate).alias("total_revenue")


def cast_amounts_to_double(df: DataFrame, *amount_columns: str) -> DataFrame:
    """Cast decimal amount columns to double, as the last step before reporting."""
    return df.withColumns({name: col(name).cast("double") for name in amount_columns})
