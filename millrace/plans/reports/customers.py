"""The customer dimension and identity resolution across customer accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, zeroifnull

from millrace.functions.text import normalize_email, comparable_phone, is_valid_email
from millrace.operators.changes import current_rows
from millrace.operators.links import connected_components
from millrace.operators.lookup import lookup
from millrace.plans.retail import (
    LIVE_CUSTOMERS,
    deduplicate_sales,
    marked_up_total,
    get_markup_rate,
    cast_amounts_to_double,
)
from millrace.sinks.scratch import scratch_tables
from millrace.sinks.workspace import Workspace
from millrace.sources.tables import read_table


def gold_customer_dimension(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish every current customer with an email validity flag and lifetime purchase metrics."""
    spec = LIVE_CUSTOMERS.keeping("full_name", "email", "segment")
    customers = current_rows(read_table(spark, source, "customers_raw"), spec)
    sales = deduplicate_sales(
        read_table(spark, source, "sales_raw"), "customer_id", "revenue", "sold_at"
    )
    purchase_metrics = (
        sales.filter("revenue > 0")
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchases"),
            marked_up_total(get_markup_rate(spark)),
            F.min("sold_at").alias("first_sold_at"),
            F.max("sold_at").alias("last_sold_at"),
        )
    )
    dimension = (
        customers.withColumn("email_valid", is_valid_email(col("email")))
        .join(purchase_metrics, "customer_id", "left")
        .withColumns(
            {name: zeroifnull(name) for name in ("purchases", "total_revenue")}
        )
    )
    view = Workspace(spark, target).view(
        "customer_dimension", "Gold: current customers and what they bought."
    )
    return cast_amounts_to_double(view.publish(dimension), "total_revenue")


def link_accounts_by_contact(records: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` between accounts that have had the same valid email address or phone number.

    Each account is linked only to the lowest account ID with the same contact, so the number of edges grows
    linearly rather than quadratically with the number of accounts sharing it.
    """
    contact = explode(
        array(normalize_email(col("email")), comparable_phone(col("phone")))
    )
    contacts = records.select(
        col("customer_id").alias("a"), contact.alias("contact")
    ).filter("contact IS NOT NULL")
    id_bounds = contacts.groupBy("contact").agg(
        F.min("a").alias("b"), F.max("a").alias("highest")
    )
    return lookup(
        contacts, id_bounds.filter("b < highest"), ["contact"], "inner", spread_by="a"
    ).select("a", "b")


def customer_identity_clusters(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cluster accounts that are transitively connected by shared email addresses or phone numbers."""
    records = read_table(spark, source, "customers_raw").filter(
        "customer_id IS NOT NULL"
    )
    view = Workspace(spark, target).view(
        "customer_clusters", "Gold: the accounts that belong to one person."
    )
    with scratch_tables(spark) as materialize:
        components = materialize(
            connected_components(link_accounts_by_contact(records), materialize)
        )
        component_stats = components.groupBy("group_id").agg(
            F.min("id").alias("lowest"), count("*").alias("size")
        )
        linked_accounts = lookup(
            components, component_stats, ["group_id"], spread_by="id"
        ).withColumnRenamed("id", "customer_id")
        clusters = lookup(
            records.select("customer_id").distinct(), linked_accounts, ["customer_id"]
        ).selectExpr(
            "customer_id",
            "coalesce(lowest, customer_id) AS cluster_id",
            "coalesce(size, 1) AS cluster_size",
        )
        return view.publish(clusters)
