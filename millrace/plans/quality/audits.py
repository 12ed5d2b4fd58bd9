"""Read-only audits of the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, count_if, expr

from millrace.columns import LOAD_NO
from millrace.functions.text import is_valid_email, mail_domain
from millrace.operators.changes import current_rows
from millrace.plans.retail import LIVE_CUSTOMERS, union_sales_feeds
from millrace.sources.tables import read_table

# Stores have no load number, so they are treated as arriving before the first load.
MIN_LOAD_SENTINEL = -(2**31)


def customer_email_validity(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether each customer record has a well-formed email address."""
    is_valid = is_valid_email(col("email")).alias("is_valid")
    return read_table(spark, source, "customers_raw").select(
        "change_id", LOAD_NO, "customer_id", "email", is_valid
    )


def email_audit_by_domain(spark: SparkSession, source: str) -> DataFrame:
    """Count the valid and invalid addresses of current customers per email domain."""
    customers = current_rows(
        read_table(spark, source, "customers_raw"), LIVE_CUSTOMERS.keeping("email")
    )
    email = col("email")
    return (
        customers.groupBy(mail_domain(email).alias("mail_domain"))
        .agg(
            count("*").alias("customers"),
            count_if(is_valid_email(email)).alias("valid_emails"),
        )
        .withColumn("invalid_emails", col("customers") - col("valid_emails"))
    )


def duplicate_sale_audit(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate sales in the union of all feeds. Multiple distinct revenue values indicate a conflict."""
    variants = (
        union_sales_feeds(spark, source)
        .groupBy("sale_id", "revenue")
        .agg(
            count("*").alias("row_count"),
            expr("bit_or(shiftleft(1, feed_no)) AS feeds"),
            F.min(LOAD_NO).alias("first_load"),
            F.max(LOAD_NO).alias("last_load"),
        )
    )
    sales = variants.groupBy("sale_id").agg(
        F.sum("row_count").alias("row_count"),
        bit_count(bit_or("feeds")).alias("feed_count"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
        count("*").alias("revenue_variants"),
        F.min("revenue").alias("min_revenue"),
        F.max("revenue").alias("max_revenue"),
    )
    return sales.filter("row_count > 1")


def orphan_reference_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count null, known, early-arriving and orphaned store, product and customer references in each sales load.

    Sales are pre-aggregated by ID and load, so hot keys do not skew the join.
    """
    unpivot_sql = "stack(3, 'store_id', store_id, 'product_id', product_id, 'customer_id', customer_id) AS (column_name, id)"
    reference_counts = (
        read_table(spark, source, "sales_raw")
        .selectExpr(LOAD_NO, unpivot_sql)
        .groupBy(LOAD_NO, "column_name", "id")
        .count()
    )

    def read_dimension_keys(table: str, column: str, load_expr: object) -> DataFrame:
        df = read_table(spark, source, table)
        return df.selectExpr(
            f"'{column}' AS column_name", f"{column} AS id", f"{load_expr} AS since"
        )

    dimension_keys = (
        read_dimension_keys("products_raw", "product_id", LOAD_NO)
        .union(read_dimension_keys("customers_raw", "customer_id", LOAD_NO))
        .union(read_dimension_keys("stores", "store_id", MIN_LOAD_SENTINEL))
        .groupBy("column_name", "id")
        .agg(F.min("since").alias("since"))
    )
    conditions = {
        "null_rows": "id IS NULL",
        "known_rows": f"since <= {LOAD_NO}",
        "early_rows": f"since > {LOAD_NO}",
        "unknown_rows": "id IS NOT NULL AND since IS NULL",
    }
    return (
        reference_counts.join(dimension_keys, ["column_name", "id"], "left")
        .groupBy(LOAD_NO, "column_name")
        .agg(
            *(
                expr(f"sum(IF({condition}, `count`, 0)) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )
