"""Test that the erasure flow aggregates each batch's sales once, however often the totals are read."""

from __future__ import annotations

from pyspark.sql.functions import udf

from millrace.plans.flows.erasure import CustomerTables
from millrace.sinks.table import Batch
from millrace.sinks.workspace import Workspace


def test_batch_totals_are_computed_once(strained_spark, tmp_path, monkeypatch):
    spark = strained_spark
    original_totals_of = CustomerTables._totals_of
    udf_calls = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda key: udf_calls.add(1) or key, "long").asNondeterministic()

    def instrumented_totals_of(tables, sales):
        return original_totals_of(tables, sales).withColumn(
            "customer_id", counting_udf("customer_id")
        )

    monkeypatch.setattr(CustomerTables, "_totals_of", instrumented_totals_of)
    customers = spark.range(3).selectExpr(
        "id AS change_id", "id AS customer_id", "'DELETE' AS op"
    )
    sales = spark.range(100).selectExpr(
        "id AS sale_id", "id % 20 AS customer_id", "'' AS note", "1.00 AS revenue"
    )
    tables = CustomerTables(Workspace(spark, str(tmp_path)), customers, sales, "1.05")
    for batch_id in range(2):
        tables.apply(customers, sales, Batch("erasures", batch_id))
    assert udf_calls.value == 2 * 20
    assert tables.counts()["total_revenue"] == 210
