"""Test what jobs persist to their target in addition to the result they return."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millrace.cli import main
from millrace.plans.flows.erasure import customer_erasure
from millrace.plans.landing.typed import landing_bad_line_quarantine
from millrace.plans.medallion.batch import (
    batch_medallion_daily_revenue,
    explore_daily_revenue,
)
from millrace.plans.medallion.stream import silver_sales_crash_restart
from millrace.plans.quality.gates import (
    products_quality_gate,
    quarantine_bad_sales,
    strict_date_gate,
)
from millrace.plans.reports.revenue import trusted_daily_revenue
from millrace.plans.whole.published import AMOUNT_COLUMNS, streaming_tables_by_name
from millrace.sinks.append import AppendTable
from millrace.sources.loads import get_load_numbers
from millrace.sources.tables import read_table
from tests import odd_tables
from tests.comparing import connect_duckdb, create_df, rows_of


@pytest.fixture
def clean_source(odd_source, tmp_path):
    """Write a source with no malformed sale dates and no product changes missing an ID or timestamp."""
    predicates = {
        "sales_raw": "date IS NULL OR date = '01-15-2024'",
        "products_raw": "product_id IS NOT NULL AND updated_at IS NOT NULL",
    }
    tables = {
        name: pa.table(connect_duckdb(odd_source).sql(f"FROM {name} WHERE {predicate}"))
        for name, predicate in predicates.items()
    }
    return odd_tables.write(tables, tmp_path / "clean")


def stored(workspace, table_name):
    return workspace.tables()[table_name].read()


def test_bronze_and_silver_keep_every_row(spark, odd_source, workspace):
    batch_medallion_daily_revenue(spark, odd_source, workspace.target)
    source_rows = rows_of(
        read_table(spark, odd_source, "sales_raw").drop("date", "revenue")
    )
    for layer in ("src_sales", "enr_sales"):
        assert rows_of(stored(workspace, layer).drop("date", "revenue")) == source_rows


def test_explore_daily_revenue_sorts_dates_descending_with_nulls_last(
    spark, odd_source
):
    *dates, last_date = [
        row.date for row in explore_daily_revenue(spark, odd_source).collect()
    ]
    assert dates == sorted(dates, reverse=True) and last_date is None


def test_crash_restart_replays_only_last_batch(spark, odd_source, monkeypatch):
    attempted_batch_ids = []
    original_append = AppendTable.append

    def record_and_append(table, df, batch):
        attempted_batch_ids.append(batch.number)
        original_append(table, df, batch)

    monkeypatch.setattr(AppendTable, "append", record_and_append)
    silver_sales_crash_restart(spark, odd_source)
    batch_ids = range(len(get_load_numbers(read_table(spark, odd_source, "sales_raw"))))
    assert attempted_batch_ids == [*batch_ids, batch_ids[-1]]


@pytest.mark.parametrize(
    ("gate", "original", "table"),
    [
        (strict_date_gate, "sales_raw", "src_sales"),
        (products_quality_gate, "products_raw", "products_table"),
    ],
)
def test_quality_gate_publishes_only_valid_input(
    spark, odd_source, clean_source, workspace, gate, original, table
):
    gate(spark, odd_source, workspace.target)
    assert table not in workspace.tables()
    for source in (clean_source, odd_source):
        gate(spark, source, workspace.target)
        assert (
            stored(workspace, table).count()
            == read_table(spark, clean_source, original).count()
            > 0
        )


def test_union_of_clean_and_quarantined_sales_equals_source(
    spark, odd_source, workspace
):
    quarantined_df = quarantine_bad_sales(spark, odd_source, workspace.target).drop(
        "failed_rules"
    )
    combined_df = stored(workspace, "clean_sales").union(quarantined_df)
    assert rows_of(combined_df) == rows_of(read_table(spark, odd_source, "sales_raw"))


def test_every_non_blank_line_is_in_bronze_or_quarantine(spark, odd_source, workspace):
    quarantined_df = landing_bad_line_quarantine(spark, odd_source, workspace.target)
    bronze_df = stored(workspace, "valid_web_events")
    non_blank_df = read_table(spark, odd_source, "web_landing").filter(
        r"payload RLIKE '[^ \\r\\n]'"
    )
    assert bronze_df.count() + quarantined_df.count() == non_blank_df.count()
    assert (
        bronze_df.filter("id IS NULL OR ts IS NULL").isEmpty()
        and "reason" not in bronze_df.columns
    )


def test_cleaning_log_reconciles_row_counts_across_all_feeds(
    spark, odd_source, workspace
):
    trusted_daily_revenue(spark, odd_source, workspace.target)
    [(_, received_count, *dropped_counts, trusted_count)] = rows_of(
        stored(workspace, "trusted_sales_log")
    )
    assert (
        received_count
        == stored(workspace, "all_sales").count()
        == sum(dropped_counts) + trusted_count
    )
    assert trusted_count == stored(workspace, "trusted_sales").count() and all(
        dropped_counts
    )


def test_catalog_matches_stored_tables_and_excludes_unmaterialized_views(
    spark, odd_source, workspace
):
    streaming_tables_by_name(spark, odd_source, workspace.target, "by_name")
    reader_session = spark.newSession()
    descriptions = {
        table.name: table.description
        for table in reader_session.catalog.listTables("by_name")
    }
    assert descriptions.keys() == {*AMOUNT_COLUMNS, "enr_sales_stream"} and all(
        descriptions.values()
    )
    for name in descriptions:
        catalog_df = reader_session.sql(f"SELECT * FROM by_name.{name}")
        assert catalog_df.dtypes == stored(workspace, name).dtypes and rows_of(
            catalog_df
        ) == rows_of(stored(workspace, name))


def get_customers_by_file(workspace):
    """Map each Parquet file in the target to its customer IDs, excluding the ``erased_customers`` table."""
    files = (
        file
        for file in Path(workspace.target).rglob("*.parquet")
        if "erased_customers" not in file.parts
    )
    return {
        file: set(pq.ParquetFile(file).read()["customer_id"].to_pylist())
        for file in files
    }


def test_no_file_contains_erased_customers(spark, small_source, workspace):
    customer_erasure(spark, small_source, workspace.target)
    erased_ids = {
        customer_id
        for (customer_id,) in stored(workspace, "erased_customers").collect()
    }
    assert erased_ids and not any(
        erased_ids & customer_ids
        for customer_ids in get_customers_by_file(workspace).values()
    )


def test_erasure_rewrites_only_affected_files_and_reports_leftovers_from_earlier_runs(
    spark, workspace, tmp_path, capsys
):
    def append_load(load_no, customer_id, op):
        sales_schema = "sale_id long, load_no int, customer_id long, revenue decimal(18,2), note string"
        changes_schema = "change_id long, load_no int, customer_id long, op string"
        create_df(
            spark, [(load_no, load_no, customer_id, 5, "note")], sales_schema
        ).write.parquet(f"{tmp_path}/sales_raw.parquet", "append")
        create_df(
            spark, [(load_no, load_no, customer_id, op)], changes_schema
        ).write.parquet(f"{tmp_path}/customers_raw.parquet", "append")

    append_load(1, 7, "INSERT")
    append_load(2, 8, "INSERT")
    customer_erasure(spark, str(tmp_path), workspace.target)
    append_load(3, 7, "DELETE")
    append_load(4, 7, "INSERT")
    with pytest.warns(UserWarning, match="earlier runs"):
        customer_erasure(spark, str(tmp_path), workspace.target)
    sales_df = stored(workspace, "sales_log")
    assert rows_of(sales_df.select("customer_id", "note")) == [
        *[(None, None)] * 3,
        (8, "note"),
    ]
    assert any("_batch=1" in file for file in sales_df.inputFiles())
    main(["leftovers", "--target", workspace.target])
    reported_files = {
        Path(line.removeprefix("file:"))
        for line in capsys.readouterr().out.splitlines()
    }
    assert (
        reported_files
        == {
            file
            for file, customer_ids in get_customers_by_file(workspace).items()
            if 7 in customer_ids
        }
        != set()
    )
