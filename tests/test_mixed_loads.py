"""Tests that files containing a few loads are read in place when that is cheaper than copying them."""

from __future__ import annotations

from pathlib import Path

import pytest

from millrace.plans.catalog import JOBS, get_expected_sql
from millrace.plans.retail import build_load_feed
from millrace.sinks.merge import MergeTable
from tests.comparing import assert_matches_sql, get_physical_plan, rows_of
from tests.made_up_loads import write_loads


def list_raw_sales_files(workspace) -> list[Path]:
    return list(Path(workspace.target, "sources", "sales_raw").rglob("*.parquet"))


def test_full_run_does_not_copy_raw_sales(spark, tmp_path, workspace):
    source = write_loads(
        tmp_path, 4, sales_raw=9, sales_north=1, sales_south=1, products_raw=3
    )
    job = JOBS["run_all_datasets"]
    assert_matches_sql(
        job(spark, source, workspace.target), source, get_expected_sql(job)
    )
    assert not list_raw_sales_files(workspace)


@pytest.mark.parametrize("job", ["refresh_filtered_view", "refresh_after_corrections"])
def test_interrupted_refresh_resumes_without_copying_raw_sales(
    spark, tmp_path, workspace, monkeypatch, job
):
    source = write_loads(tmp_path, 3, sales_raw=60, sale_corrections=50)
    original_upsert = MergeTable.upsert

    def fail_on_second_batch(table, df, batch_number):
        if batch_number == 1:
            raise InterruptedError
        original_upsert(table, df, batch_number)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MergeTable, "upsert", fail_on_second_batch)
        JOBS[job](spark, source, workspace.target)
    assert_matches_sql(
        JOBS[job](spark, source, workspace.target), source, get_expected_sql(JOBS[job])
    )
    assert not list_raw_sales_files(workspace)


@pytest.mark.parametrize(("loads", "is_split"), [(4, False), (5, True)])
def test_multi_load_delivery_uses_one_scan_and_splits_files_above_in_place_limit(
    tmp_path, workspace, loads, is_split
):
    feed = build_load_feed(
        workspace,
        write_loads(tmp_path, loads, sales_raw=2),
        "sales_raw",
        into="test",
        loads_in_place=4,
    )
    (df,) = feed.read(next(feed.deliveries(loads_at_once=3)))
    assert rows_of(df.select("sale_id")) == [(sale_id,) for sale_id in range(6)]
    assert (
        get_physical_plan(df).count("FileScan") == 1
        and bool(list_raw_sales_files(workspace)) == is_split
    )
