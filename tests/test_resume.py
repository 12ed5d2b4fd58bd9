"""Test scheduled execution: repeated runs on one target, with a growing source and interrupted runs."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from millrace.folder import Folder
from millrace.plans.catalog import JOBS, get_expected_sql
from tests import odd_tables
from tests.comparing import assert_matches_sql, rows_of
from tests.running import checks_in_background


class SimulatedKill(RuntimeError):
    pass


def deliver(
    source: Path, file_stem: str, loads: pc.Expression, rows: slice = slice(None)
) -> None:
    """Add a file with the ``rows`` slice of ``loads`` to each table. Tables without loads are written once, in full."""
    for table_name, table in odd_tables.build_source_tables(seed=2).items():
        table_dir = source / f"{table_name}.parquet"
        has_loads = "load_no" in table.column_names
        if has_loads or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                table.filter(loads)[rows] if has_loads else table,
                table_dir / f"{file_stem}.parquet",
            )


@pytest.fixture(scope="module")
def fuses():
    """Yield a per-target countdown of the batches or versions to publish before a simulated kill."""
    remaining_publishes = Counter()
    original_publish = Folder.publish_as

    def publish_and_inject_failure(folder: Folder, destination: Folder) -> None:
        original_publish(folder, destination)
        target = destination.path.partition("/tables/")[0]
        if target in remaining_publishes and destination.name.startswith("_batch="):
            remaining_publishes[target] -= 1
            if remaining_publishes[target] == 0:
                raise SimulatedKill

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_as", publish_and_inject_failure)
        yield remaining_publishes


@pytest.fixture(scope="module")
def resumed(request, spark, tmp_path_factory, fuses):
    root = tmp_path_factory.mktemp("resumed")

    def check_resume(job_name: str) -> None:
        job = JOBS[job_name]
        source = root / job_name / "source"
        target = str(root / job_name / "target")
        deliver(source, "early", pc.field("load_no") <= 0)
        job(spark, str(source), target)
        deliver(source, "late", pc.field("load_no") > 0)
        fuses[target] = 1
        with pytest.raises(SimulatedKill):
            job(spark, str(source), target)
        result_df = job(spark, str(source), target)
        if get_expected_sql(job):
            assert_matches_sql(result_df, str(source), get_expected_sql(job))
        else:
            assert rows_of(result_df) == rows_of(job(spark, str(source)))

    with checks_in_background(request, check_resume) as checks:
        yield checks


@pytest.fixture(scope="module")
def caught_up(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("caught_up")

    def check_catch_up(job_name: str) -> None:
        job = JOBS[job_name]
        source = root / job_name / "source"
        target = str(root / job_name / "target")
        deliver(source, "half", pc.field("load_no") > 0, rows=slice(None, None, 2))
        job(spark, str(source), target)
        deliver(source, "rest", pc.field("load_no") > 0, rows=slice(1, None, 2))
        deliver(source, "lower", pc.field("load_no") <= 0)
        assert_matches_sql(
            job(spark, str(source), target), str(source), get_expected_sql(job)
        )

    with checks_in_background(request, check_catch_up) as checks:
        yield checks


def test_view_versioned_by_load_picks_up_rest_of_partial_load(
    spark, tmp_path, workspace
):
    job = JOBS["refresh_after_dimension_change"]
    deliver(tmp_path, "early", pc.field("load_no") < 11)
    for file_stem, row_slice in {
        "half": slice(None, None, 2),
        "rest": slice(1, None, 2),
    }.items():
        deliver(tmp_path, file_stem, pc.field("load_no") >= 11, row_slice)
        result_df = job(spark, str(tmp_path), workspace.target)
    assert_matches_sql(result_df, str(tmp_path), get_expected_sql(job))


def test_jobs_on_same_target_share_one_copy_of_mixed_load_source(
    spark, odd_source, workspace
):
    for job_name in ("incremental_refresh_store_daily", "expect_drop_positive_revenue"):
        JOBS[job_name](spark, odd_source, workspace.target)
    files = (
        file
        for file in Path(workspace.target).rglob("*.parquet")
        if "tables" not in file.parts
    )
    assert (
        sum(pq.read_metadata(file).num_rows for file in files)
        == odd_tables.build_source_tables()["sales_raw"].num_rows
    )


def test_full_refresh_preserves_progress_of_other_jobs(spark, tmp_path, workspace):
    refreshed_job = JOBS["incremental_refresh_store_daily"]
    other_job = JOBS["expect_warn_keep_all"]
    for load_no in (-2, 0):
        deliver(tmp_path, str(load_no), pc.field("load_no") == load_no)
        other_job(spark, str(tmp_path), workspace.target)
    with workspace.full_refresh() as refresh_workspace:
        refreshed_job(spark, str(tmp_path), refresh_workspace.target)
    deliver(tmp_path, "late", pc.field("load_no") > 0)
    for job in (refreshed_job, other_job):
        assert_matches_sql(
            job(spark, str(tmp_path), workspace.target),
            str(tmp_path),
            get_expected_sql(job),
        )


def test_copied_and_routed_division_tables_cannot_share_target(
    spark, odd_source, workspace
):
    JOBS["parameterized_division_tables"](spark, odd_source, workspace.target)
    with pytest.raises(ValueError, match="another job"):
        JOBS["division_routed_tables"](spark, odd_source, workspace.target)


def test_run_all_datasets_is_idempotent_and_every_table_has_comment(
    spark, odd_source, workspace
):
    def run_and_read_tables():
        JOBS["run_all_datasets"](spark, odd_source, workspace.target)
        return {
            name: rows_of(table.read())
            for name, table in workspace.tables().items()
            if table.kind != "log"
        }

    first_run = run_and_read_tables()
    assert len(first_run) == 9 and "products_table" not in first_run
    assert run_and_read_tables() == first_run
    tables = workspace.tables()
    assert all(table.definition()["comment"] for table in tables.values())
    assert rows_of(tables["run_log"].read().select("run_no", "outcome")) == [
        (1, "failed"),
        (2, "failed"),
    ]
