"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from millrace.cli import main
from millrace.plans.catalog import JOBS
from tests.comparing import rows_of


def test_jobs_command_lists_all_jobs(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_run_describe_compact_and_query(spark, odd_source, workspace, capsys):
    target_args = ["--target", workspace.target]
    main(["run", "regional_daily_comparison", "--source", odd_source, *target_args])
    main(["tables", *target_args])
    main(["compact", *target_args])
    main(["sql", "SELECT concat('days: ', count(*)) FROM regional_daily", *target_args])
    stdout = capsys.readouterr().out
    assert "regional_sales (streaming table): All columns" in stdout
    assert "flow north_sales_flow: Sales from the north." in stdout
    assert "compacted regional_daily" in stdout
    assert f"days: {workspace.tables()['regional_daily'].read().count()}" in stdout


def test_new_markup_rate_applies_to_existing_rows_only_on_full_refresh(
    spark, odd_source, workspace, tmp_path
):
    def run_and_get_revenues(output_name, *options):
        path_args = [
            "--source",
            odd_source,
            "--target",
            workspace.target,
            "--output",
            str(tmp_path / output_name),
        ]
        main(["run", "stream_silver_sales", *path_args, *options])
        return rows_of(
            spark.read.parquet(str(tmp_path / output_name)).select("revenue").dropna()
        )

    baseline = run_and_get_revenues("first", "--set", "markup_rate=1")
    assert run_and_get_revenues("second", "--set", "markup_rate=2") == baseline
    doubled = run_and_get_revenues("third", "--set", "markup_rate=2", "--full-refresh")
    assert doubled == [(2 * revenue,) for (revenue,) in baseline]
    assert run_and_get_revenues("fourth") == doubled


def test_catalog_views_are_refreshed_on_each_run(spark, odd_source, workspace):
    spark.sql("CREATE DATABASE reports")
    common_args = [
        "--source",
        odd_source,
        "--target",
        workspace.target,
        "--namespace",
        "spark_catalog.reports",
    ]
    results = []
    for rate in (1, 2):
        main(
            [
                "run",
                "explore_daily_revenue",
                *common_args,
                "--set",
                f"markup_rate={rate}",
            ]
        )
        results.append(rows_of(spark.newSession().table("reports.cur_sales")))
        assert results[-1] == rows_of(workspace.tables()["cur_sales"].read())
    assert results[0] != results[1]
    assert (
        spark.catalog.getTable("reports.cur_sales").description
        == "Gold: marked-up revenue per day."
    )


def test_run_command_exits_on_fail_rule_violation(spark, odd_source, workspace):
    with pytest.raises(SystemExit, match="not published"):
        main(
            [
                "run",
                "products_quality_gate",
                "--source",
                odd_source,
                "--target",
                workspace.target,
            ]
        )
