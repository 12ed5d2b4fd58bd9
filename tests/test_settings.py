"""Test runtime settings and the shared directory."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from millrace.plans.catalog import get_expected_sql
from millrace.plans.flows.divisions import (
    division_routed_tables,
    parameterized_division_tables,
)
from millrace.session import fork_session, get_shared_dir
from millrace.settings import TABLES_LIST, Settings
from millrace.sinks.workspace import Workspace
from tests.comparing import assert_matches_sql


def test_settings_precedence_is_run_then_session_then_defaults(spark):
    session = fork_session(spark, {TABLES_LIST: "['session']"})
    assert Settings(spark).names(TABLES_LIST) == ["default"]
    assert Settings(session).names(TABLES_LIST) == ["session"]
    assert Settings(session, {TABLES_LIST: ' ["a", "b", "a"]'}).names(TABLES_LIST) == [
        "a",
        "b",
    ]


@pytest.mark.parametrize(
    "text", ["", "region_a", "'region_a'", "[1]", "['a'] * 2", "[print('executed')]"]
)
def test_accepts_only_literal_list_of_names(spark, text, capsys):
    with pytest.raises(ValueError, match="list of quoted names"):
        Settings(spark, {TABLES_LIST: text}).names(TABLES_LIST)
    assert "executed" not in capsys.readouterr().out


@pytest.mark.parametrize("job", [parameterized_division_tables, division_routed_tables])
def test_division_jobs_populate_configured_tables(spark, odd_source, job):
    tables_list = "['region_a', 'region_b', 'region_c']"
    result_df = job(spark, odd_source, settings={TABLES_LIST: tables_list})
    assert_matches_sql(
        result_df,
        odd_source,
        f"SET VARIABLE tables_list = {tables_list}; {get_expected_sql(job)}",
    )


def test_adding_division_backfills_only_its_table(spark, odd_source, workspace):
    def run_and_count_rows(divisions):
        result_df = parameterized_division_tables(
            spark, odd_source, workspace.target, {TABLES_LIST: repr(divisions)}
        )
        return dict(result_df.groupBy("table_name").count().collect())

    assert run_and_count_rows([]) == {}
    total_rows = run_and_count_rows(["east"])["table_east"]
    assert run_and_count_rows(["east", "west"]) == {
        "table_east": total_rows,
        "table_west": total_rows,
    }


def test_workspace_target_defaults_to_shared_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)}, sparkContext=spark.sparkContext
    )
    assert get_shared_dir(session) == str(tmp_path)
    assert Workspace(spark).target.startswith(get_shared_dir(spark))


def test_shared_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
