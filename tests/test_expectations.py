"""Tests for data quality rules and their warn, drop and fail policies."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from millrace.operators.expectations import (
    ExpectationFailed,
    Rule,
    expect,
    expect_or_drop,
    expect_or_fail,
)
from millrace.operators.merging import Accumulate
from millrace.sinks.checked import QualityGate
from millrace.sinks.table import Batch
from millrace.streaming.totals import ValidatedTotals
from tests.comparing import rows_of


@pytest.fixture
def prices(spark):
    return spark.sql(
        "SELECT * FROM VALUES (1, 2), (2, 1), (NULL, NULL) AS prices(id, price)"
    )


def read_expectation_log(gate):
    return rows_of(
        gate.log.read().select(
            "rule_name", "policy", "passed", "failed", "written_rows", "outcome"
        )
    )


def test_rules_are_evaluated_independently_and_null_is_a_violation(workspace, prices):
    gate = QualityGate(workspace)
    rules = [expect("high_id", "id > 1"), expect_or_drop("dear", "price > 1")]
    assert rows_of(
        gate.publish(workspace.view("prices", "Checked."), prices, rules)
    ) == [(1, 2)]
    assert read_expectation_log(gate) == [
        ("dear", "drop", 1, 2, 1, "published"),
        ("high_id", "warn", 1, 2, 1, "published"),
    ]


def test_fail_rule_violation_reports_rule_name_and_preserves_last_valid_version(
    workspace, prices, tmp_path
):
    gate = QualityGate(workspace)
    view = workspace.view("prices", "Checked.")
    rules = [expect_or_fail("has_id", "id IS NOT NULL")]
    gate.publish(view, prices.filter("id = 1"), rules)
    for _ in range(2):
        with pytest.raises(ExpectationFailed, match=r"has_id \(1 rows\)"):
            gate.publish(view, prices, rules)
    assert rows_of(view.read()) == [(1, 2)]
    assert [entry[-1] for entry in read_expectation_log(gate)] == [
        "published",
        "failed",
        "failed",
    ]
    assert not list(tmp_path.rglob(".staging-*"))


def test_fail_rule_also_validates_rows_dropped_by_another_rule(workspace, prices):
    rules = [
        expect_or_drop("dear", "price > 1"),
        expect_or_fail("has_id", "id IS NOT NULL"),
    ]
    with pytest.raises(ExpectationFailed):
        QualityGate(workspace).publish(
            workspace.view("prices", "Checked."), prices, rules
        )


def test_replayed_batch_is_written_and_logged_once(workspace, prices):
    gate = QualityGate(workspace)
    table = workspace.append_table("prices", "Checked.")
    for _ in range(2):
        gate.appender(table, [expect("dear", "price > 1")])(prices, Batch("flow", 0))
    assert table.read().count() == 3
    assert read_expectation_log(gate) == [("dear", "warn", 1, 2, 3, "published")]


def test_rows_and_counts_are_exact_after_task_retries(spark, workspace):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made to fail")

    gate = QualityGate(workspace)
    df = spark.range(0, 1000, 1, 2).mapInArrow(fail_first_attempt, "id bigint")
    published_df = gate.publish(
        workspace.view("numbers", "Checked."), df, [expect_or_drop("low", "id < 700")]
    )
    assert rows_of(published_df) == [(row_id,) for row_id in range(700)]
    assert read_expectation_log(gate) == [("low", "drop", 700, 300, 700, "published")]


def test_rejects_unknown_policy_and_duplicate_rule_names(workspace, prices):
    with pytest.raises(ValueError, match="ignore"):
        Rule("rule", "true", "ignore")
    with pytest.raises(ValueError, match="distinct names"):
        QualityGate(workspace).publish(
            workspace.view("prices", "Checked."), prices, [expect("rule", "true")] * 2
        )


def test_guard_rejects_invalid_batch_before_sink_and_logs_each_outcome_once(
    workspace, prices
):
    gate, received = QualityGate(workspace), []

    def build_guarded_sink(rule_factory):
        return gate.guard(
            "prices",
            [rule_factory("has_id", "id IS NOT NULL")],
            lambda df, _: received.append(rows_of(df)),
        )

    for _ in range(2):
        with pytest.raises(ExpectationFailed, match="has_id"):
            build_guarded_sink(expect_or_fail)(prices, Batch("flow", 0))
    assert received == []
    for _ in range(2):
        build_guarded_sink(expect_or_drop)(prices, Batch("flow", 0))
    assert received == [[(1, 2), (2, 1)]] * 2
    assert read_expectation_log(gate) == [
        ("has_id", "drop", 2, 1, 2, "published"),
        ("has_id", "fail", 2, 1, 0, "failed"),
    ]


def test_filtered_total_survives_restart_and_compaction_and_fail_rule_blocks_update(
    spark, workspace
):
    def add_batch(amount, batch_id):
        batch_df = spark.sql(f"SELECT 1 AS id, {amount}L AS total")
        rules = [
            expect_or_drop("positive", "total > 0"),
            expect_or_fail("plausible", "total < 100"),
        ]
        totals = ValidatedTotals(
            workspace,
            "totals",
            "Totals.",
            batch_df,
            Accumulate(["id"], {"total": "sum"}),
            rules,
        )
        totals.add(batch_df, Batch("flow", batch_id))
        totals.table.compact()
        return rows_of(totals.table.read())

    assert [add_batch(5, 0), add_batch(-8, 1), add_batch(-8, 1), add_batch(4, 2)] == [
        [(1, 5)],
        [],
        [],
        [(1, 1)],
    ]
    with pytest.raises(ExpectationFailed, match="plausible"):
        add_batch(99, 3)
    assert add_batch(0, 3) == [(1, 1)]
