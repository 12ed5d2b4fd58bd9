"""Change data capture validated by data quality rules."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from millrace.columns import LOAD_NO
from millrace.operators.expectations import (
    ExpectationFailed,
    ViolationPolicy,
    Rule,
    expect,
    expect_all,
    expect_or_drop,
)
from millrace.plans.cdc.tables import PRODUCTS_SCD1, PRODUCTS_SCD2
from millrace.plans.retail import PRODUCT_RULES, build_load_feed, cast_amounts_to_double
from millrace.sinks.checked import FAILED, PUBLISHED, QualityGate
from millrace.sinks.table import Batch
from millrace.sinks.workspace import Workspace
from millrace.streaming.flow import Flow, fan_out

DATASET = "guarded_products"
LENIENT_RULES = [
    expect("known_category", "category IS NOT NULL"),
    expect_or_drop("positive_price", "price > 0"),
]
OUTCOMES = {PUBLISHED: "applied", FAILED: "halted"}
ATTEMPTS_SCHEMA = (
    "run_no int, batch_id bigint, load_no int, rule_name string, policy string, passed bigint, failed bigint, "
    "outcome string, scd1_rows bigint, scd2_rows bigint, scd1_price_sum decimal(38,2)"
)
INITIAL_ATTEMPT_STATE = {"run_no": 1, "outcome": None, "scd2_rows": 0}


class ValidatedProductTables:
    """Product SCD1 and SCD2 tables that receive only the changes accepted by the quality gate.

    ``attempts`` logs each batch attempt once, with the resulting table metrics. A halt ends the current run.
    """

    def __init__(self, workspace: Workspace, source: str):
        self._progress = workspace.progress(DATASET)
        self._changes = build_load_feed(workspace, source, "products_raw", into=DATASET)
        self._gate = QualityGate(workspace)
        self._current, self._versions = (
            replace(table, name=f"guarded_{table.name}").open(workspace, self._changes)
            for table in (PRODUCTS_SCD1, PRODUCTS_SCD2)
        )
        self.attempts = workspace.log(
            f"{DATASET}_attempts",
            "Each try at a batch of product changes.",
            ATTEMPTS_SCHEMA,
        )

    def run(self, rules: Sequence[Rule]) -> None:
        """Resume from the checkpoint. Raises ``ExpectationFailed`` if a batch violates a ``FAIL`` rule."""
        validate_and_apply = self._gate.guard(
            DATASET, rules, fan_out(self._current.apply, self._versions.apply)
        )

        def process_batch(changes: DataFrame, batch: Batch) -> None:
            try:
                validate_and_apply(changes, batch)
            except ExpectationFailed:
                self._log(batch, FAILED)
                raise
            self._log(batch, PUBLISHED)

        Flow(self._progress, self._changes, process_batch).follow()

    def has_halted(self) -> bool:
        """Return whether a ``FAIL`` rule has ever stopped the stream."""
        return self._run_no() > 1

    def _last_attempt(self) -> dict:
        return next(iter(self.attempts.last_entry()), INITIAL_ATTEMPT_STATE)

    def _run_no(self) -> int:
        last_attempt = self._last_attempt()
        return last_attempt["run_no"] + (last_attempt["outcome"] == OUTCOMES[FAILED])

    def _log(self, batch: Batch, outcome: str) -> None:
        applied_rows = (
            self._versions.outcomes_of(batch.number)["applied_rows"]
            if outcome == PUBLISHED
            else 0
        )
        totals = self._current.read().selectExpr(
            "count(*) AS scd1_rows", "coalesce(sum(price), 0) AS scd1_price_sum"
        )
        metrics = {
            "run_no": self._run_no(),
            "outcome": OUTCOMES[outcome],
            "scd2_rows": self._last_attempt()["scd2_rows"] + applied_rows,
            **totals.first().asDict(),
        }
        rule_results = self._gate.verdicts(DATASET, batch, outcome)
        self.attempts.record(
            f"{batch.number:09d}-{outcome}",
            [result | metrics for result in rule_results],
        )


def cdc_quality_rules(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate product changes; if a ``FAIL`` rule halts the stream, resume it and drop the violating rows."""
    products = ValidatedProductTables(Workspace(spark, target), source)
    if not products.has_halted():
        with suppress(ExpectationFailed):
            products.run(
                [*LENIENT_RULES, *expect_all(PRODUCT_RULES, ViolationPolicy.FAIL)]
            )
    if products.has_halted():
        products.run([*LENIENT_RULES, *expect_all(PRODUCT_RULES, ViolationPolicy.DROP)])
    latest_metrics = (
        max_by(name, "batch_id").alias(name)
        for name in ("outcome", "scd1_rows", "scd2_rows", "scd1_price_sum")
    )
    grouped = products.attempts.read().groupBy("run_no", LOAD_NO, "rule_name", "policy")
    return cast_amounts_to_double(
        grouped.agg(
            F.sum("passed").alias("passed"),
            F.sum("failed").alias("failed"),
            *latest_metrics,
        ),
        "scd1_price_sum",
    )
