"""Data quality rules, evaluated in the same pass that writes the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, when

from millrace.operators.tally import ObservedMetrics, load_number_sql


class ViolationPolicy(StrEnum):
    """The action to take when a row violates a rule. Violations are counted under every policy."""

    WARN = "warn"
    DROP = "drop"
    FAIL = "fail"


@dataclass(frozen=True)
class Rule:
    """A named SQL condition that every row must satisfy. A null result counts as a violation."""

    name: str
    condition: str
    policy: ViolationPolicy = ViolationPolicy.WARN

    def __post_init__(self) -> None:
        ViolationPolicy(self.policy)

    @property
    def holds(self) -> str:
        """The condition as a SQL predicate, with null coalesced to false."""
        return f"coalesce(({self.condition}), false)"


def expect(name: str, condition: str) -> Rule:
    """Create a rule that counts violations but keeps the rows."""
    return Rule(name, condition, ViolationPolicy.WARN)


def expect_or_drop(name: str, condition: str) -> Rule:
    """Create a rule that drops violating rows."""
    return Rule(name, condition, ViolationPolicy.DROP)


def expect_or_fail(name: str, condition: str) -> Rule:
    """Create a rule that blocks publishing if any row violates it."""
    return Rule(name, condition, ViolationPolicy.FAIL)


def expect_all(
    conditions: Mapping[str, str], policy: ViolationPolicy = ViolationPolicy.WARN
) -> list[Rule]:
    """Create rules with a shared policy from a mapping of names to conditions."""
    return [Rule(name, condition, policy) for name, condition in conditions.items()]


def violated_rule_names(rules: Sequence[Rule]) -> Column:
    """Return the sorted, comma-separated names of the rules each row violates, or an empty string if none."""
    sorted_rules = sorted(rules, key=lambda rule: rule.name)
    return concat_ws(
        ",", *(when(~expr(rule.holds), rule.name) for rule in sorted_rules)
    )


@dataclass(frozen=True)
class AuditResult:
    """Row and violation counts for an audited write. Every rule is evaluated against all input rows."""

    load: int | None
    received: int
    kept: int
    failed: Mapping[Rule, int]

    @property
    def blocking(self) -> dict[str, int]:
        """Violation counts, by rule name, for the failed rules that block publishing."""
        return {
            rule.name: count
            for rule, count in self.failed.items()
            if count and rule.policy == ViolationPolicy.FAIL
        }


class ExpectationFailed(RuntimeError):
    """Raised when a rule with the ``FAIL`` policy is violated. No data from the write is published."""

    def __init__(self, dataset: str, result: AuditResult):
        violations = ", ".join(
            f"{name} ({count} rows)" for name, count in result.blocking.items()
        )
        super().__init__(f"{dataset} was not published; broken rules: {violations}")
        self.dataset = dataset
        self.findings = result


class Audit:
    """Counts violations while ``kept_rows`` or ``all_rows`` is written. The write should not add another shuffle.

    ``keeps`` is the SQL predicate that matches rows passing every ``DROP`` rule.
    """

    def __init__(self, rows: DataFrame, rules: Sequence[Rule]):
        if len({rule.name for rule in rules}) < len(rules):
            raise ValueError("the rules of a dataset need distinct names")
        self._rules = rules
        predicate = (
            " AND ".join(
                rule.holds for rule in rules if rule.policy == ViolationPolicy.DROP
            )
            or "true"
        )
        base_metrics = {
            "load": f"max({load_number_sql(rows)})",
            "received": "count(*)",
            "kept": f"count_if({predicate})",
        }
        violation_metrics = {
            f"failed_{index}": f"count_if(NOT {rule.holds})"
            for index, rule in enumerate(rules)
        }
        self._tally = ObservedMetrics(rows, base_metrics | violation_metrics)
        self.keeps, self.all_rows, self.kept_rows = (
            predicate,
            self._tally.rows,
            self._tally.rows.filter(predicate),
        )

    def findings(self) -> AuditResult:
        """Return the audit result. Call this only after the rows have been written."""
        metrics = self._tally.result()
        violation_counts = {
            rule: metrics[f"failed_{index}"] for index, rule in enumerate(self._rules)
        }
        return AuditResult(
            metrics["load"], metrics["received"], metrics["kept"], violation_counts
        )
