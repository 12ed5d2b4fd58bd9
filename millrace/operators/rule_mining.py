"""Data quality rule suggestions, inferred by profiling earlier loads of a table."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    expr,
    greatest,
    inline,
    lit,
    percentile_approx,
    posexplode,
    regexp_replace,
    struct,
)
from pyspark.sql.types import DecimalType, IntegralType, StringType

from millrace.columns import LOAD_NO
from millrace.functions.sql import quoted, text_literal
from millrace.operators.expectations import Rule, expect

# A rule is suggested if roughly this fraction of the earlier rows satisfies it.
MIN_COVERAGE = 0.97
# Values and formats rarer than this are treated as outliers. Ranges exclude this fraction at each tail.
RARE_FRACTION = 0.005
PERCENTILE_ACCURACY = 2000
MAX_DISTINCT_VALUES = 24
MAX_FORMATS = 8

# The latest load has drifted if its failures exceed the historical expectation by this many standard deviations.
DRIFT_SIGMAS = 4

# Columns with these suffixes are identifiers, so their values will eventually exceed any inferred range.
IDENTIFIER_SUFFIXES = ("_id", "_no", "_by")

RULE_COLUMNS = ("column_name", "rule_kind", "rule_name", "condition")
COUNT_COLUMNS = ("earlier_rows", "earlier_failed", "newest_rows", "newest_failed")
REPORT_SCHEMA = (
    "array<struct<column_name: string, rule_kind: string, rule_name: string, condition: string, "
    "earlier_failed: bigint, newest_failed: bigint>>"
)


@dataclass(frozen=True)
class SuggestedRule:
    """A ``not_null``, ``range``, ``value_set`` or ``format`` rule. Only ``not_null`` rejects nulls."""

    column: str
    kind: str
    test: str = "IS NOT NULL"

    @property
    def rule(self) -> Rule:
        name = quoted(self.column)
        condition = (
            f"{name} {self.test}"
            if self.kind == "not_null"
            else f"{name} IS NULL OR {name} {self.test}"
        )
        return expect(f"{self.column}_{self.kind}", condition)


def suggest_rules(df: DataFrame) -> list[SuggestedRule]:
    """Suggest rules that nearly all rows satisfy, using one pass for numeric columns and one for string columns."""
    fields = [field for field in df.schema if field.name != LOAD_NO]
    string_columns = [
        field.name for field in fields if isinstance(field.dataType, StringType)
    ]
    numeric_columns = [
        field.name
        for field in fields
        if isinstance(field.dataType, IntegralType | DecimalType)
        and not field.name.endswith(IDENTIFIER_SUFFIXES)
    ]
    row_count, non_null_counts, ranges = df.agg(
        F.count("*"),
        struct(*(F.count(quoted(field.name)).alias(field.name) for field in fields)),
        struct(*(_percentile_bounds(name).alias(name) for name in numeric_columns)),
    ).first()

    return [
        *(
            SuggestedRule(field.name, "not_null")
            for field in fields
            if non_null_counts[field.name] >= MIN_COVERAGE * row_count > 0
        ),
        *(
            _build_range_rule(name, *ranges[name])
            for name in numeric_columns
            if ranges[name]
        ),
        *_suggest_string_rules(
            df,
            {
                name: non_null_counts[name]
                for name in string_columns
                if non_null_counts[name]
            },
        ),
    ]


def evaluate_suggested_rules(df: DataFrame, is_latest_load: Column) -> DataFrame:
    """Infer rules from earlier loads, then count each rule's failures in the earlier and latest loads in one pass."""
    rule_results = [
        struct(
            *map(
                lit,
                (
                    suggestion.column,
                    suggestion.kind,
                    suggestion.rule.name,
                    suggestion.rule.condition,
                ),
            ),
            expr(f"count_if(NOT _newest AND NOT {suggestion.rule.holds})"),
            expr(f"count_if(_newest AND NOT {suggestion.rule.holds})"),
        )
        for suggestion in suggest_rules(df.filter(~is_latest_load))
    ]
    counts = df.withColumn("_newest", is_latest_load).agg(
        expr("count_if(NOT _newest) AS earlier_rows"),
        expr("count_if(_newest) AS newest_rows"),
        array(*rule_results).cast(REPORT_SCHEMA).alias("outcomes"),
    )
    expected_failures = "newest_rows * (earlier_failed + 1) / (earlier_rows + 1)"
    return counts.selectExpr(
        "inline(outcomes)", "earlier_rows", "newest_rows"
    ).selectExpr(
        *RULE_COLUMNS,
        *COUNT_COLUMNS,
        f"""CASE WHEN newest_failed = 0 THEN 'holds'
                 WHEN newest_failed > {expected_failures} + {DRIFT_SIGMAS} * sqrt({expected_failures}) THEN 'drifted'
                 ELSE 'as_before' END AS verdict""",
    )


def _percentile_bounds(column: str) -> Column:
    return percentile_approx(
        col(quoted(column)).cast("double"),
        [RARE_FRACTION, 1 - RARE_FRACTION],
        PERCENTILE_ACCURACY,
    )


def _build_range_rule(column: str, low: float, high: float) -> SuggestedRule:
    return SuggestedRule(column, "range", f"BETWEEN {low:.15g} AND {high:.15g}")


def _suggest_string_rules(
    df: DataFrame, non_null_counts: dict[str, int]
) -> Iterator[SuggestedRule]:
    """Yield the strictest rule that fits each string column: a value set, strict format masks or loose format masks."""
    if not non_null_counts:
        return
    cells = array(
        *(
            struct(lit(name).alias("name"), col(quoted(name)).alias("text"))
            for name in non_null_counts
        )
    )
    value_counts = df.select(inline(cells)).dropna().groupBy("name", "text").count()
    text = col("text")
    patterns = posexplode(
        array(
            text,
            _format_mask(text, count_digits=True),
            _format_mask(text, count_digits=False),
        )
    )
    min_counts = create_map(
        *(
            lit(item)
            for name, count in non_null_counts.items()
            for item in (name, RARE_FRACTION * count)
        )
    )
    # Safe to collect: at most 1 / RARE_FRACTION patterns per column and strictness level can reach the threshold.
    frequent_patterns = (
        value_counts.select("name", "count", patterns.alias("looseness", "description"))
        .groupBy("name", "looseness", "description")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= greatest(min_counts[col("name")], lit(2)))
        .collect()
    )
    pattern_counts = defaultdict(dict)
    for name, level, pattern, count in frequent_patterns:
        pattern_counts[name, level][pattern] = count
    for name, count in non_null_counts.items():
        for level, limit in enumerate((MAX_DISTINCT_VALUES, MAX_FORMATS, MAX_FORMATS)):
            counts = pattern_counts[name, level]
            if len(counts) <= limit and sum(counts.values()) >= MIN_COVERAGE * count:
                yield (
                    _build_format_rule(name, sorted(counts))
                    if level
                    else _build_value_set_rule(name, sorted(counts))
                )
                break


def _format_mask(text: Column, count_digits: bool) -> Column:
    """Mask letter runs as ``a`` and digits as ``9`` if ``count_digits``; otherwise mask alphanumeric runs as ``w``."""
    if count_digits:
        return regexp_replace(regexp_replace(text, r"\p{L}+", "a"), "[0-9]", "9")
    return regexp_replace(text, r"[\p{L}0-9]+", "w")


def _build_value_set_rule(column: str, values: Sequence[str]) -> SuggestedRule:
    return SuggestedRule(
        column, "value_set", f"IN ({', '.join(map(text_literal, values))})"
    )


def _build_format_rule(column: str, masks: Sequence[str]) -> SuggestedRule:
    alternatives = "|".join(map(_mask_to_regex, masks))
    return SuggestedRule(
        column, "format", "RLIKE " + text_literal(rf"\A(?:{alternatives})\z")
    )


def _mask_to_regex(layout: str) -> str:
    patterns = {"a": r"\p{L}+", "w": r"[\p{L}0-9]+"}
    tokens = re.findall("9+|.", layout, re.DOTALL)
    return "".join(
        (
            f"[0-9]{{{len(token)}}}"
            if token[0] == "9"
            else patterns.get(token) or re.escape(token)
        )
        for token in tokens
    )
