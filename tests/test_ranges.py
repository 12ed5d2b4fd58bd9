"""Test that the range predicates used for page skipping add little scan overhead."""

from __future__ import annotations

from millrace.operators.ranges import covering_ranges, overlap_predicate
from tests.comparing import rows_of


def test_covering_ranges_ignore_gaps_too_small_to_skip(spark):
    sparse_df = spark.range(50_000).selectExpr("7 * id + id % 5")
    assert covering_ranges(sparse_df.union(spark.range(10**9, 10**9 + 1))) == [
        (0, 349_997),
        (10**9, 10**9),
    ]


def test_overlap_predicate_keeps_intervals_overlapping_any_range(spark):
    ranges = [(10 * n, 10 * n + n % 4) for n in range(-5, 8)]
    intervals_df = spark.range(-60, 90).selectExpr(
        "id AS low", "explode(array(id, id + 3, id + 25)) AS high"
    )
    expected = [
        row
        for row in rows_of(intervals_df)
        if any(row[1] >= low and row[0] <= high for low, high in ranges)
    ]
    assert (
        rows_of(intervals_df.filter(overlap_predicate("low", "high", ranges)))
        == expected
    )


def test_overlap_predicate_evaluates_few_ranges_per_row(spark):
    predicate = overlap_predicate(
        "id", "id", [(10 * n, 10 * n + 3) for n in range(256)]
    )
    instrumented_predicate = predicate.replace(
        "id >= 370 ", "raise_error(CAST(id AS STRING)) IS NULL "
    )
    assert (
        instrumented_predicate != predicate
        and spark.range(2000, 2010).filter(instrumented_predicate).count() == 4
    )
