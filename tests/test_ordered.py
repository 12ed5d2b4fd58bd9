"""Test sliced windows and the joins built on them against plain Python. Results must not depend on the slicing."""

from __future__ import annotations

import itertools
import math
import random
from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from millrace.columns import SLICE
from millrace.operators.ordered import (
    Slices,
    collapse_runs,
    deduplicate_by_position,
    with_running_aggregates,
    with_key_aggregate,
    with_next_value,
)
from millrace.operators.quantiles import exact_quantiles
from tests.comparing import create_df, sort_rows, rows_of

EPOCH = datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000
KEYS = [1, 1, 1, 2, 3]


def at(seconds):
    return None if seconds is None else EPOCH + timedelta(seconds=seconds)


@pytest.fixture(params=["unsliced", "sliced", "crowded"])
def slices(request, spark):
    """Keys 1 and 2 are hot and key 3 is not. Some slices are empty, and some boundaries equal a data value."""
    if request.param == "unsliced":
        return Slices()
    hot_hashes = list(spark.sql("SELECT hash(1), hash(2)").first())
    boundaries = [
        second * MICROS_PER_SECOND
        for second in (-5, 3, 10, 10.2, 10.4, 11, 12, 25, 38, 99)
    ]
    return Slices(hot_hashes, boundaries, has_crowded_value=request.param == "crowded")


@pytest.fixture(scope="module")
def series():
    """Return (key, time, value) rows that are unique by key and time."""
    rng = random.Random(5)
    points = {(rng.choice(KEYS), rng.randrange(40)) for _ in range(90)}
    return [
        (key, at(second), rng.choice([None, 1, 1, 1, 2]))
        for key, second in sorted(points)
    ]


def create_timestamped_df(spark, rows):
    return create_df(spark, rows, "key int, time timestamp_ntz, value int")


def group_by_key(rows):
    return [list(group) for _, group in itertools.groupby(rows, key=lambda row: row[0])]


def test_deduplicates_by_position_and_adds_next_position(spark, series, slices):
    duplicates_df = create_timestamped_df(
        spark, [(key, time, rank) for key, time, _ in series for rank in (1, 3, 2)]
    )
    deduplicated_df = deduplicate_by_position(
        duplicates_df, ["key"], "time", "value", slices, {"copies": "count(*)"}
    )
    expected = [
        (row[0], row[1], 3, 3, next_row and next_row[1])
        for rows in group_by_key(series)
        for row, next_row in itertools.zip_longest(rows, rows[1:])
    ]
    assert rows_of(
        with_next_value(deduplicated_df, ["key"], "time", "time", "next", slices).drop(
            SLICE
        )
    ) == sort_rows(expected)


def test_adds_key_aggregate_to_every_row(spark, series, slices):
    expected = [(*row, len(rows)) for rows in group_by_key(series) for row in rows]
    result_df = with_key_aggregate(
        create_timestamped_df(spark, series),
        ["key"],
        "time",
        "count(*)",
        "rows",
        slices,
    )
    assert rows_of(result_df) == sort_rows(expected)


def test_collapses_runs_across_slices(spark, series, slices):
    expected = []
    for rows in group_by_key(series):
        runs = [list(run) for _, run in itertools.groupby(rows, key=lambda row: row[2])]
        for run, next_run in itertools.zip_longest(runs, runs[1:]):
            key, start, value = run[0]
            expected.append((key, value, start, next_run and next_run[0][1], len(run)))
    runs = collapse_runs(
        create_timestamped_df(spark, series),
        ["key"],
        "time",
        "until",
        ["value"],
        "rows",
        slices,
    )
    assert rows_of(runs) == sort_rows(expected)


def test_running_sums_and_last_values_continue_across_slices(spark, series, slices):
    expected = []
    for rows in group_by_key(series):
        values = []
        for key, time, value in rows:
            values += [] if value is None else [value]
            expected.append(
                (key, time, value, sum(values), values[-1] if values else None)
            )
    result_df = with_running_aggregates(
        create_timestamped_df(spark, series),
        ["key"],
        ["time"],
        slices,
        {"sum": "value"},
        {"last": "value"},
    )
    assert rows_of(result_df) == sort_rows(expected)


def test_exact_quantiles_use_nearest_rank(spark, slices):
    rng = random.Random(8)
    rows = sorted(
        [
            *(
                (rng.choice(KEYS), rng.randrange(40) * MICROS_PER_SECOND)
                for _ in range(150)
            ),
            (4, 0),
        ]
    )
    probabilities = {
        "low": Fraction(1, 4),
        "middle": Fraction(1, 2),
        "top": Fraction(1),
    }
    expected = [
        (
            group[0][0],
            len(group),
            *(
                group[math.ceil(probability * len(group)) - 1][1]
                for probability in probabilities.values()
            ),
        )
        for group in group_by_key(rows)
    ]
    quantiles_df = exact_quantiles(
        create_df(spark, rows, "key int, value bigint"),
        ["key"],
        "value",
        probabilities,
        "rows",
        slices,
    )
    assert rows_of(quantiles_df) == expected


def test_detects_and_splits_hot_key_with_a_third_of_rows(strained_spark):
    df = strained_spark.range(90_000).selectExpr(
        "IF(id < 30000, 0, id % 5000) AS key", "id AS position"
    )
    slices = Slices.of(df, ["key"], "position")
    max_slice_size = (
        slices.assign(df, ["key"], "position")
        .groupBy("key", SLICE)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert len(slices.hot_hashes) == 1 and not slices.has_crowded_value
    assert max_slice_size < 90_000 / 30


def test_hot_key_ordered_by_string_is_sliced_lexicographically(strained_spark):
    strings = sorted(
        {
            "",
            "a,b",
            "é",
            "\U0001f600",
            "\uffff",
            "x" * 99,
            "x" * 100,
            *(str(at(n)) for n in range(3000)),
        }
    )
    df = create_df(
        strained_spark,
        [(1, value) for value in reversed(strings)],
        "key int, stamp string",
    )
    slices = Slices.of(df, ["key"], "stamp")
    max_slice_size = (
        slices.assign(df, ["key"], "stamp")
        .groupBy(SLICE)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_size < len(strings) / 20
    result_df = with_next_value(df, ["key"], "stamp", "stamp", "next", slices).select(
        "stamp", "next"
    )
    assert dict(rows_of(result_df)) == dict(itertools.zip_longest(strings, strings[1:]))


@pytest.mark.parametrize("position", ["7", "NULL"])
def test_detects_duplicate_positions_that_cannot_be_split(strained_spark, position):
    df = strained_spark.range(9000).selectExpr(
        "IF(id < 3000, 0, id) AS key", f"IF(id < 3000, {position}, id) AS n"
    )
    assert Slices.of(df, ["key"], "n").has_crowded_value


def test_skips_slicing_for_unskewed_or_small_input(spark, strained_spark):
    assert not Slices.of(
        strained_spark.range(9000).selectExpr("id % 500 AS key", "id"), ["key"], "id"
    )
    assert not Slices.of(spark.range(9000).selectExpr("0 AS key", "id"), ["key"], "id")
