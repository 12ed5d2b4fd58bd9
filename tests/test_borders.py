"""Test that boundary values shared between the slices of a hot key stay on the executors."""

from __future__ import annotations

from millrace.operators.ordered import Slices, with_key_aggregate, with_next_value
from millrace.session import fork_session
from millrace.settings import UNSALTED_MAX_BYTES
from tests.comparing import execute_and_get_plan


def test_slice_boundary_values_are_not_broadcast_even_when_small(spark):
    df = (
        fork_session(spark, {UNSALTED_MAX_BYTES: "0"})
        .range(4000)
        .selectExpr("id % 2 AS key", "id")
    )
    slices = Slices.of(df, ["key"], "id")
    with_min_df = with_key_aggregate(df, ["key"], "id", "min(id)", "lowest", slices)
    result_df = with_next_value(
        with_min_df, ["key"], "id", "id", "next", slices, contributing=df
    )
    assert slices and "Broadcast" not in execute_and_get_plan(result_df)
    assert result_df.filter("lowest = key AND next = id + 2").count() == 3998
