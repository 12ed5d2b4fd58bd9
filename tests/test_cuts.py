"""Test that computing split points for a hot key collects only those points to the driver."""

from __future__ import annotations

from millrace.operators.ordered import Slices
from millrace.operators.skew import get_salt_bucket_count


def test_split_points_are_computed_without_collecting_sketches_and_exclude_nan(
    strained_spark, monkeypatch
):
    df = strained_spark.range(8000).selectExpr(
        "1 AS key", "IF(id % 4 = 0, double('NaN'), id) AS position"
    )
    monkeypatch.setattr(type(df), "approxQuantile", None)
    slices = Slices.of(df, ["key"], "position")
    assert slices.count == get_salt_bucket_count(strained_spark) and all(
        0 < split_point < 8000 for split_point in slices.cuts
    )
    assert not Slices.of(df.filter("position < 0"), ["key"], "position")
