"""Tests that the Bloom filter on join keys is sized to the batch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from millrace.operators import lookup
from millrace.plans.catalog import JOBS, get_expected_sql
from tests.comparing import assert_matches_sql
from tests.made_up_loads import write_loads


def test_bloom_filter_packs_many_keys_per_broadcast_row(spark, monkeypatch):
    broadcast_sizes = []
    original_broadcast = broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_sizes.append(df.count()) or original_broadcast(df),
    )
    filtered_df = lookup.apply_bloom_filter(spark.range(400_000), spark.range(40_000))
    assert (
        filtered_df.filter("id < 40000").count() == 40_000
        and filtered_df.count() < 60_000
    )
    assert 0 < sum(broadcast_sizes) < 6000


def test_bloom_filter_is_skipped_when_keys_would_saturate_it(spark, monkeypatch):
    monkeypatch.setattr(lookup, "KEY_FILTER_WORDS", 16)
    df = spark.range(10_000)
    assert lookup.apply_bloom_filter(df, spark.range(5000)) is df


@pytest.mark.parametrize("job", ["refresh_after_corrections", "refresh_filtered_view"])
def test_large_sales_batch_is_not_broadcast_to_filter_a_few_corrections(
    strained_spark, tmp_path, monkeypatch, job
):
    broadcast_sizes = []
    original_broadcast = broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_sizes.append(df.count()) or original_broadcast(df),
    )
    source = write_loads(tmp_path, 2, sales_raw=12_000, sale_corrections=50)
    assert_matches_sql(
        JOBS[job](strained_spark, source), source, get_expected_sql(JOBS[job])
    )
    assert 0 < max(broadcast_sizes) <= 50
