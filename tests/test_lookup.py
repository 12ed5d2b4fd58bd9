"""Tests for dimension joins and join key prefiltering."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from millrace.operators.lookup import apply_bloom_filter, lookup, prefilter_by_keys
from millrace.operators.ranges import covering_ranges
from millrace.operators.skew import get_salt_bucket_count, estimate_hot_key_buckets
from millrace.session import estimate_size_bytes, fork_session
from millrace.settings import KEY_FILTER_MIN_BYTES
from tests.comparing import execute_and_get_plan, create_df, rows_of


@pytest.fixture(scope="module")
def unadaptive_spark(strained_spark):
    return fork_session(strained_spark, {"spark.sql.adaptive.enabled": "false"})


def create_skewed_facts(spark):
    """Create facts in which a third of the rows have key 1, a sixth have a null key, and the rest are keyed by id."""
    key_expr = (
        "CAST(CASE WHEN id % 3 = 0 THEN 1 WHEN id % 6 > 1 THEN id END AS INT) AS key"
    )
    return spark.range(12_000).selectExpr("id", key_expr)


def test_null_keys_match_nothing(spark):
    fact_df = create_df(spark, [(1,), (1,), (2,), (None,)], "key int")
    dim_df = create_df(spark, [(1, "one"), (None, "nobody")], "key int, name string")
    assert rows_of(lookup(fact_df, dim_df, ["key"])) == [
        (None, None),
        (1, "one"),
        (1, "one"),
        (2, None),
    ]


def test_aqe_skew_join_splits_hot_key_against_aggregated_dimension(strained_spark):
    scaled_down_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.shuffle.partitions": "32",
    }
    spark = fork_session(strained_spark, scaled_down_conf)
    fact_df = spark.range(0, 120_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 1, nullif(id, 7)) AS key", "xxhash64(id) AS value"
    )
    dim_df = spark.range(5000).selectExpr("nullif(id, 9) AS key").groupBy("key").count()
    assert "skew=true" in execute_and_get_plan(
        lookup(fact_df, dim_df, ["key"]).selectExpr("max(value)", "sum(count)")
    )


def test_bloom_filter_has_no_false_negatives_and_keeps_all_rows_per_key(spark):
    df = spark.range(6000).selectExpr(
        "id % 2000 AS store", "CAST(id % 2 AS STRING) AS shelf"
    )
    keys_df = spark.range(0, 2000, 100).selectExpr(
        "CAST(id AS INT) AS store", "'0' AS shelf"
    )
    counts_by_store = dict(
        apply_bloom_filter(df, keys_df, words=4).groupBy("store").count().collect()
    )
    assert (
        set(range(0, 2000, 100)) < set(counts_by_store) and len(counts_by_store) < 300
    )
    assert set(counts_by_store.values()) == {3}


def test_prefilter_applies_only_to_large_tables_regardless_of_batch_size_estimate(
    spark,
):
    prefilter_spark = fork_session(spark, {KEY_FILTER_MIN_BYTES: "0"})
    overestimated_df = prefilter_spark.range(200_000_000).filter("id < 10")
    assert estimate_size_bytes(overestimated_df) > 1 << 30
    assert (
        prefilter_by_keys(prefilter_spark.range(10_000), overestimated_df).count() == 10
    )
    assert prefilter_by_keys(spark.range(10_000), spark.range(10)).count() == 10_000


def test_prefilter_keeps_null_key_present_in_batch(strained_spark):
    stored_df, keys_df = (
        create_df(strained_spark, rows, "key int")
        for rows in ([(None,), (1,), (2,)], [(None,), (2,)])
    )
    assert rows_of(prefilter_by_keys(stored_df, keys_df)) == [(None,), (2,)]


def test_ranges_cover_all_values_and_skip_the_widest_gaps(spark):
    df = create_df(
        spark,
        [(value,) for value in (-(2**63), 1, 2, 3, 7, 500, 2**63 - 1, None)],
        "value long",
    )
    assert covering_ranges(df, 4) == [
        (-(2**63), -(2**63)),
        (1, 7),
        (500, 500),
        (2**63 - 1, 2**63 - 1),
    ]
    assert covering_ranges(
        spark.range(10**6).union(spark.range(10**9, 10**9 + 5))
    ) == [(0, 999_999), (10**9, 10**9 + 4)]
    assert covering_ranges(spark.range(0)) == []


def test_null_keys_are_spread_across_partitions_and_stay_unmatched(unadaptive_spark):
    spark = unadaptive_spark
    fact_df = spark.range(8000).selectExpr("id", "IF(id < 2, id, NULL) AS key")
    joined_df = lookup(
        fact_df,
        spark.range(8000).selectExpr("id AS key", "1 AS found"),
        ["key"],
        spread_by="id",
    )
    partition_stats = joined_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), count("found").alias("found")
    )
    max_partition_rows, num_matched = partition_stats.selectExpr(
        "max(rows)", "sum(found)"
    ).first()
    assert max_partition_rows < 1200 and num_matched == 2


def test_hot_key_is_salted_without_aqe(unadaptive_spark):
    dim_df = unadaptive_spark.range(12_000).selectExpr("id AS key", "1 AS found")
    joined_df = lookup(
        create_skewed_facts(unadaptive_spark), dim_df, ["key"], spread_by="id"
    )
    partition_stats = joined_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), count("found").alias("found")
    )
    max_partition_rows, num_matched = partition_stats.selectExpr(
        "max(rows)", "sum(found)"
    ).first()
    assert max_partition_rows < 2400 and num_matched == 10_000


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_even_if_key_types_differ(unadaptive_spark, how):
    fact_df = create_skewed_facts(unadaptive_spark)
    dim_df = unadaptive_spark.range(6000).selectExpr(
        "nullif(id, 7) AS key", "-id AS value"
    )
    salted_df = lookup(fact_df, dim_df, ["key"], how, spread_by="id")
    plain_df = fact_df.join(dim_df, "key", how)
    assert rows_of(salted_df) == rows_of(plain_df.select(salted_df.columns))


def test_hot_key_join_respects_case_insensitive_collation(unadaptive_spark):
    fact_df = unadaptive_spark.range(1000).selectExpr(
        "id", "collate(IF(id < 900, 'TEA', 'JAM'), 'UTF8_LCASE') AS key"
    )
    dim_df = unadaptive_spark.range(2).selectExpr(
        "collate(IF(id = 0, 'tea', 'oil'), 'UTF8_LCASE') AS key"
    )
    assert lookup(fact_df, dim_df, ["key"], "inner", spread_by="id").count() == 900


def test_salt_buckets_scale_with_key_frequency_and_skip_small_inputs(spark):
    assert estimate_hot_key_buckets(
        create_skewed_facts(spark).dropna(), col("key")
    ) == {1: int(0.4 * get_salt_bucket_count(spark))}
    assert estimate_hot_key_buckets(spark.range(50), col("id") % 2) == {}
    assert estimate_hot_key_buckets(spark.range(0), col("id")) == {}


def test_lookup_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        lookup(spark.range(1), spark.range(1), ["id"], "full")
