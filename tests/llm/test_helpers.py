"""Tests for the utilities shared by the corpus operators."""

from __future__ import annotations

import random
import time
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count_if, expr, spark_partition_id

from millrace.llm import spread
from millrace.llm.arrays import (
    offsets_from_lengths,
    factorize_hashes,
    encode_varints,
    slice_batches,
    decode_varints,
    rebatch_by_key,
)
from millrace.llm.components import connected_components
from millrace.llm.words import split_words
from millrace.session import fork_session
from millrace.sinks.scratch import scratch_tables
from tests.comparing import create_df, rows_of
from tests.llm.corpus import compute_component_ids, words

hypothesis_settings = settings(database=None, deadline=None)


@hypothesis_settings
@given(st.lists(st.lists(st.integers(0, 2**64 - 1))))
def test_varints_round_trip(rows):
    values, offsets = decode_varints(
        encode_varints(
            np.array(sum(rows, []), np.uint64),
            offsets_from_lengths(list(map(len, rows))),
        )
    )
    assert [values[start:stop].tolist() for start, stop in pairwise(offsets)] == rows


@hypothesis_settings
@given(st.lists(st.integers(0, 5) | st.integers(0, 2**64 - 1), min_size=1))
def test_factorize_hashes_sorts_and_distinguishes_close_values(values):
    uniques, codes = factorize_hashes(np.array(values, np.uint64))
    assert uniques.tolist() == sorted(set(values)) and uniques[codes].tolist() == values


@hypothesis_settings
@given(st.lists(st.none() | st.text("aZ é\t\n\x0e\x08@[\u2003")))
def test_split_words_matches_regex_tokenizer(texts):
    tokenized = split_words(pa.array(["skipped", *texts], pa.string()).slice(1))
    tokens = [
        word.decode() for word in tokenized.distinct.take(tokenized.numbers).to_pylist()
    ]
    assert [tokens[start:stop] for start, stop in pairwise(tokenized.bounds)] == list(
        map(words, texts)
    )


def test_batches_split_by_size_or_at_key_boundaries():
    batch = pa.record_batch(
        {"key": [1, 1, 2, 2, 2, 3], "text": ["aa", None, "bbbbbb", "c", "d", "e"]}
    )
    assert [len(chunk) for chunk in slice_batches([batch], "text", 4)] == [3, 3]
    rebatched = rebatch_by_key([batch[:3], batch[3:4], batch[4:4], batch[4:]], "key")
    assert [chunk["key"].to_pylist() for chunk in rebatched] == [[1, 1], [2, 2, 2], [3]]


def test_join_group_stats_handles_hot_and_regular_keys(strained_spark, monkeypatch):
    monkeypatch.setattr(spread, "HOT_KEYS", 2)
    keys = [1] * 5 + [None] * 2 + [2] * 2 + [3] * 2 + [4]
    df = create_df(strained_spark, [(key,) for key in [*keys, 9]], "key int")
    joined_df = spread.join_group_stats(
        df, df.filter("NOT key <=> 9").groupBy("key").count(), "key", "count"
    )
    assert sorted(rows_of(joined_df), key=str) == sorted(
        ((key, keys.count(key)) for key in keys), key=str
    )


def test_join_pair_endpoints_distributes_skewed_key_across_partitions(strained_spark):
    spark = fork_session(strained_spark, {"spark.sql.adaptive.enabled": "false"})
    pairs_df = spark.range(8000).selectExpr("0L AS a", "id AS b")
    joined_df = spread.join_pair_endpoints(
        pairs_df, spark.range(8000).selectExpr("id", "-id AS value")
    )
    correct_count = count_if(expr("value_a = -a AND value_b = -b")).alias("right")
    max_per_partition, total = (
        joined_df.groupBy(spark_partition_id())
        .agg(correct_count)
        .selectExpr("max(right)", "sum(right)")
        .first()
    )
    assert max_per_partition < 2000 and total == 8000


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_connected_components_on_chains_stars_and_random_edges(
    strained_spark, links_per_task
):
    spark, rng = strained_spark, random.Random(0)
    edges = [
        *pairwise(range(200)),
        *((999, 1000 + n) for n in range(400)),
        (5, 5),
        (-(2**63), 2**63 - 1),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(400, 500)) for _ in range(100)]
    with scratch_tables(spark) as materialize:
        actual = dict(
            rows_of(
                connected_components(
                    create_df(spark, edges, "a long, b long"),
                    materialize,
                    links_per_task,
                )
            )
        )
    assert actual == compute_component_ids(
        {node for edge in edges for node in edge}, edges
    )


def test_scratch_table_cleans_up_shuffle_files_and_restores_config(spark):
    local_dirs = spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir.getPath()).glob("*/shuffle_*")
        }

    existing_files = list_shuffle_files()
    deadline = time.monotonic() + 60
    with scratch_tables(spark) as materialize:
        materialized_df = materialize(spark.range(1000).repartition(3))
        while list_shuffle_files() - existing_files and time.monotonic() < deadline:
            time.sleep(0.1)
        assert (
            not list_shuffle_files() - existing_files
            and spark.conf.get(config_key) == "false"
        )
        assert materialized_df.count() == 1000
