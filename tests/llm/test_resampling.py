"""Tests for importance resampling, including evaluation on held-out labels."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql.functions import avg, col, log

from millrace.llm import jobs, resampling
from millrace.llm.resampling import kth_largest, resample
from millrace.sources.tables import read_table
from tests.comparing import create_df, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    create_documents_df,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_filters_held_out_documents_by_quality(spark, medium_source):
    docs, labels = (
        read_table(spark, medium_source, name) for name in ("documents", "labels")
    )
    resampled_df = jobs.resample_documents(docs, labels.filter("doc_id % 2 = 0"))
    held_out_df = resampled_df.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        rows_of(held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.15


def test_samples_exactly_k_documents_in_proportion_to_weight(spark, monkeypatch):
    weights = spark.range(60_000).select(
        col("id").alias("doc_id"), log(1 + 2 * (col("id") % 2)).alias("log_weight")
    )
    monkeypatch.setattr(resampling, "importance_weights", lambda *_: weights)
    sampled_df = resample(
        weights, weights, min_share=0.025, min_weight=math.inf
    ).filter("kept")
    (_, low_weight_count), (_, high_weight_count) = rows_of(
        sampled_df.groupBy(col("doc_id") % 2).count()
    )
    assert (
        low_weight_count + high_weight_count == 1500
        and high_weight_count / low_weight_count == pytest.approx(3, rel=0.15)
    )


@pytest.mark.parametrize("k", [1, 17, 900, 1700, 3000])
def test_kth_largest_is_exact_with_ties(spark, k):
    rng = random.Random(0)
    values = [*(rng.gauss(0, 1) for _ in range(2000)), *[0.0] * 1000]
    df = create_df(spark, [(value,) for value in values], "value double")
    assert kth_largest(df, "value", k, sorted_at_once=5) == sorted(values)[-k]


def test_edge_case_rows_get_one_result_each_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(rng, 100_000), "SPAM!! " * 5000]),
        (4, "one"),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    labels = create_df(spark, [(11, 1, None), (12, 0, 0), (1, None, 1)], LABELS_SCHEMA)
    results = rows_of(jobs.resample_documents(docs, labels))
    assert len(results) == len(rows) and len(set(results)) == len(rows) - 1
    assert [row[1] for row in results if row[0] in range(4)] == [0.0] * 4
    assert [(row[0], row[3]) for row in results[-2:]] == [(11, True), (12, False)]
    assert rows_of(jobs.resample_documents(docs.repartition(5), labels)) == results


def test_empty_labels_keep_all_documents_and_empty_input_returns_no_rows(spark):
    empty_labels = create_df(spark, [], LABELS_SCHEMA)
    assert (
        jobs.resample_documents(
            create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), empty_labels
        )
        .filter("NOT kept")
        .isEmpty()
    )
    assert jobs.resample_documents(
        create_documents_df(spark, []), empty_labels
    ).isEmpty()
