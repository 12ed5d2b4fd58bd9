"""Tests for backoff language model scoring against a count-based reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from millrace.llm import backoff, jobs
from millrace.llm.backoff import score_texts
from millrace.plans.catalog import get_expected_sql
from millrace.session import get_shuffle_partitions
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    execute_and_get_plan,
    rows_of,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    create_documents_df,
    generate_text,
    words,
)

HELD_OUT = "doc_id % 3 = 0"


def reference_backoff_scores(rows, priors):
    def iter_ngrams_by_token(text):
        tokens = [None, *words(text), None]
        for end in range(2, len(tokens) + 1):
            yield [
                tuple(tokens[end - length : end])
                for length in range(1, min(end, len(priors) + 1) + 1)
            ]

    def is_held_out(doc_id):
        return doc_id is not None and doc_id % 3 == 0

    train_texts = (text for doc_id, text in rows if not is_held_out(doc_id))
    counts = Counter(
        ngram
        for text in train_texts
        for ngrams in iter_ngrams_by_token(text)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
    for doc_id, text in rows:
        num_known, base_score, score = 0, 0.0, 0.0
        for unigram, *higher_order_ngrams in iter_ngrams_by_token(text):
            prob = (counts[unigram] + 0.1) / smoothed_total
            num_known = num_known + (unigram in counts)
            base_score = base_score + math.log10(prob)
            for ngram, prior in zip(higher_order_ngrams, priors):
                prob = (counts[ngram] + prior * prob) / (counts[ngram[:-1]] + prior)
            score += math.log10(prob)
        yield doc_id, is_held_out(doc_id), len(words(text)) + 1, num_known, sum(
            unigram_counts
        ), base_score, score


@pytest.mark.parametrize("priors", [(), (5.0,), (20.0, 3.0), (20.0, 3.0, 1.0)])
def test_scores_match_smoothed_reference_model(spark, priors):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, rng.randint(1, 200), "abc") for _ in range(80)),
    ]
    rows = [*enumerate(texts), (7, texts[7]), (None, "one two")]
    scores_df = score_texts(
        with_conflicting_columns(create_documents_df(spark, rows)).repartition(5),
        expr(HELD_OUT),
        priors,
        block_bytes=9000,
    )
    assert_same_rows(rows_of(scores_df), list(reference_backoff_scores(rows, priors)))


def test_scores_match_reference_when_blocks_outnumber_tasks(spark, monkeypatch):
    monkeypatch.setattr(backoff, "MAX_TASKS", 1)
    rng, priors = random.Random(1), (20.0, 3.0)
    rows = [(doc_id, generate_text(rng, 40, "abc")) for doc_id in range(100)]
    scores_df = score_texts(
        create_documents_df(spark, rows), expr(HELD_OUT), priors, block_bytes=300
    )
    actual = rows_of(scores_df.withColumn("task", spark_partition_id()))
    assert_same_rows(
        [row[:-1] for row in actual], list(reference_backoff_scores(rows, priors))
    )
    assert {row[-1] for row in actual} == set(range(get_shuffle_partitions(spark)))


def test_bigrams_with_same_53_bit_hash_prefix_are_counted_separately(spark):
    rows = [(1, "w7458 w8702"), (2, "w10801 w8533")]
    priors = (20.0, 3.0)
    scores_df = score_texts(create_documents_df(spark, rows), expr(HELD_OUT), priors)
    assert_same_rows(rows_of(scores_df), list(reference_backoff_scores(rows, priors)))


def test_count_request_and_response_use_under_seven_bytes_per_ngram():
    text = generate_text(random.Random(2), 300_000, "abcdefghijklmnopqrstuvwxyz")
    batch = pa.record_batch(
        {"doc_id": [1], "held_out": [False], "block": [0], "text": [text]}
    )
    *_, trigram_requests = backoff._build_count_requests(
        pa.Table.from_batches(backoff._compress_texts([batch])),
        [backoff.KEY_BITS] * 3,
        20,
    )
    _, counts, _ = backoff._decode_count_requests(trigram_requests)
    assert counts.sum() == 300_000
    assert trigram_requests.nbytes + backoff._build_count_responses(
        trigram_requests
    ).nbytes < 7 * len(counts)


def test_text_probabilities_sum_to_one(spark):
    texts = [""]
    for text in texts:
        texts += [f"{text} {word}" for word in ("a", "unseen") if len(text.split()) < 9]
    rows = [
        (1, "a"),
        (2, ""),
        (4, ""),
        (5, "a a"),
        (7, ""),
        *((3 * i, text) for i, text in enumerate(texts)),
    ]
    scores_df = score_texts(
        create_documents_df(spark, rows), expr(HELD_OUT), (2.0, 1.0)
    ).filter("held_out")
    assert scores_df.agg(F.sum(F.pow(10.0, "score"))).first()[0] == pytest.approx(
        1, abs=1e-4
    )


def test_handles_empty_training_set_and_empty_input(spark):
    docs_df = create_documents_df(spark, [(1, "some words"), (2, None)])
    assert rows_of(score_texts(docs_df, lit(True))) == [
        (1, True, 3, 0, 0, 0.0, 0.0),
        (2, True, 1, 0, 0, 0.0, 0.0),
    ]
    assert score_texts(create_documents_df(spark, []), lit(False)).isEmpty()


def test_job_matches_sql_and_beats_unigram_baseline_on_held_out_texts(
    spark, medium_source
):
    scores_df = jobs.backoff_lm_scores(spark, medium_source)
    assert_matches_sql(
        scores_df, medium_source, get_expected_sql(jobs.backoff_lm_scores)
    )
    assert (
        scores_df.filter("held_out")
        .selectExpr("sum(score) > sum(base_score)")
        .first()[0]
    )


def test_plan_reuses_exchange_and_has_no_broadcast(spark, small_source):
    plan = execute_and_get_plan(jobs.backoff_lm_scores(spark, small_source))
    assert "ReusedExchange" in plan and "Broadcast" not in plan
