"""Tests for text quality statistics, quality rules and host blocking."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from millrace.llm import jobs
from millrace.llm.host_rules import fit_beta_prior, extract_domain, compute_text_stats
from millrace.plans.catalog import get_expected_sql
from tests.comparing import (
    assert_matches_sql,
    execute_and_get_plan,
    create_df,
    sort_rows,
    rows_of,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    create_documents_df,
    generate_text,
    words,
)


def reference_text_stats(text):
    tokens = words(text, fold_case=False)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[start : start + 3]) for start in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_stats_match_reference_without_python_udfs_or_shuffle(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 100_000),
        *("".join(rng.choices("aAb  \n#", k=length)) for length in range(150)),
    ]
    stats_df = compute_text_stats(
        create_documents_df(spark, enumerate(texts))
        .select("doc_id", "text")
        .coalesce(2)
    )
    assert rows_of(stats_df) == [
        (doc_id, *reference_text_stats(text)) for doc_id, text in enumerate(texts)
    ]
    assert not any(
        operator in execute_and_get_plan(stats_df)
        for operator in ("Exchange", "Python", "Arrow")
    )


def test_blocks_large_host_but_not_small_host_with_same_failure_rate(spark):
    rng = random.Random(1)
    host_counts = {f"good{n}.example": (30, 2 + n % 3) for n in range(20)}
    host_counts |= {
        "https://WWW.Spam.example/a?b": (60, 40),
        "small.example": (3, 2),
        None: (30, 25),
    }
    doc_specs = [
        (host, 10 if n < num_failures else 80)
        for host, (num_docs, num_failures) in host_counts.items()
        for n in range(num_docs)
    ]
    rows = [
        (n, generate_text(rng, length), None, host)
        for n, (host, length) in enumerate(doc_specs)
    ]
    result_df = jobs.apply_quality_rules(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert rows_of(result_df.filter("host_blocked").select("host").distinct()) == [
        ("spam.example",)
    ]
    expected_ids = [
        (n,)
        for n, (host, length) in enumerate(doc_specs)
        if length == 80 and "Spam" not in (host or "")
    ]
    assert rows_of(result_df.filter("kept").select("doc_id")) == expected_ids


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(2)
    sizes = [rng.choice([2, 10, 200]) for _ in range(3000)]
    host_counts = [
        (size, rng.binomialvariate(size, rng.betavariate(3, 12))) for size in sizes
    ]
    assert fit_beta_prior(
        create_df(spark, host_counts, "host_docs long, failures long")
    ) == pytest.approx((3, 12), rel=0.15)


def test_quality_rules_return_one_result_per_edge_case_row(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (None, generate_text(random.Random(3), 60), None, "a"),
    ]
    result_df = jobs.apply_quality_rules(create_documents_df(spark, rows))
    assert rows_of(result_df.select("doc_id", "kept")) == sort_rows(
        (row[0], row[0] is None) for row in rows
    )
    assert jobs.apply_quality_rules(create_documents_df(spark, [])).isEmpty()


def test_extract_domain(spark):
    expected = {
        "http://www.A.example:80/x": "a.example",
        "Plain": "plain",
        "not a url": "not a url",
        " ": None,
    }
    domains_df = create_df(
        spark, [(origin,) for origin in expected], "origin string"
    ).select("origin", extract_domain(col("origin")))
    assert dict(rows_of(domains_df)) == expected


def test_job_matches_sql(spark, medium_source):
    job = jobs.host_quality_verdicts
    assert_matches_sql(job(spark, medium_source), medium_source, get_expected_sql(job))
