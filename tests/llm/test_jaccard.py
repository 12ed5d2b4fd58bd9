"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from millrace.llm import jaccard
from millrace.llm.jaccard import SimilarityMeasure, jaccard_groups
from tests.comparing import sort_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    create_documents_df,
    apply_random_edits,
    generate_text,
    compute_component_ids,
    words,
)


def reference_near_duplicates(rows, width, min_percent):
    def get_shingles(text):
        tokens = words(text)
        return {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, bool(tokens)))
        }

    shingle_sets = {
        doc_id: get_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    edges = (
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2)
        if (overlap := len(shingles_a & shingles_b))
        and 100 * overlap >= min_percent * (len(shingles_a) + len(shingles_b) - overlap)
    )
    component_ids = compute_component_ids(shingle_sets, edges)
    return sort_rows(
        (doc_id, len(get_shingles(text)), component_ids.get(doc_id))
        for doc_id, text in rows
    )


def build_edge_case_corpus():
    """Build rows with near-threshold clusters, an edit chain, a shared passage and a pair exactly at the threshold."""
    rng = random.Random(0)
    original = generate_text(rng, 120)
    passage = generate_text(rng, 100)
    long_text = generate_text(rng, 40_000)
    chain = [generate_text(rng, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    unique_words = [f"w{n}" for n in range(23)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        long_text,
        apply_random_edits(rng, long_text, 50),
        " ".join(unique_words),
        " ".join(unique_words[:20]),
    ]
    texts += [
        apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(120)
    ] + [texts[-1].upper()] * 40
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 25))}" for _ in range(80)]
    texts += [
        apply_random_edits(rng, base, rng.randint(0, 2))
        for base in (generate_text(rng, 60) for _ in range(30))
        for _ in range(4)
    ]
    texts += [generate_text(rng, rng.randint(1, 30), "a") for _ in range(60)]
    rng.shuffle(texts)
    return [*enumerate(texts, -5), (0, texts[5]), (None, original)]


@pytest.mark.parametrize(
    ("width", "min_percent", "work"),
    [
        (4, 85, {}),
        (5, 80, {"small_bucket": 3, "tile_docs": 16}),
        (2, 50, {"orders": 1, "small_bucket": 1000}),
    ],
)
def test_clusters_match_brute_force(spark, width, min_percent, work):
    rows = build_edge_case_corpus()
    clusters_df = jaccard_groups(
        with_conflicting_columns(create_documents_df(spark, rows)).repartition(3),
        width,
        min_percent,
        **work,
    )
    assert rows_of(clusters_df) == reference_near_duplicates(rows, width, min_percent)


@pytest.fixture
def verified_pairs(monkeypatch):
    pair_counts = []
    original_link_pairs = SimilarityMeasure.link_pairs

    def link_pairs_spy(measure, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_link_pairs(measure, pairs_df)

    monkeypatch.setattr(SimilarityMeasure, "link_pairs", link_pairs_spy)
    return pair_counts


def test_large_near_duplicate_cluster_needs_few_comparisons_per_document(
    spark, verified_pairs
):
    rng = random.Random(1)
    original = generate_text(rng, 200)
    clusters_df = jaccard_groups(
        create_documents_df(
            spark, ((n, apply_random_edits(rng, original, 1)) for n in range(1500))
        )
    )
    assert rows_of(clusters_df.select("component_id").distinct()) == [(0,)]
    assert sum(verified_pairs) < 20 * 1500


def test_additional_orderings_prune_most_dissimilar_pairs(spark, verified_pairs):
    rng = random.Random(2)
    docs_df = create_documents_df(
        spark,
        (
            (n, " ".join(str(rng.randrange(8000)) for _ in range(60)))
            for n in range(300)
        ),
    )
    jaccard_groups(docs_df, 1, 80, orders=1)
    baseline_count = sum(verified_pairs)
    jaccard_groups(docs_df, 1, 80, orders=3)
    assert sum(verified_pairs) - baseline_count < baseline_count / 5


def test_false_positive_candidates_are_pruned_before_document_join(spark, monkeypatch):
    pair_counts = []
    original_with_documents = jaccard._with_documents

    def with_documents_spy(pairs_df, docs_df):
        pair_counts.append(pairs_df.count())
        return original_with_documents(pairs_df, docs_df)

    monkeypatch.setattr(jaccard, "_with_documents", with_documents_spy)
    rng = random.Random(3)
    texts = [" ".join(str(rng.randrange(200)) for _ in range(200)) for _ in range(1000)]
    clusters_df = jaccard_groups(
        create_documents_df(
            spark, enumerate([*texts, apply_random_edits(rng, texts[7], 2)])
        ),
        2,
        80,
    )
    assert rows_of(
        clusters_df.filter("doc_id <> component_id").select("doc_id", "component_id")
    ) == [(1000, 7)]
    *_, cross_component_count, text_join_count = pair_counts
    assert text_join_count <= cross_component_count < 10


@pytest.mark.parametrize("small_bucket", [2, 6, 1000])
def test_no_false_negatives_for_unequal_set_sizes_near_threshold(
    spark, monkeypatch, small_bucket
):
    original_pairs_with_pivots = jaccard._pairs_with_pivots
    monkeypatch.setattr(
        jaccard,
        "_pairs_with_pivots",
        lambda *args: original_pairs_with_pivots(*args).filter("false"),
    )
    rng = random.Random(small_bucket)
    base_sets = [rng.sample(range(1500), rng.randint(3, 40)) for _ in range(250)]
    subsets = [
        rng.sample(base_set, round(len(base_set) * rng.uniform(0.6, 1)))
        for base_set in base_sets
        for _ in range(4)
    ]
    rows = [(n, " ".join(map(str, subset))) for n, subset in enumerate(subsets)]
    assert rows_of(
        jaccard_groups(
            create_documents_df(spark, rows), 1, 75, small_bucket=small_bucket
        )
    ) == reference_near_duplicates(rows, 1, 75)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_groups(create_documents_df(spark, [])).isEmpty()
