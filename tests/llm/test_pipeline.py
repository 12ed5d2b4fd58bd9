"""Tests for the corpus pipeline stages, from raw documents to packed sequences."""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import STAGES, run
from tests.comparing import create_df, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    create_documents_df,
    apply_random_edits,
    generate_text,
)

CLEAN = range(80)
JUNK = range(100, 110)
SHORT = range(200, 240)
FROM_BAD_HOST = range(300, 305)
COPIES = range(400, 420)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    rng = random.Random(0)
    source_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (n, generate_text(rng, 5000 if n == 0 else 150), "en", f"site{n % 8}")
        for n in CLEAN
    ]
    rows += [
        (n, generate_text(rng, 150).upper().replace(" ", "!! "), "en", "site1")
        for n in JUNK
    ]
    rows += [
        (n, generate_text(rng, 20 if n in SHORT else 150), "en", "stubs")
        for n in (*SHORT, *FROM_BAD_HOST)
    ]
    rows += [
        (n, apply_random_edits(rng, rows[n % 5][1], n % 2), None, None) for n in COPIES
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS, 500), rows[9], (None, generate_text(rng, 150))]
    create_documents_df(spark, rows).write.parquet(f"{source_dir}/documents.parquet")
    labels = [(n, int(n in CLEAN), 0) for n in (*CLEAN[:30], *JUNK[:4])]
    create_df(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{source_dir}/labels.parquet"
    )
    return str(source_dir)


def test_each_stage_filters_expected_rows_and_preserves_columns(
    spark, source, tmp_path
):
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{source}/documents.parquet")
    )
    expected_ids_by_stage = [
        [*CLEAN, 9, *SHORT, *FROM_BAD_HOST, *COPIES],
        [*CLEAN, 9, *COPIES],
        CLEAN,
    ]
    for (name, stage), expected_ids in zip(STAGES, expected_ids_by_stage):
        stage(spark, docs_df, source).write.parquet(str(tmp_path / name))
        filtered_df = spark.read.parquet(str(tmp_path / name))
        assert (
            filtered_df.columns == docs_df.columns
            and filtered_df.exceptAll(docs_df).isEmpty()
        )
        assert [
            doc_id
            for doc_id, in rows_of(filtered_df.filter("doc_id < 500").select("doc_id"))
        ] == sorted(expected_ids)
        docs_df = filtered_df


def test_pipeline_packs_each_clean_document_once(spark, source):
    token_counts_df = run(spark, source).groupBy("doc_id").sum("n_tokens")
    assert rows_of(token_counts_df) == [(n, 5001 if n == 0 else 151) for n in CLEAN]


def test_every_stage_handles_empty_input(spark, source):
    assert all(
        stage(spark, create_documents_df(spark, []), source).isEmpty()
        for _, stage in STAGES
    )
