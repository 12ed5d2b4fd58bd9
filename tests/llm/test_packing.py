"""Tests for sequence packing against a brute-force best-fit reference implementation."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from millrace.llm import jobs
from millrace.llm.packing import best_fit, pack_sequences
from tests.comparing import create_df, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    create_documents_df,
    apply_random_edits,
    generate_text,
    words,
)


def reference_packing(chunks, capacity, max_per_source):
    bins = []
    for length, source, cluster in chunks:
        candidate_bins = [
            (capacity - sum(chunk[0] for chunk in bin_chunks), bin_index)
            for bin_index, bin_chunks in enumerate([*bins, []])
            if sum(chunk[0] for chunk in bin_chunks) + length <= capacity
            and (
                source is None
                or [chunk[1] for chunk in bin_chunks].count(source) < max_per_source
            )
            and (cluster is None or cluster not in [chunk[2] for chunk in bin_chunks])
        ]
        remaining_capacity, bin_index = min(candidate_bins)
        bins += [[]] * (bin_index == len(bins))
        bins[bin_index].append((length, source, cluster))
        yield bin_index, capacity - remaining_capacity


@pytest.mark.parametrize("per_source", [1, 2, 5])
def test_best_fit_assigns_each_chunk_to_tightest_compatible_bin(per_source):
    rng = random.Random(per_source)
    chunks = [
        (
            rng.randint(1, 40),
            rng.choice([None, *"aaabcd"]),
            rng.choice([None, 0, 0, *range(30)]),
        )
        for _ in range(400)
    ]
    assert list(best_fit(*zip(*chunks), 100, per_source)) == list(
        reference_packing(chunks, 100, per_source)
    )


def test_packs_every_token_once_and_satisfies_constraints(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            rng.randint(1, 90),
            rng.choice([None, *"aaabcdef"]),
            rng.choice([None, 1, n]),
        )
        for n in range(600)
    ]
    rows += [
        rows[0],
        (None, 5, None, None),
        (700, 1234, "a", 1),
        (701, 0, "a", 2),
        (702, None, "a", 3),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, "doc_id long, size long, site string, copy_of long")
    )

    def pack(df):
        return pack_sequences(
            df, col("size"), col("site"), col("copy_of"), 100, 2, shard_pieces=100
        )

    sequences = defaultdict(list)
    token_counts = Counter()
    for chunk in pack(docs_df).orderBy("sequence_offset").collect():
        assert chunk.sequence_offset == sum(
            previous.n_tokens for previous in sequences[chunk.sequence_id]
        )
        sequences[chunk.sequence_id].append(chunk)
        token_counts.update(
            (chunk.doc_id, chunk.token_start + n) for n in range(chunk.n_tokens)
        )
    assert token_counts == Counter(
        (doc_id, n) for doc_id, size, *_ in rows for n in range(size or 0)
    )
    for chunks in sequences.values():
        assert sum(chunk.n_tokens for chunk in chunks) <= 100
        assert (
            max(
                Counter(chunk.source for chunk in chunks if chunk.source).values(),
                default=0,
            )
            <= 2
        )
        assert (
            max(
                Counter(
                    chunk.cluster for chunk in chunks if chunk.cluster is not None
                ).values(),
                default=0,
            )
            <= 1
        )
    assert rows_of(pack(docs_df.repartition(7))) == rows_of(pack(docs_df))


def test_packing_efficiency_stays_high_with_skewed_source(spark):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id",
        "ceil(exp(5.5 + randn(0))) AS size",
        "IF(id % 3 = 0, -1, id % 20) AS site",
    )
    packed_df = pack_sequences(docs_df, col("size"), col("site"), col("doc_id"))
    assert (
        packed_df.selectExpr(
            "sum(n_tokens) / 2048 / count(DISTINCT sequence_id)"
        ).first()[0]
        > 0.99
    )


def test_counts_words_plus_eos_and_separates_duplicates_for_edge_case_texts(spark):
    packed_df = jobs.pack_documents(
        with_conflicting_columns(create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)))
    )
    assert rows_of(packed_df.select("doc_id", "n_tokens")) == [
        (n, len(words(text)) + 1) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert (
        packed_df.filter("n_tokens = 1").select("sequence_id").distinct().count() == 4
    )
    assert jobs.pack_documents(create_documents_df(spark, [])).isEmpty()


def test_job_packs_exact_and_near_duplicates_into_separate_sequences(spark, tmp_path):
    rng = random.Random(0)
    text = generate_text(rng, 200)
    near_duplicates = [
        (1, text),
        (2, apply_random_edits(rng, text, 1)),
        (3, text.upper()),
        (None, apply_random_edits(rng, text, 1)),
    ]
    rows = [
        *near_duplicates,
        (4, "Ä Ö"),
        (5, "ä ö"),
        (6, ""),
        (7, None),
        (8, generate_text(rng, 200)),
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    packed_by_id = {
        row.doc_id: row for row in jobs.packed_sequences(spark, str(tmp_path)).collect()
    }
    for duplicate_ids in ([1, 2, 3, None], [4, 5], [6, 7]):
        assert len(
            {packed_by_id[doc_id].sequence_id for doc_id in duplicate_ids}
        ) == len(duplicate_ids)
    assert len({row.cluster for row in packed_by_id.values()}) == 4


def test_job_has_high_packing_efficiency(spark, medium_source):
    packed_df = jobs.packed_sequences(spark, medium_source)
    assert (
        packed_df.selectExpr(
            "sum(n_tokens) / 2048 / count(DISTINCT sequence_id)"
        ).first()[0]
        > 0.98
    )
