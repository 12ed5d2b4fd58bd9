"""Tests for language identification on held-out texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import avg, col

from millrace.llm import jobs
from millrace.llm.language import fit_languages, identify_languages
from millrace.sources.tables import read_table
from tests.comparing import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    create_documents_df,
    generate_text,
)

# Synthetic languages, each defined by its alphabet. One of them uses two scripts.
ALPHABETS = [("aa", "abcde"), ("bb", "cdefg"), ("cc", "mnopq"), ("cc", "абвгд")]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (n, generate_text(rng, rng.randint(30, 90), alphabet), lang)
        for n, (lang, alphabet) in enumerate(ALPHABETS * 40)
    ]
    edge_case_rows = [
        (None, None, "dd"),
        (1, "123", "dd"),
        (2, "xyz", None),
        rows[0],
        (3, generate_text(rng, 50_000, "abcde"), "aa"),
    ]
    return fit_languages(
        with_conflicting_columns(create_documents_df(spark, rows + edge_case_rows)),
        texts_per_language=30,
    )


def run_language_identification(spark, model, texts):
    return rows_of(
        identify_languages(
            with_conflicting_columns(create_documents_df(spark, enumerate(texts))),
            model,
        )
    )


def test_identifies_unseen_texts_regardless_of_script_or_case(spark, model):
    rng = random.Random(1)
    texts = [generate_text(rng, 50, alphabet) for _, alphabet in ALPHABETS]
    predictions = run_language_identification(
        spark, model, [*texts, *(text.upper() for text in texts)]
    )
    assert [language for *_, language in predictions] == [
        lang for lang, _ in ALPHABETS
    ] * 2
    assert (
        set(model.languages) == {"aa", "bb", "cc"} and model.languages.count("cc") > 1
    )


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(2)
    [(_, nearest_lang, *_)] = run_language_identification(
        spark,
        model,
        [generate_text(rng, 300, "abcde") + generate_text(rng, 200_000, "mnopq")],
    )
    assert nearest_lang == "cc"


def test_rejects_text_far_from_all_centroids(spark, model):
    [(_, nearest_lang, score, rejected, language)] = run_language_identification(
        spark, model, [generate_text(random.Random(3), 60, "αβγδε")]
    )
    assert (
        nearest_lang in model.languages
        and score < 0.1
        and rejected
        and language == "und"
    )


def test_nearest_language_is_undetermined_only_for_texts_without_letters(spark, model):
    texts = [*EDGE_CASE_TEXTS, "123 !? 😀 \u0301", "字"]
    for text, (_, nearest_lang, score, rejected, _) in zip(
        texts, run_language_identification(spark, model, texts), strict=True
    ):
        if any(character.isalpha() for character in text or ""):
            assert nearest_lang in model.languages and 0 <= score <= 1
        else:
            assert (nearest_lang, score, rejected) == ("und", 0, True)


def test_handles_empty_training_set_and_empty_input(spark, model):
    assert run_language_identification(
        spark, fit_languages(create_documents_df(spark, [])), ["word"]
    ) == [(0, "und", 0.0, True, "und")]
    assert run_language_identification(spark, model, []) == []


def test_job_accuracy_on_held_out_documents(spark, medium_source):
    predictions_df = jobs.document_languages(spark, medium_source).join(
        read_table(spark, medium_source, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(avg((col("lang") == col("lang_pred")).cast("int")))
        .first()[0]
        > 0.98
    )
