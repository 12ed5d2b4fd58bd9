"""Jobs that run the corpus operators on a source's ``documents``, ``labels``, ``embeddings`` and ``pages`` tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lower,
    size,
    xxhash64,
)

from millrace.llm.backoff import score_texts
from millrace.llm.components import connected_components
from millrace.llm.host_rules import BASE_RULES, extract_domain, apply_host_rules
from millrace.llm.html.extraction import extract_main_text, fit_extractor
from millrace.llm.html.layouts import generate_synthetic_pages
from millrace.llm.jaccard import jaccard_groups
from millrace.llm.language import fit_languages, identify_languages
from millrace.llm.neighbours import link_embeddings
from millrace.llm.packing import pack_sequences
from millrace.llm.piece_model import load_piece_model
from millrace.llm.pieces import encode_texts
from millrace.llm.resampling import resample
from millrace.llm.spread import bloom_prefilter, join_pair_endpoints
from millrace.llm.warc import read_archives, with_payload_sizes, write_archives
from millrace.llm.words import extract_words
from millrace.operators.lookup import lookup
from millrace.session import get_shared_dir
from millrace.sinks.scratch import scratch_tables
from millrace.sources.tables import read_table

NUM_SYNTHETIC_PAGES = 3000
MAX_REPACKS = 4
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def backoff_lm_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a trigram model trained on 90% of the corpus; the other 10% is held out."""
    scores = score_texts(
        read_table(spark, source, "documents"), held_out=_in_fold(0, of=10)
    )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Pack all documents into mixed-source sequences, keeping duplicates and near-duplicates in separate sequences.

    Clusters are the connected components of documents that have the same words (case-insensitive) or at least 80%
    Jaccard similarity over five-word shingles.
    """
    docs = read_table(spark, source, "documents")
    words = extract_words(col("text"))
    texts = docs.select(
        coalesce("doc_id", _content_hash(words)).alias("doc_id"), "text"
    )
    near_duplicates = jaccard_groups(texts, shingle_words=5, min_percent=80).selectExpr(
        "component_id AS a", "doc_id AS b"
    )
    with scratch_tables(spark) as keep:
        derived_cols = (size("words") + 1).alias("length"), _content_hash(
            col("words")
        ).alias("id")
        doc_stats = keep(
            docs.withColumn("words", words).select("doc_id", "source", *derived_cols)
        )
        content_hashes = doc_stats.select(coalesce("doc_id", "id"), "id").distinct()
        edges = join_pair_endpoints(
            near_duplicates.filter("a <> b"), content_hashes
        ).selectExpr("id_a AS a", "id_b AS b")
        clustered = lookup(
            doc_stats, connected_components(edges, keep), ["id"], spread_by="doc_id"
        )
        cluster_id = coalesce("component_id", "id")
        return pack_sequences(
            clustered, col("length"), col("source"), cluster_id, repacks=MAX_REPACKS
        )


def embedding_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group same-label embeddings with a cosine similarity of at least 0.93, and keep the first of each group."""
    return link_embeddings(
        read_table(spark, source, "embeddings"), col("label"), min_cosine=0.93
    )


def jaccard_components(spark: SparkSession, source: str) -> DataFrame:
    """Group documents with at least 85% Jaccard similarity over four-word shingles."""
    return jaccard_groups(
        read_table(spark, source, "documents"), shingle_words=4, min_percent=85
    )


def page_main_text(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every page using a tree-based model trained on synthetic layouts."""
    return extract_main_text(
        read_table(spark, source, "pages"),
        fit_extractor(generate_synthetic_pages(spark, NUM_SYNTHETIC_PAGES)),
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language with a model trained on 75% of the corpus; the rest is held out."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("nearest").alias("lang_pred"),
        "score",
        "rejected",
    )


def host_quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate every document against the quality rules and the failure rate of other documents from its source."""
    evaluated = apply_quality_rules(read_table(spark, source, "documents"))
    base_failed = expr(" OR ".join(BASE_RULES.values())).alias("base_failed")
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    reason_cols = (
        "failed_rules",
        "host",
        "host_docs",
        "host_failure_rate",
        "host_blocked",
    )
    return evaluated.select("doc_id", *metric_cols, base_failed, "kept", *reason_cols)


def importance_resampling(spark: SparkSession, source: str) -> DataFrame:
    """Weight every document by its similarity to those labelled high quality, and flag the sampled ones."""
    return resample_documents(
        read_table(spark, source, "documents"), read_table(spark, source, "labels")
    )


def warc_round_trip(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in the ``target`` directory, then read them back and list the records."""
    target = target or f"{get_shared_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(read_table(spark, source, "pages"), target)
    records = with_payload_sizes(
        read_archives(spark, target).drop("archive", "offset", "url")
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def sentencepiece_ids(
    spark: SparkSession, source: str, model_file: str | None = None
) -> DataFrame:
    """Encode and then decode every document. By default, the model is loaded from ``TOKENIZER_DIR``."""
    model = load_piece_model(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
    return encode_texts(read_table(spark, source, "documents"), model)


def resample_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Resample towards the documents labelled high quality and not toxic.

    The retained fraction is at least the fraction of high-quality labels minus two standard errors. A null quality
    counts as unlabelled. If there are no labels, all documents are kept.
    """
    target_ids = labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select(
        "doc_id"
    )
    target_docs = bloom_prefilter(docs.select("doc_id", "text"), target_ids).join(
        target_ids, "doc_id", "left_semi"
    )
    min_share_expr = "coalesce(avg(quality) - 2 * sqrt(try_divide(var_pop(quality), count(quality))), 1D)"
    return resample(
        docs, target_docs, min_share=labels.selectExpr(min_share_expr).first()[0]
    )


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Apply the quality rules, using each document's ``source`` as its host."""
    return apply_host_rules(docs, extract_domain(col("source")))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents by word count plus one end token. Texts with the same words (case-insensitive) share a cluster."""
    texts = docs.select("doc_id", "source", extract_words(col("text")).alias("words"))
    words = col("words")
    return pack_sequences(texts, size(words) + 1, col("source"), _content_hash(words))


def _content_hash(words: Column) -> Column:
    """Return a case-insensitive hash of a text's words."""
    return xxhash64(lower(concat_ws(" ", words)))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether a document's id hashes to ``fold`` out of ``of`` folds. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
