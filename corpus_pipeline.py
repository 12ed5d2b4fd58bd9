"""Build packed training sequences from raw documents: resample, filter, deduplicate and pack.

Every stage takes ``(spark, docs, sf_dir)``. All but the last return a subset of the rows of ``docs``, with all
columns preserved. Rows with a null ``doc_id`` cannot be joined to their filter result and are dropped. Null text is
treated as empty, which the quality rules reject. Empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.jaccard import jaccard_groups
from millrace.llm.jobs import apply_quality_rules, pack_documents, resample_documents
from millrace.llm.spread import stored
from millrace.sinks.scratch import scratch_tables
from millrace.sources.tables import read_table


def keep_resampled(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents selected by importance resampling towards those labelled as high quality."""
    return _filter_by_doc_ids(
        docs,
        resample_documents(docs, read_table(spark, sf_dir, "labels")).filter("kept"),
    )


def keep_rule_abiding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules and whose source is not blocked."""
    return _filter_by_doc_ids(docs, apply_quality_rules(docs).filter("kept"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each group of near duplicates to a single row, the one with the smallest ``doc_id``."""
    groups = jaccard_groups(docs, shingle_words=5, min_percent=80)
    return _filter_by_doc_ids(
        docs, groups.filter("doc_id = component_id")
    ).dropDuplicates(["doc_id"])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences, returning one row per document chunk."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_resampled),
    ("quality_rules", keep_rule_abiding),
    ("near_duplicates", keep_one_per_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in order, materializing intermediate results to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_tables(spark) as materialize:
        for stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))


def _filter_by_doc_ids(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    ids = selected_df.select("doc_id")
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_semi")
