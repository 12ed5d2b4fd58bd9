"""Inverted index for prefix filtering, used to find documents that share a prefix token."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from millrace.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    factorize_hashes,
    row_indices,
    run_offsets,
    slice_batches,
)
from millrace.llm.shingles import TokenSets, is_frequent
from millrace.llm.spread import num_partitions_for
from millrace.llm.words import mix64

POSTING_DTYPE = np.dtype(
    [
        ("token", np.uint64),
        ("doc_id", np.int64),
        ("n_shingles", np.int32),
        ("position", np.int32),
    ]
)
# Approximate number of postings per shard, and per batch that a task partitions.
SHARD_POSTINGS = 1 << 19


def shared_postings(
    prefixes: DataFrame, total_tokens: int, postings_per_shard: int = SHARD_POSTINGS
) -> DataFrame:
    """Bucket ``(doc_id, n_shingles, prefix)`` rows, whose prefixes contain about ``total_tokens`` tokens in total.

    Returns one row per document and ``bucket``, with the number of prefix ``tokens`` it covers and the ``position``
    of the first. Rare tokens that occur in the same set of documents share a bucket; those in only one document are
    dropped. Each frequent token has its own bucket, and its postings are spread across shards to avoid skew.
    """
    num_shards = num_partitions_for(total_tokens, postings_per_shard)

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(
            batches, "prefix", postings_per_shard * POSTING_DTYPE["token"].itemsize
        ):
            postings = _build_postings(batch)
            tokens = postings["token"]
            doc_ids = postings["doc_id"].view(np.uint64)
            shard_ids = mix64(
                np.where(is_frequent(tokens), doc_ids, tokens)
            ) % np.uint64(num_shards)
            order = np.argsort(
                shard_ids.astype(np.min_scalar_type(num_shards)), kind="stable"
            )
            offsets = run_offsets(shard_ids[order])
            packed = to_binary_array(postings.take(order), offsets).cast(pa.binary())
            yield pa.record_batch(
                {
                    "shard": shard_ids[order[offsets[:-1]]].astype(np.int64),
                    "postings": packed,
                }
            )

    sharded = prefixes.filter("n_shingles > 0").mapInArrow(
        partition_postings, "shard long, postings binary"
    )
    bucketed = sharded.groupBy("shard").applyInArrow(
        _assign_buckets, "doc_id long, n_shingles long, position int, bucket long"
    )
    aggregations = F.min("position").alias("position"), count("*").alias("tokens")
    return bucketed.groupBy("doc_id", "n_shingles", "bucket").agg(*aggregations)


def _build_postings(batch: pa.RecordBatch) -> np.ndarray:
    tokens, offsets = TokenSets.from_binary(batch["prefix"], np.uint64)
    doc_indices = row_indices(offsets)
    postings = np.empty(len(tokens), POSTING_DTYPE)
    postings["token"], postings["position"] = (
        tokens,
        np.arange(len(tokens)) - offsets[doc_indices],
    )
    for name in ("doc_id", "n_shingles"):
        postings[name] = batch[name].to_numpy()[doc_indices]
    return postings


def _assign_buckets(shard: pa.Table) -> pa.Table:
    """Assign buckets, keying rare tokens by a hash of their document set. Collisions only add extra candidates."""
    postings = flatten_bytes(shard["postings"])[0].view(POSTING_DTYPE)
    _, token_codes = factorize_hashes(mix64(postings["token"]))
    keep_mask = is_frequent(postings["token"]) | (
        np.bincount(token_codes)[token_codes] > 1
    )
    doc_set_hashes = np.zeros(len(postings), np.uint64)
    postings = postings[keep_mask]
    token_codes = token_codes[keep_mask]
    np.add.at(doc_set_hashes, token_codes, mix64(~postings["doc_id"].view(np.uint64)))
    return pa.table(
        {
            "doc_id": postings["doc_id"].copy(),
            "n_shingles": postings["n_shingles"].astype(np.int64),
            "position": postings["position"].copy(),
            "bucket": np.where(
                is_frequent(postings["token"]),
                postings["token"],
                doc_set_hashes[token_codes],
            ).view(np.int64),
        }
    )
