"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, lit, log

from millrace.llm.arrays import flatten_bytes, row_sums, slice_batches
from millrace.llm.spread import count_slots, stored, uniform
from millrace.llm.words import Words, extend_ngram_hashes, mix64, split_words

BUCKETS = 1 << 16
# Additive smoothing for each bucket of both models, applied at the target's scale so that n-grams that happen to be
# missing from a small target corpus are not over-penalised.
SMOOTHING_COUNT = 50
QUANTILE_ERROR = 0.001
MAX_SORT_ROWS = 20_000


def resample(
    docs: DataFrame,
    target: DataFrame,
    min_share: float,
    min_weight: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Sample ``(doc_id, text)`` documents without replacement, in proportion to their importance weights.

    Uses Gumbel top-k sampling: add Gumbel noise to each log weight and take the top k. k is the number of documents
    with a weight of at least ``min_weight``, but no less than ``min_share`` of the total. Returns one row per input
    row with its ``log_weight``, its ``draw`` (log weight plus noise) and whether it is ``kept``.

    Null or empty text has a log weight of 0. If ``target`` is empty, all log weights are 0 and all rows are kept. The
    noise is deterministic given ``doc_id`` and ``seed``: duplicate rows tie, and ties are kept or excluded together.
    Other columns are ignored.
    """
    gumbel_noise = -log(-log(uniform("doc_id", lit(seed))))
    scored = stored(
        importance_weights(docs, target).withColumn(
            "draw", col("log_weight") + gumbel_noise
        )
    )
    num_docs, num_high_weight = scored.agg(
        F.count("*"), count_if(exp("log_weight") >= min_weight)
    ).first()
    k = min(num_docs, max(num_high_weight, math.ceil(min_share * num_docs)))
    return scored.withColumn(
        "kept", col("draw") >= (kth_largest(scored, "draw", k) if k else math.inf)
    )


def importance_weights(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Compute each document's log-likelihood ratio (natural log) under the ``target`` model versus the ``docs`` model.

    Both models are bags of hashed unigrams and bigrams of words and word shapes, each fitted on its full corpus.
    """
    raw_counts, target_counts = (
        count_slots(rows.select("text"), _iter_batch_buckets, BUCKETS)
        for rows in (docs, target)
    )
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.log(
        (target_counts + SMOOTHING_COUNT) / (expected_counts + SMOOTHING_COUNT)
    )

    def compute_log_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = split_words(batch["text"], fold_case=False)
            word_log_ratios = sum(
                log_ratios[buckets] for buckets in _ngram_buckets(words)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "log_weight": row_sums(word_log_ratios, words.bounds),
                }
            )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        compute_log_weights, "doc_id long, log_weight double"
    )


def kth_largest(
    rows: DataFrame, column: str, k: int, sorted_at_once: int = MAX_SORT_ROWS
) -> float:
    """Return the exact ``k``-th largest value (1-based). Each pass prunes all but a few thousandths of the rows."""
    value, count = col(column), rows.count()
    while count > sorted_at_once:
        quantile = 1 - k / count
        margin = 2 * QUANTILE_ERROR + 2 / count
        low, high = rows.approxQuantile(
            column,
            [max(quantile - margin, 0.0), min(quantile + margin, 1.0)],
            QUANTILE_ERROR,
        )
        num_at_least_high, num_above_low = rows.agg(
            count_if(value >= high), count_if(value > low)
        ).first()
        if not num_at_least_high < k <= num_above_low:
            return high if k <= num_at_least_high else low
        rows = rows.filter((value > low) & (value < high))
        k = k - num_at_least_high
        count = num_above_low - num_at_least_high
    return rows.orderBy(value.desc()).limit(k).agg(F.min(value)).first()[0]


def _iter_batch_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in slice_batches(batches, "text"):
        yield from _ngram_buckets(split_words(batch["text"], fold_case=False))


def _ngram_buckets(words: Words) -> Iterator[np.ndarray]:
    """Yield, for each n-gram type, the hash bucket of the n-gram ending at each word."""
    hashes = words.hashes()
    shapes = 2 * _word_shapes(words.distinct)[words.numbers] + (
        hashes == _previous_tokens(hashes, words.bounds)
    )
    for tokens in (hashes, mix64(shapes.astype(np.uint64) + 1)):
        for ngram_hashes in (
            tokens,
            extend_ngram_hashes(_previous_tokens(tokens, words.bounds), tokens),
        ):
            yield (ngram_hashes & (BUCKETS - 1)).view(np.int64)


def _previous_tokens(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the previous token at each position, or 0 at the start of a text."""
    previous = np.append(np.uint64(0), tokens)
    previous[offsets] = 0
    return previous[:-1]


def _word_shapes(words: pa.Array) -> np.ndarray:
    """Encode the classes of each word's first and last character: lowercase, uppercase, digit or a specific symbol.

    Combined with a repeated-word flag, shapes capture all-caps text, symbol noise and repetition in any language.
    """
    char_classes = np.arange(256)
    for first, last in ("az", "AZ", "09"):
        char_classes[ord(first) : ord(last) + 1] = ord(first)
    char_classes[128:] = ord("a")
    data, offsets = flatten_bytes(words)
    return 256 * char_classes[data[offsets[:-1]]] + char_classes[data[offsets[1:] - 1]]
