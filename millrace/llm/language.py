"""Nearest-centroid language identification, with several centroids per language."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, create_map, lit, row_number, when

from millrace.llm.arrays import (
    offsets_from_lengths,
    flatten_code_points,
    to_list_array,
    row_indices,
    row_sums,
    run_offsets,
    slice_batches,
)
from millrace.llm.spread import count_slots, uniform

UNDETERMINED = "und"
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
MAX_NGRAM_LENGTH = 4
# At four centroids per language, a model with this many languages takes 256 MiB.
MAX_LANGUAGES = 512
CLUSTERING_PASSES = 6
# Reject a text if its cosine similarity is below this factor times the 5th percentile of the centroid's training texts.
REJECTION_QUANTILE, REJECTION_FACTOR = 0.05, 0.5


class LanguageModel(NamedTuple):
    """The IDF of each n-gram bucket, and each centroid's language, weight column and minimum cosine similarity."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    min_cosines: np.ndarray


class SparseVectors(NamedTuple):
    """Sparse vectors over the n-gram buckets, in CSR format."""

    buckets: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Compute the dot product of each vector with each column of ``matrix``."""
        rows = (slice(start, stop) for start, stop in pairwise(self.bounds.tolist()))
        return np.array(
            [self.values[row] @ matrix.take(self.buckets[row], axis=0) for row in rows]
        )


def fit_languages(
    labelled_docs: DataFrame, num_centroids: int = 4, texts_per_language: int = 1500
) -> LanguageModel:
    """Fit a model on ``(text, lang)`` rows, ignoring those with a null language or no letters.

    Document frequencies are counted over all remaining rows. Each language's centroids are fitted in a separate task,
    using spherical k-means on a sample of at most ``texts_per_language`` distinct texts.
    """
    texts = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select("lang", "text")
    lang_counts = dict(texts.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    def iter_ngram_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            _count_ngrams(batch["text"]).buckets
            for batch in slice_batches(batches, "text")
        )

    doc_frequencies = count_slots(texts.select("text"), iter_ngram_buckets, BUCKETS)
    idf = (1 + np.log((1 + sum(lang_counts.values())) / (1 + doc_frequencies))).astype(
        np.float32
    )

    def fit_centroids(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buckets, values, batch_offsets = zip(
            *(
                _tfidf_vectors(batch["text"], idf)
                for batch in slice_batches(batches, "text")
            )
        )
        lengths = np.concatenate([np.diff(offsets) for offsets in batch_offsets])
        vectors = SparseVectors(
            np.concatenate(buckets),
            np.concatenate(values),
            offsets_from_lengths(lengths),
        )
        for weights, min_cosine in _spherical_k_means(vectors, num_centroids):
            weights = to_list_array(weights, offsets_from_lengths([BUCKETS]))
            yield pa.record_batch(
                {
                    "lang": [key[0].as_py()],
                    "min_cosine": [min_cosine],
                    "weights": weights,
                }
            )

    by_language = _sample_per_language(texts, lang_counts, texts_per_language).groupBy(
        "lang"
    )
    centroids = by_language.applyInArrow(
        fit_centroids, "lang string, min_cosine double, weights array<float>"
    ).toArrow()
    centroids = centroids.sort_by([("lang", "ascending"), ("min_cosine", "ascending")])
    weights = (
        centroids["weights"].combine_chunks().flatten().to_numpy().reshape(-1, BUCKETS)
    )
    return LanguageModel(
        idf,
        centroids["lang"].to_pylist(),
        weights.T.copy(),
        centroids["min_cosine"].to_numpy(),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the ``nearest`` language of each ``(doc_id, text)``; ``score`` is the cosine similarity to its centroid.

    A text below that centroid's threshold is ``rejected``, and its ``language`` is ``und``. If a text is null or has
    no letters, or the model is empty, ``nearest`` is ``und`` with a score of 0. Ties go to the first language by
    name. Duplicate rows are preserved, and other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, languages, centroids, min_cosines = broadcast_model.value
        labels = np.array([*languages, UNDETERMINED])
        thresholds = np.append(min_cosines, np.inf)
        for batch in slice_batches(batches, "text"):
            vectors = _tfidf_vectors(batch["text"], idf)
            cosines = np.column_stack([vectors.times(centroids), np.zeros(len(batch))])
            nearest = np.where(
                np.diff(vectors.bounds) > 0, cosines.argmax(axis=1), len(languages)
            )
            scores = cosines.max(axis=1).clip(0, 1)
            columns = {
                "nearest": labels[nearest],
                "score": scores,
                "rejected": scores < thresholds[nearest],
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    texts = docs.select(col("doc_id").cast("long"), "text")
    predictions = texts.mapInArrow(
        predict_batches, "doc_id long, nearest string, score double, rejected boolean"
    )
    return predictions.withColumn(
        "language", when(col("rejected"), UNDETERMINED).otherwise(col("nearest"))
    )


def _sample_per_language(
    texts: DataFrame, lang_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample the distinct texts with the lowest hashes per language. Most rows are filtered out before the shuffle."""
    fractions = create_map(
        *(
            lit(item)
            for lang, count in lang_counts.items()
            for item in (lang, 1.5 * limit / count)
        )
    )
    candidates = texts.filter(
        uniform("text") < fractions.cast("map<string, double>")[col("lang")]
    ).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy(uniform("text")))
    return candidates.withColumn("rank", rank).filter(col("rank") <= limit).drop("rank")


def _count_ngrams(texts: pa.Array) -> SparseVectors:
    """Count each text's character n-grams per hash bucket, ignoring case and treating non-letters as spaces."""
    code_points, offsets = flatten_code_points(
        [f" {text or ''}{' ' * MAX_NGRAM_LENGTH}" for text in texts.to_pylist()]
    )
    char_counts = np.bincount(code_points)
    lowercase_map = np.zeros(len(char_counts), np.uint32)
    is_letter = np.zeros(len(char_counts), bool)
    for code in np.flatnonzero(char_counts).tolist():
        category = unicodedata.category(chr(code))[0]
        lowercase_map[code], is_letter[code] = (
            ord(chr(code).lower()[0]) if category in "LM" else 0
        ), category == "L"

    chars = lowercase_map[code_points]
    letter_mask = is_letter[code_points]
    row_keys = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << BUCKET_BITS, np.diff(offsets)
    )
    keys = []
    hashes = np.zeros_like(chars)
    has_letter = np.zeros_like(letter_mask)
    for shift in range(MAX_NGRAM_LENGTH):
        num_ngrams = len(chars) - shift
        hashes = (hashes[:num_ngrams] + chars[shift:] + np.uint32(1)) * np.uint32(
            0x9E3779B1
        )
        has_letter = has_letter[:num_ngrams] | letter_mask[shift:]
        # Count only n-grams that contain a letter and do not cross a text boundary.
        keys.append(
            (row_keys[shift:] | hashes >> (32 - BUCKET_BITS))[
                has_letter & (row_keys[shift:] == row_keys[:num_ngrams])
            ]
        )
    keys = np.sort(np.concatenate(keys))
    runs = run_offsets(keys)
    keys = keys[runs[:-1]]
    offsets = np.searchsorted(
        keys >> BUCKET_BITS, np.arange(len(texts) + 1, dtype=np.uint32)
    )
    return SparseVectors(
        (keys & (BUCKETS - 1)).astype(np.int64),
        np.diff(runs).astype(np.float32),
        offsets,
    )


def _tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> SparseVectors:
    """Compute L2-normalized TF-IDF vectors with logarithmic term frequencies."""
    buckets, counts, offsets = _count_ngrams(texts)
    values = (1 + np.log(counts)) * idf[buckets]
    return SparseVectors(
        buckets,
        values / np.repeat(np.sqrt(row_sums(values**2, offsets)), np.diff(offsets)),
        offsets,
    )


def _spherical_k_means(
    vectors: SparseVectors, k: int
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield up to ``k`` unit centroids with their rejection thresholds. Clusters are initialized by text length."""
    lengths = np.diff(vectors.bounds)
    rows = row_indices(vectors.bounds)
    assignments = np.argsort(np.argsort(lengths, kind="stable")) * k // len(lengths)
    for _ in range(CLUSTERING_PASSES):
        sums = np.bincount(
            vectors.buckets * k + assignments[rows], vectors.values, BUCKETS * k
        ).reshape(BUCKETS, k)
        centroids = (sums / np.linalg.norm(sums, axis=0).clip(1e-12)).astype(np.float32)
        cosines = vectors.times(centroids)
        assignments = cosines.argmax(axis=1)
    for cluster_id in np.unique(assignments):
        cosine_quantile = np.quantile(
            cosines[assignments == cluster_id, cluster_id], REJECTION_QUANTILE
        )
        yield centroids[:, cluster_id], REJECTION_FACTOR * float(cosine_quantile)
