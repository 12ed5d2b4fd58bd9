"""Task-local operations on hashed word shingle sets: prefix filtering under multiple orderings and overlap counts."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from millrace.llm.arrays import (
    to_binary_array,
    offsets_from_lengths,
    flatten_bytes,
    row_indices,
)
from millrace.llm.words import extend_ngram_hashes, mix64, split_words

# Shingles and words are hashed into a fixed number of counters, regardless of corpus size.
SHINGLE_COUNTERS, WORD_COUNTERS = 1 << 22, 1 << 18
COUNTERS = SHINGLE_COUNTERS + WORD_COUNTERS
# The high bits of a rank hold the shingle's frequency class.
CLASS_BITS = 6
COMPARISON_BATCH_SIZE = 1 << 12


class TokenSets(NamedTuple):
    """A batch of 64-bit token sets, each sorted in ascending order."""

    tokens: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def each(self) -> list[np.ndarray]:
        """Return each set as an array view."""
        return [
            self.tokens[start:stop] for start, stop in pairwise(self.bounds.tolist())
        ]

    def to_binary(self, dtype: type) -> pa.Array:
        """Serialize each set to a binary value, truncating tokens to the low bits that fit in ``dtype``."""
        return to_binary_array(self.tokens.astype(dtype), self.bounds).cast(pa.binary())

    @classmethod
    def from_binary(cls, values: pa.Array, dtype: type) -> TokenSets:
        """Deserialize the output of ``to_binary``. Truncated bits are not restored."""
        data, bounds = flatten_bytes(values)
        return cls(data.view(dtype), bounds // np.dtype(dtype).itemsize)


class Frequencies(NamedTuple):
    """Shingle frequency classes and word weights, indexed by counter."""

    classes: np.ndarray
    word_weights: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Frequencies:
        """Build frequencies from a histogram of the indices returned by ``counter_indices``."""
        shingle_counts, word_counts = np.split(counts, [SHINGLE_COUNTERS])
        return cls(
            frequency_classes(shingle_counts),
            (4 * np.log2(word_counts + 1)).astype(np.uint8),
        )


def counter_indices(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the counter indices for the shingles and for the words in ``texts``."""
    hashes, lengths = _padded_words(texts, width)
    shingles, _ = _drop_cross_text_shingles(
        _rolling_hashes(hashes, width), lengths, width
    )
    return _hash_to_slots(
        shingles, SHINGLE_COUNTERS
    ), SHINGLE_COUNTERS + _hash_to_slots(hashes, WORD_COUNTERS)


def shingle_sets(
    texts: pa.Array, width: int, word_weights: np.ndarray | None = None
) -> TokenSets:
    """Return the distinct ``width``-word shingles of each text.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    If ``word_weights`` is given, the high byte of each token holds the mean weight of its words.
    """
    hashes, lengths = _padded_words(texts, width)
    shingles = _rolling_hashes(hashes, width)
    if word_weights is not None:
        cum_weights = offsets_from_lengths(
            word_weights[_hash_to_slots(hashes, WORD_COUNTERS)]
        ).view(np.uint64)
        shingles = (cum_weights[width:] - cum_weights[:-width]) // np.uint64(
            width
        ) << 56 | shingles & ((1 << 56) - 1)
    tokens, bounds = _sort_tokens(_drop_cross_text_shingles(shingles, lengths, width))

    is_distinct = np.ones(len(tokens) + 1, bool)
    is_distinct[1:-1] = tokens[1:] != tokens[:-1]
    is_distinct[bounds] = True
    distinct_indices = np.flatnonzero(is_distinct[:-1])
    return TokenSets(
        tokens[distinct_indices], np.searchsorted(distinct_indices, bounds)
    )


def frequency_classes(counts: np.ndarray) -> np.ndarray:
    """Return each counter's frequency class: 0 if within collision noise, otherwise roughly log2 of the excess."""
    median_count = np.median(counts[:: 1 << 6])
    thresholds = median_count + (4 * np.sqrt(median_count) + 8) * 2.0 ** np.arange(63)
    return np.searchsorted(thresholds, counts).astype(np.uint8)


def prefixes(
    sets: TokenSets, classes: np.ndarray, ordering: int, min_percent: int
) -> TokenSets:
    """Return each set's prefix as ranks under a global ordering, long enough that similar sets must share a rank.

    Every ordering puts frequent shingles last. As the corpus grows, more of them are hidden by collision noise, so
    ordering 0 breaks ties by word weight. Every other ordering applies its own permutation within a frequency class.
    """
    tie_breakers = mix64(sets.tokens + np.uint64(ordering)) if ordering else sets.tokens
    high_bits = classes[_hash_to_slots(sets.tokens, SHINGLE_COUNTERS)].astype(
        np.uint64
    ) << (64 - CLASS_BITS)
    ranks = TokenSets(high_bits | tie_breakers >> CLASS_BITS, sets.bounds)
    sizes = sets.sizes()
    min_overlap = (sizes * min_percent + 99) // 100
    return _take_first_tokens(
        _sort_tokens(ranks), np.minimum(sizes - min_overlap + 1, sizes)
    )


def is_frequent(ranks: np.ndarray) -> np.ndarray:
    """Return a mask of ranks above class 0. Class 0 shingle counts are at most slightly above the counter median."""
    return ranks >> (64 - CLASS_BITS) > 0


def paired_overlaps(left: TokenSets, right: TokenSets) -> np.ndarray:
    """Return the intersection size of each left set with the right set at the same index."""
    return np.array(
        [
            len(np.intersect1d(a, b, assume_unique=True))
            for a, b in zip(left.each(), right.each())
        ]
    )


def overlap_matrix(left: TokenSets, right: TokenSets) -> np.ndarray:
    """Return the intersection size of every left set with every right set."""
    shared_tokens = np.intersect1d(left.tokens, right.tokens)

    def get_incidence_indices(sets: TokenSets) -> tuple[np.ndarray, np.ndarray]:
        is_shared = np.isin(sets.tokens, shared_tokens)
        return row_indices(sets.bounds)[is_shared], np.searchsorted(
            shared_tokens, sets.tokens[is_shared]
        )

    overlaps = np.zeros((len(left.sizes()), len(right.sizes())), np.int64)
    incidence_indices = get_incidence_indices(left), get_incidence_indices(right)
    for start in range(0, len(shared_tokens), COMPARISON_BATCH_SIZE):
        width = min(COMPARISON_BATCH_SIZE, len(shared_tokens) - start)
        matrices = [np.zeros((height, width), np.float32) for height in overlaps.shape]
        for matrix, (rows, columns) in zip(matrices, incidence_indices):
            in_batch = (columns >= start) & (columns < start + width)
            matrix[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps


def _padded_words(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text word counts, zero-padding short, non-empty texts to one full shingle."""
    words = split_words(texts)
    lengths = np.diff(words.bounds)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    return (
        np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0),
        lengths + padding,
    )


def _rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    ngram_hashes = hashes
    for offset in range(1, width):
        ngram_hashes = extend_ngram_hashes(ngram_hashes[:-1], hashes[offset:])
    return ngram_hashes


def _drop_cross_text_shingles(
    shingles: np.ndarray, lengths: np.ndarray, width: int
) -> TokenSets:
    return _take_first_tokens(
        TokenSets(shingles, offsets_from_lengths(lengths)),
        np.maximum(lengths - width + 1, 0),
    )


def _hash_to_slots(hashes: np.ndarray, num_counters: int) -> np.ndarray:
    return (hashes & (num_counters - 1)).view(np.int64)


def _sort_tokens(sets: TokenSets) -> TokenSets:
    for tokens in sets.each():
        tokens.sort()
    return sets


def _take_first_tokens(sets: TokenSets, counts: np.ndarray) -> TokenSets:
    """Return the first ``counts[i]`` tokens of each set ``i``."""
    bounds = offsets_from_lengths(counts)
    return TokenSets(
        sets.tokens[
            np.arange(bounds[-1]) + np.repeat(sets.bounds[:-1] - bounds[:-1], counts)
        ],
        bounds,
    )
