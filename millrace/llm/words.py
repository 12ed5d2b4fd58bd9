"""Word tokenization and n-gram hashing. Texts are split on ASCII whitespace; a null text has no words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all

from millrace.llm.arrays import to_binary_array, offsets_from_lengths, flatten_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts. ``numbers`` holds indices into the ``distinct`` vocabulary."""

    distinct: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.distinct.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        return vocab_hashes[self.numbers]


def extract_words(text: Column) -> Column:
    """Tokenize a text column into an array of words using built-in Spark functions."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def split_words(texts: pa.Array | pa.ChunkedArray, fold_case: bool = True) -> Words:
    """Tokenize a batch of texts into words, lowercasing ASCII letters if ``fold_case`` is set."""
    data, bounds = flatten_bytes(texts)
    in_word = (data != ord(" ")) & (data - np.uint8(9) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_bytes = data[in_word]
    if fold_case:
        word_bytes += (word_bytes - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(
            32
        )
    encoded = to_binary_array(
        word_bytes, offsets_from_lengths(ends - starts + 1)
    ).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, bounds)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Return the hash of each n-gram after appending the corresponding word."""
    return mix64(ngram_hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes)
