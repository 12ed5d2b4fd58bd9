"""Score texts with an n-gram language model represented as a weighted backoff automaton.

The model contains every n-gram in the training data, so it is never loaded on one machine. Texts are hash-partitioned
into blocks. Each block sends its distinct n-grams and local counts to the shards that own them, and the shards
respond with the counts from all other blocks. The block then builds and traverses only the part of the automaton
that its texts can reach. Each n-gram is shuffled once per block, regardless of its frequency.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from millrace.llm.arrays import (
    to_binary_array,
    offsets_from_lengths,
    flatten_bytes,
    factorize_hashes,
    encode_varints,
    row_sums,
    run_offsets,
    slice_batches,
    decode_varints,
)
from millrace.llm.spread import num_partitions_for
from millrace.llm.words import extend_ngram_hashes, split_words
from millrace.session import get_shuffle_partitions

BLOCK_BYTES = 5 << 20
# Spark tracks a shuffle block for every map/reduce task pair, so cap the task count at this value or the session's
# shuffle partitions, whichever is larger. Above the cap, each task processes several blocks or shards sequentially.
MAX_TASKS = 4096
# The end-of-sequence token. The state after it is the start state of the next text.
EOS_TOKEN = ~np.uint64(0)
ROOT_STATE = 0
# N-grams are keyed by as many hash bits as fit into 64 bits alongside a small count.
KEY_BITS = 62
COUNT_BITS = 2
LARGE_COUNT = (1 << COUNT_BITS) - 1
# The number of low bytes in a key delta that are effectively random, and therefore incompressible.
RANDOM_BYTES = 5
LANE_TOKENS = 64

ROUTING_SCHEMA = "length long, shard int, sender int"
SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_texts(
    docs: DataFrame,
    held_out: Column,
    prior_weights: Sequence[float] = (1000.0, 300.0),
    pseudocount: float = 0.1,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every ``(doc_id, text)`` with a model trained on the rows where ``held_out`` is not true.

    Tokens are the ASCII-lowercased words plus an EOS token. Unigrams use additive smoothing with ``pseudocount``. Each
    entry in ``prior_weights`` adds an n-gram order, with the lower-order model as a prior worth that many observations
    (MacKay and Peto, 1995); the default is a trigram model.

    Returns one row per input row with ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (training
    corpus size), and the text's log10 probability under the unigram (``base_score``) and full (``score``) models.
    Null or empty text has only the EOS token. Duplicate rows are counted and scored separately. Without training data
    every score is 0. Other columns are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        "text",
        coalesce(held_out, lit(False)).alias("held_out"),
    )
    text_bytes = texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 8)).first()[0]
    num_partitions = max(
        num_partitions_for(text_bytes, block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    key_bits = [KEY_BITS] * (1 + len(prior_weights))

    def build_requests(block: pa.Table) -> pa.Table:
        return pa.concat_tables(_build_count_requests(block, key_bits, num_partitions))

    def score(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(block, responses, key_bits, prior_weights, pseudocount)

    def repartition_and_group(
        df: DataFrame, partition_col: str, *extra_keys: str
    ) -> GroupedData:
        num_tasks = min(
            num_partitions, max(MAX_TASKS, get_shuffle_partitions(docs.sparkSession))
        )
        return df.repartitionById(num_tasks, partition_col).groupBy(
            partition_col, *extra_keys
        )

    bucketed = texts.withColumn(
        "block", pmod(xxhash64("doc_id", "text"), lit(num_partitions)).cast("int")
    )
    compressed = bucketed.mapInArrow(
        _compress_texts, "doc_id long, held_out boolean, block int, text binary"
    )
    blocks = repartition_and_group(compressed, "block")
    requests = blocks.applyInArrow(
        build_requests,
        f"{ROUTING_SCHEMA}, low_bytes binary, grams binary, large_counts binary",
    )
    shards = repartition_and_group(requests, "shard", "length")
    shard_stats = shards.applyInArrow(_vocabulary_size, "tokens long, words long")
    corpus_stats = shard_stats.agg(
        struct(F.sum("tokens").alias("tokens"), F.sum("words").alias("words"))
    ).scalar()
    responses = shards.applyInArrow(
        _build_count_responses, f"{ROUTING_SCHEMA}, counts binary"
    )
    return blocks.cogroup(
        repartition_and_group(responses.withColumn("corpus", corpus_stats), "sender")
    ).applyInArrow(score, SCORES_SCHEMA)


class NGrams(NamedTuple):
    """A block's distinct n-grams of one length, the index of the one ending at each token, and training counts."""

    keys: np.ndarray
    at: np.ndarray
    own_counts: np.ndarray


class Automaton:
    """The states, word arcs and failure arcs reachable from one block's texts. Weights are in log10.

    State 0 is the empty history and has an arc for every word. Every other state is an n-gram, with arcs for the
    words that followed it in training and a failure arc to its backoff state, which drops the first word.
    """

    def __init__(
        self,
        grams: list[NGrams],
        counts: list[np.ndarray],
        probs: np.ndarray,
        priors: Sequence[float],
    ):
        words = grams[0].at
        state_offsets = 1 + offsets_from_lengths(
            [len(ngrams.keys) for ngrams in grams]
        ).astype(np.int32)
        start_state = state_offsets[0] + words[0]
        self.memory = len(priors)
        self.vocabulary = len(probs)
        self.root_weights = np.log10(probs)
        self.root_targets = np.where(
            (counts[0] > 0) & bool(priors),
            state_offsets[0] + np.arange(len(probs)),
            ROOT_STATE,
        )

        arcs = [(np.int64([]), [], np.int32([]))]
        failure_arcs = [([0.0], [ROOT_STATE])]
        backoff_states = np.full(len(probs), ROOT_STATE)
        for length, prior in enumerate(priors, 1):
            failure_arcs.append(
                (np.log10(prior / (counts[length - 1] + prior)), backoff_states)
            )
            positions = np.empty(len(grams[length].keys), np.int32)
            positions[grams[length].at] = np.arange(len(words), dtype=np.int32)
            history = grams[length - 1].at[positions - 1]
            suffix = grams[length - 1].at[positions]
            word = words[positions]
            probs = (counts[length] + prior * probs[suffix]) / (
                counts[length - 1][history] + prior
            )
            backoff_states = state_offsets[length - 1] + suffix
            seen = np.flatnonzero(counts[length]).astype(np.int32)
            labels = self._labels(state_offsets[length - 1] + history, word)[seen]
            word = word[seen]
            targets = (
                state_offsets[length] + seen
                if length < self.memory
                else backoff_states[seen]
            )
            arcs.append(
                (
                    labels,
                    np.log10(probs[seen]),
                    np.where(word == words[0], start_state, targets),
                )
            )

        labels, self.weights, self.targets = map(np.concatenate, zip(*arcs))
        self.arcs = pd.Index(labels, copy=False)
        self.failure_weights, self.failure_targets = map(
            np.concatenate, zip(*failure_arcs)
        )

    def walk(self, words: np.ndarray) -> np.ndarray:
        """Consume ``words`` from left to right and return each word's weight, including any backoff weights.

        The sequence is split into lanes for vectorized processing. Each lane starts one context length early, so it
        reaches its first word in the state in which the previous lane ends.
        """
        lane_starts = np.arange(0, len(words), LANE_TOKENS)
        states = np.full(len(lane_starts), ROOT_STATE)
        step_weights = []
        for step in range(-self.memory, LANE_TOKENS):
            states, weights = self._advance(
                states, words.take(lane_starts + step, mode="clip")
            )
            step_weights.append(weights)
        return np.stack(step_weights[self.memory :], axis=1).ravel()[: len(words)]

    def _labels(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self.vocabulary + words

    def _advance(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Follow failure arcs until a state has an arc for the word, then return the next states and total weights."""
        targets = self.root_targets[words]
        arc_weights = self.root_weights[words]
        backoff_weights = np.zeros(len(words))
        lanes = np.flatnonzero(states)
        states = states[lanes]
        while len(lanes):
            arcs = self.arcs.get_indexer(self._labels(states, words[lanes]))
            found = arcs >= 0
            targets[lanes[found]], arc_weights[lanes[found]] = (
                self.targets[arcs[found]],
                self.weights[arcs[found]],
            )
            lanes, states = lanes[~found], states[~found]
            backoff_weights[lanes] += self.failure_weights[states]
            states = self.failure_targets[states]
            lanes = lanes[states != ROOT_STATE]
            states = states[states != ROOT_STATE]
        return targets, backoff_weights + arc_weights


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts with zstd, which makes them a third smaller than Spark's shuffle codec does."""
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in slice_batches(batches, "text"):
        texts = batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
        yield batch.drop_columns("text").append_column(
            "text", pa.array(map(compressor.compress, texts))
        )


def _compress_ints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode and compress rows of integers, so that common values take less than a byte."""
    return pa.array(
        map(
            zstandard.ZstdCompressor(level=1).compress,
            encode_varints(values, offsets).to_pylist(),
        ),
        pa.binary(),
    )


def _decompress_ints(rows: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return decode_varints(
        pa.array(
            map(zstandard.ZstdDecompressor().decompress, rows.to_pylist()), pa.binary()
        )
    )


def _tokenize_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's tokens with a leading EOS token, a training mask, and the token count of each text."""
    words = split_words(
        pa.array(
            map(zstandard.ZstdDecompressor().decompress, block["text"].to_pylist())
        )
    )
    n_tokens = np.diff(words.bounds) + 1
    train_mask = np.append(False, np.repeat(~block["held_out"].to_numpy(), n_tokens))
    return np.insert(words.hashes(), words.bounds, EOS_TOKEN), train_mask, n_tokens


def _extract_ngrams(
    tokens: np.ndarray, train_mask: np.ndarray, key_bits: Sequence[int]
) -> Iterator[NGrams]:
    """Yield the n-grams of each length, with key widths given by ``key_bits``.

    N-grams that would extend before the start of a text get key 0, so keys do not depend on the order of the texts.
    """
    hashes = tokens
    within_text = np.arange(len(tokens)) > 0
    for length, bits in enumerate(key_bits, 1):
        if length > 1:
            hashes = extend_ngram_hashes(np.roll(hashes, 1), tokens) * within_text
            within_text &= np.roll(tokens != EOS_TOKEN, length - 1)
        keys, inverse = factorize_hashes(hashes >> (64 - bits))
        yield NGrams(
            keys,
            inverse,
            np.bincount(inverse[train_mask], minlength=len(keys)).astype(np.uint32)
            * (keys != 0),
        )


def _build_count_requests(
    block: pa.Table, key_bits: Sequence[int], num_shards: int
) -> Iterator[pa.Table]:
    """Yield a block's n-grams and local training counts, range-partitioned by key into one row per shard and length.

    Keys are delta-encoded, with the low bytes stored raw and the high bits compressed. Nearly all counts are small
    enough to be packed with the high bits.
    """
    tokens, train_mask, _ = _tokenize_block(block)
    for length, (keys, _, counts) in enumerate(
        _extract_ngrams(tokens, train_mask, key_bits), 1
    ):
        shard_ids = (keys >> (key_bits[length - 1] - 32)) * np.uint64(num_shards) >> 32
        offsets = run_offsets(shard_ids)
        large_indices = np.flatnonzero(counts >= LARGE_COUNT)
        deltas = np.diff(keys, prepend=np.uint64(0))
        deltas[offsets[:-1]] = keys[offsets[:-1]]
        low_bytes = (
            deltas.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :RANDOM_BYTES].ravel()
        )
        yield pa.table(
            {
                "length": pa.repeat(length, len(offsets) - 1),
                "shard": shard_ids[offsets[:-1]].astype(np.int32),
                "sender": pa.repeat(block["block"][0], len(offsets) - 1),
                "low_bytes": to_binary_array(low_bytes, RANDOM_BYTES * offsets).cast(
                    pa.binary()
                ),
                "grams": _compress_ints(
                    deltas >> 8 * RANDOM_BYTES << COUNT_BITS
                    | np.minimum(counts, LARGE_COUNT),
                    offsets,
                ),
                "large_counts": encode_varints(
                    counts[large_indices], np.searchsorted(large_indices, offsets)
                ),
            }
        )


def _decode_count_requests(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each requested n-gram's shard-local id, its count in the sending block, and the request offsets."""
    packed, offsets = _decompress_ints(requests["grams"])
    deltas = (packed >> COUNT_BITS << 8 * RANDOM_BYTES).astype("<u8")
    deltas.view(np.uint8).reshape(-1, 8)[:, :RANDOM_BYTES] = flatten_bytes(
        requests["low_bytes"]
    )[0].reshape(len(deltas), -1)
    counts = packed & LARGE_COUNT
    prefix_sums = np.append(np.uint64(0), np.cumsum(deltas))
    counts[counts == LARGE_COUNT], _ = decode_varints(requests["large_counts"])
    _, ngram_ids = factorize_hashes(
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    )
    return ngram_ids, counts, offsets


def _build_count_responses(requests: pa.Table) -> pa.Table:
    """Return each n-gram's count in all other blocks (usually zero), in request order so that keys can be omitted."""
    ngram_ids, counts, offsets = _decode_count_requests(requests)
    remote_counts = np.bincount(ngram_ids, counts)[ngram_ids] - counts
    return requests.select(["length", "shard", "sender"]).append_column(
        "counts", _compress_ints(remote_counts, offsets)
    )


def _vocabulary_size(requests: pa.Table) -> pa.Table:
    """Return the total and distinct training token counts for a shard."""
    if requests["length"][0].as_py() > 1:
        return pa.table({"tokens": [0], "words": [0]})
    ngram_ids, counts, _ = _decode_count_requests(requests)
    totals = np.bincount(ngram_ids, counts).astype(np.int64)
    return pa.table({"tokens": [totals.sum()], "words": [np.count_nonzero(totals)]})


def _score_block(
    block: pa.Table,
    responses: pa.Table,
    key_bits: Sequence[int],
    priors: Sequence[float],
    pseudocount: float,
) -> pa.Table:
    tokens, train_mask, n_tokens = _tokenize_block(block)
    grams = list(_extract_ngrams(tokens, train_mask, key_bits))
    total_counts, _ = _decompress_ints(
        responses.sort_by([("length", "ascending"), ("shard", "ascending")])["counts"]
    )
    total_counts += np.concatenate([ngrams.own_counts for ngrams in grams])
    counts = np.split(
        total_counts.view(np.int64),
        offsets_from_lengths([len(ngrams.keys) for ngrams in grams])[1:-1],
    )
    corpus_stats = responses["corpus"][0].as_py()
    unigram_probs = (counts[0] + pseudocount) / (
        corpus_stats["tokens"] + pseudocount * (corpus_stats["words"] + 1)
    )
    automaton = Automaton(grams, counts, unigram_probs, priors)

    words = grams[0].at
    offsets = offsets_from_lengths(n_tokens)
    scores = {
        "doc_id": block["doc_id"],
        "held_out": block["held_out"],
        "n_tokens": n_tokens,
        "n_known": row_sums(np.sign(counts[0])[words[1:]], offsets),
        "train_tokens": np.full(len(block), corpus_stats["tokens"]),
        "base_score": row_sums(automaton.root_weights[words[1:]], offsets),
        "score": row_sums(automaton.walk(words)[1:], offsets),
    }
    return pa.table(scores)
