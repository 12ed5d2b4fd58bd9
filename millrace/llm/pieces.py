"""SentencePiece encoding by a batched Viterbi search, and decoding.

For a unigram model the search finds the pieces with the highest sum of scores. The scores of a BPE model only rank
its merges, and their best sum is not what merging gives. Merging gives the one sequence in which every two
neighbours, merged on their own, stay apart. So for such a model the search leaves out the arcs that break this
rule, and arrives at the ids that SentencePiece itself gives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col

from millrace.llm.arrays import (
    to_binary_array,
    offsets_from_lengths,
    flatten_bytes,
    flatten_code_points,
    to_list_array,
    run_offsets,
    slice_batches,
)
from millrace.llm.piece_model import (
    HASH_BASE,
    NO_PIECE,
    SPACE_SIGN,
    PieceModel,
    key_slots,
    pair_slots,
)

# A word is searched once per slice of text, so larger slices repeat less work.
ENCODE_BATCH_BYTES = 6 << 20
LATTICE_CELLS = 1 << 17
PAIR_CACHE_SIZE = (1 << 21) - 9


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """For each ``(doc_id, text)`` its piece ``ids``, their number ``n_tokens``, and ``round_trip``.

    That says whether the ids decode to the text again. It is false where the model loses something: the sign
    U+2581 always reads back as a space. A null text has null in all three, and an empty one has no ids. Of two
    paths with equal scores, that with the longer last piece wins. Repeated rows get a row each, and other columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(PieceModel(*shared.value))
        for batch in slice_batches(batches, "text", ENCODE_BATCH_BYTES):
            ids = codec.encode(batch["text"])
            round_trip = pc.equal(codec.decode(ids), batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "round_trip": round_trip}
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    encoded = texts.mapInArrow(
        encode, "doc_id long, ids array<int>, round_trip boolean"
    )
    return encoded.select(
        "doc_id", "ids", array_size("ids").cast("long").alias("n_tokens"), "round_trip"
    )


def decode_ids(rows: DataFrame, model: PieceModel) -> DataFrame:
    """For each ``(doc_id, ids)`` the ``text``; null for null ids.

    Control pieces give nothing. A null id, or one that the model lacks, reads as the unknown piece, and bytes that
    are not UTF-8 as U+FFFD.
    """
    shared = rows.sparkSession.sparkContext.broadcast(tuple(model))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(PieceModel(*shared.value))
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
            )

    return rows.select(col("doc_id").cast("long"), "ids").mapInArrow(
        decode, "doc_id long, text string"
    )


class PieceCodec:
    """Encodes and decodes the batches of one task."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._known_pairs = np.full(PAIR_CACHE_SIZE, -1)
        self._known_verdicts = np.zeros(PAIR_CACHE_SIZE, bool)

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text. A word ends wherever no piece holds a character together with the next."""
        points, bounds = flatten_code_points(
            [self._normalised(text or "") for text in texts.to_pylist()]
        )
        borders = np.ones(len(points) + 1, bool)
        borders[1:-1] = ~self.model.pair_filter[pair_slots(points)]
        borders[bounds] = True
        word_bounds = np.flatnonzero(borders)
        words = to_binary_array(points, word_bounds).dictionary_encode()
        by_word = self._encode_words(words.dictionary).take(words.indices)
        ids = by_word.values.to_numpy()
        bounds = by_word.offsets.to_numpy()[np.searchsorted(word_bounds, bounds)]

        # A run of unknown characters is one unknown piece.
        unknown = np.flatnonzero(ids == self.model.unknown_id)
        repeats = np.setdiff1d(unknown[1:][np.diff(unknown) == 1], bounds)
        encoded = to_list_array(
            np.delete(ids, repeats), bounds - np.searchsorted(repeats, bounds)
        )
        return (
            pc.if_else(texts.is_valid(), encoded, None) if texts.null_count else encoded
        )

    def decode(self, lists: pa.Array) -> pa.Array:
        """The text of each list of ids."""
        model = self.model
        ids = lists.flatten().fill_null(model.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
        data, piece_bounds = flatten_bytes(self._surfaces.take(ids))
        bounds = piece_bounds[
            offsets_from_lengths(lists.value_lengths().fill_null(0).to_numpy())
        ]
        first_ids = np.append(ids, NO_PIECE)[
            np.searchsorted(piece_bounds, bounds[:-1], "right") - 1
        ]
        prefixes = np.where(
            model.adds_prefix
            & ~np.isin(first_ids, [*model.byte_ids, model.unknown_id]),
            " ",
            "",
        )
        texts = [
            str(data[start:stop], "utf-8", "replace").removeprefix(prefix)
            for (start, stop), prefix in zip(pairwise(bounds), prefixes)
        ]
        return pa.array(
            texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False)
        )

    def _normalised(self, text: str) -> str:
        if self.model.trims_spaces:
            text = re.sub("  +", " ", text).strip(" ")
        return (" " + text if text and self.model.adds_prefix else text).replace(
            SPACE_SIGN, " "
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """The ids of distinct words. Those of one length are searched together."""
        data, bounds = flatten_bytes(words)
        points, bounds = data.view(np.uint32), bounds // 4
        lengths = np.diff(bounds)
        by_length = np.argsort(lengths)
        ending = np.empty(len(points), np.int32)
        for start, stop in pairwise(run_offsets(lengths[by_length])):
            length = lengths[by_length[start]]
            starts = bounds[by_length[start:stop]]
            for some in np.array_split(
                starts, min(len(starts), 1 + len(starts) * length // LATTICE_CELLS)
            ):
                places = some + np.arange(length)[:, None]
                ending[places] = self._best_paths(points[places])

        counts = (ending != NO_PIECE).astype(np.int64)
        spelled = (ending == self.model.unknown_id) & (len(self.model.byte_ids) > 0)
        spellings = [chr(point).encode() for point in points[spelled].tolist()]
        counts[spelled] = list(map(len, spellings))
        ids = np.repeat(ending, counts)
        ids[np.repeat(spelled, counts)] = self.model.byte_ids[
            np.frombuffer(b"".join(spellings), np.uint8)
        ]
        return to_list_array(ids, offsets_from_lengths(counts)[bounds])

    def _best_paths(self, points: np.ndarray) -> np.ndarray:
        """For words in columns, the piece of the best path that ends at each character, if one does."""
        model, (length, count) = self.model, points.shape
        words = np.arange(count)
        points = points.astype(np.uint64) + 1
        substrings = np.zeros((length, count), np.uint64)
        best = np.zeros((length + 1, count))
        backpointers = np.zeros((length + 1, count), np.int64)
        last_pieces = np.full((length + 1, count), NO_PIECE, np.int32)
        for end in range(1, length + 1):
            starts = slice(max(0, end - model.longest), end)
            substrings[starts] = (substrings[starts] + points[end - 1]) * np.uint64(
                HASH_BASE
            )
            pieces = self._pieces(substrings[starts])
            pieces[-1, pieces[-1] == NO_PIECE] = model.unknown_id
            totals = best[starts] + model.scores[pieces]
            if model.merge_scores is not None:
                arcs = np.flatnonzero(totals > -np.inf)
                apart = self._stay_apart(
                    last_pieces[starts].take(arcs), pieces.take(arcs)
                )
                totals.put(arcs[~apart], -np.inf)
            choices = totals.argmax(axis=0)
            best[end], last_pieces[end] = totals[choices, words], pieces[choices, words]
            backpointers[end] = starts.start + choices

        chosen = np.full_like(last_pieces, NO_PIECE)
        ends = np.full(count, length)
        while ends.any():
            chosen[ends, words] = last_pieces[ends, words]
            ends = backpointers[ends, words]
        return chosen[1:]

    def _pieces(self, hashes: np.ndarray) -> np.ndarray:
        """The piece with each hash. A filter spares most substrings the search among the sorted keys."""
        model = self.model
        pieces = np.full(hashes.shape, NO_PIECE, np.int32)
        likely = np.flatnonzero(model.key_filter[key_slots(hashes)])
        sought = hashes.take(likely)
        places = model.keys.searchsorted(sought)
        pieces.put(
            likely,
            np.where(model.keys[places] == sought, model.key_ids[places], NO_PIECE),
        )
        return pieces

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging would leave each pair of pieces as it is. Recent answers are remembered."""
        size = len(self.model.scores)
        pairs = (left.astype(np.int64) + 1) * size + right
        slots = pairs % PAIR_CACHE_SIZE
        verdicts = self._known_verdicts[slots]
        new = np.flatnonzero(self._known_pairs[slots] != pairs)
        if len(new):
            pairs, repeats = np.unique(pairs[new], return_inverse=True)
            found = self._replay_merges(pairs // size - 1, pairs % size)
            slots = pairs % PAIR_CACHE_SIZE
            verdicts[new], self._known_pairs[slots], self._known_verdicts[slots] = (
                found[repeats],
                pairs,
                found,
            )
        return verdicts

    def _replay_merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge both sides step by step; a pair fails if a merge across its border ever comes first."""
        model = self.model
        apart = np.ones(len(left), bool)
        left_steps, right_steps = np.zeros((2, len(left)), np.int64)
        pairs = np.arange(len(left))
        while len(pairs):
            at_left = (left[pairs], left_steps[pairs])
            at_right = (right[pairs], right_steps[pairs])
            before = model.last_parts[at_left]
            after = model.first_parts[at_right]
            joined = self._pieces(
                model.hashes[before] * model.hash_shifts[after] + model.hashes[after]
            )
            across = np.where(
                (before == NO_PIECE) | (after == NO_PIECE),
                -np.inf,
                model.scores[joined],
            )
            on_left = model.merge_scores[at_left]
            on_right = model.merge_scores[at_right]
            apart[pairs] = (across <= on_left) | (across < on_right)
            left_steps[pairs] += on_left >= on_right
            right_steps[pairs] += on_left < on_right
            pairs = pairs[apart[pairs] & (np.maximum(on_left, on_right) > -np.inf)]
        return apart
