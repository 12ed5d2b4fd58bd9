"""Parse a SentencePiece model file into lookup tables for encoding and decoding."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np

from millrace.llm.arrays import flatten_code_points

# Protobuf field numbers and enum values of the SentencePiece model format.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
TEXT, SCORE, KIND = 1, 2, 3
MODEL_TYPE, SPACE_AS_SUFFIX = 3, 24
CHARACTER_MAP, ADD_PREFIX, TRIM_SPACES, ESCAPE_SPACES = 2, 3, 4, 5
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
# The whitespace marker, the unknown piece's surface form, and its penalty relative to the lowest score.
SPACE_SIGN, UNKNOWN_TEXT, UNKNOWN_PENALTY = "▁", " ⁇ ", 10.0

# Sentinel for a missing piece. Tables indexed by piece id have an extra trailing entry for it.
NO_PIECE = -1
HASH_BASE = 0x9E3779B97F4A7C15
FILTER_BITS = 20


class PieceModel(NamedTuple):
    """A vocabulary stored as arrays, all indexed by piece id except the ``keys``, the filters and ``byte_ids``.

    A BPE model also records the merges that build each piece from its characters: the score of each merge step, and
    the first and last sub-piece before that step. For a unigram model these three fields are None.
    """

    keys: np.ndarray
    key_ids: np.ndarray
    key_filter: np.ndarray
    pair_filter: np.ndarray
    hashes: np.ndarray
    hash_shifts: np.ndarray
    scores: np.ndarray
    merge_scores: np.ndarray | None
    first_parts: np.ndarray | None
    last_parts: np.ndarray | None
    surfaces: list[bytes]
    byte_ids: np.ndarray
    unknown_id: int
    longest: int
    adds_prefix: bool
    trims_spaces: bool


def load_piece_model(path: str) -> PieceModel:
    """Read a unigram or BPE model. One that rewrites characters or has user-defined pieces raises ``ValueError``."""
    fields = list(_fields(Path(path).read_bytes()))
    entries = [
        dict(_fields(value)) for field_number, value in fields if field_number == PIECES
    ]
    trainer, normalizer = (
        dict(
            _fields(
                b"".join(
                    value
                    for field_number, value in fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (TRAINER, NORMALIZER)
    )
    kinds = [entry.get(KIND, NORMAL) for entry in entries]
    model_type = trainer.get(MODEL_TYPE, UNIGRAM)
    has_unsupported_options = (
        normalizer.get(CHARACTER_MAP)
        or trainer.get(SPACE_AS_SUFFIX)
        or not normalizer.get(ESCAPE_SPACES, 1)
    )
    if (
        has_unsupported_options
        or model_type not in (UNIGRAM, BPE)
        or not set(kinds) <= {NORMAL, UNKNOWN, CONTROL, BYTE}
    ):
        raise ValueError(f"{path} is not a plain unigram or BPE model")

    texts = [entry[TEXT].decode().replace(SPACE_SIGN, " ") for entry in entries]
    vocab = {
        text: piece_id
        for piece_id, text in enumerate(texts)
        if kinds[piece_id] == NORMAL
    }
    scores = np.array(
        [
            *(struct.unpack("<f", entry.get(SCORE, bytes(4)))[0] for entry in entries),
            -np.inf,
        ]
    )
    scores[kinds.index(UNKNOWN)] = scores[:-1].min() - UNKNOWN_PENALTY
    hashes = np.array([*map(_hash_text, texts), 0], np.uint64)
    key_ids = np.array(sorted(vocab.values(), key=hashes.__getitem__), np.int32)
    key_filter, pair_filter = np.zeros((2, 1 << FILTER_BITS), bool)
    key_filter[key_slots(hashes[key_ids])] = True
    code_points, offsets = flatten_code_points(list(vocab))
    pair_filter[np.delete(pair_slots(code_points), offsets[1:-1] - 1)] = True
    surfaces = list(map(_surface_bytes, texts, kinds))
    byte_ids = sorted(
        (piece_id for piece_id, kind in enumerate(kinds) if kind == BYTE),
        key=surfaces.__getitem__,
    )
    merge_scores, first_parts, last_parts = (
        _merge_steps(vocab, scores) if model_type == BPE else (None, None, None)
    )
    return PieceModel(
        keys=np.append(hashes[key_ids], ~np.uint64(0)),
        key_ids=np.append(key_ids, np.int32(NO_PIECE)),
        key_filter=key_filter,
        pair_filter=pair_filter,
        hashes=hashes,
        hash_shifts=np.array(
            [pow(HASH_BASE, len(text), 1 << 64) for text in (*texts, "")], np.uint64
        ),
        scores=scores,
        merge_scores=merge_scores,
        first_parts=first_parts,
        last_parts=last_parts,
        surfaces=surfaces,
        byte_ids=np.array(byte_ids, np.int32),
        unknown_id=kinds.index(UNKNOWN),
        longest=max(map(len, vocab)),
        adds_prefix=bool(normalizer.get(ADD_PREFIX, 1)),
        trims_spaces=bool(normalizer.get(TRIM_SPACES, 1)),
    )


def key_slots(hashes: np.ndarray) -> np.ndarray:
    """Return the ``key_filter`` index of each hash, used to check whether a substring may be a piece."""
    return (hashes >> (64 - FILTER_BITS)).view(np.int64)


def pair_slots(code_points: np.ndarray) -> np.ndarray:
    """Return the ``pair_filter`` index of each character bigram, used to check whether it may occur in a piece."""
    return (code_points[:-1] * np.uint32(0x110001) + code_points[1:]) * np.uint32(
        0x9E3779B1
    ) >> (32 - FILTER_BITS)


def _hash_text(text: str) -> int:
    value = 0
    for character in text:
        value = (value + ord(character) + 1) * HASH_BASE % (1 << 64)
    return value


def _surface_bytes(text: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(text.strip("<>"), 16)])
    return {NORMAL: text, UNKNOWN: UNKNOWN_TEXT, CONTROL: ""}[kind].encode()


def _merge_steps(
    vocab: dict[str, int], scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replay the BPE merges within each piece. Unreachable pieces get -inf in ``scores`` and are never selected."""
    shape = len(scores), max(map(len, vocab))
    merge_scores = np.full(shape, -np.inf, np.float32)
    first_parts, last_parts = np.full((2, *shape), NO_PIECE, np.int32)
    score_by_text = {text: float(scores[piece_id]) for text, piece_id in vocab.items()}
    for text, piece_id in vocab.items():
        parts = list(text)
        for step in range(len(text)):
            first_parts[piece_id, step], last_parts[piece_id, step] = (
                vocab.get(parts[index], NO_PIECE) for index in (0, -1)
            )
            if pair_scores := [
                score_by_text.get(left + right, -np.inf)
                for left, right in pairwise(parts)
            ]:
                index = pair_scores.index(max(pair_scores))
                merge_scores[piece_id, step] = pair_scores[index]
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
                if pair_scores[index] == -np.inf:
                    scores[piece_id] = -np.inf
    return merge_scores, first_parts, last_parts


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        start = position
        while message[position] & 0x80:
            position += 1
        position += 1
        return sum(
            (byte & 0x7F) << 7 * index
            for index, byte in enumerate(message[start:position])
        )

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else 4 if wire_type == 5 else 8
            position += size
            yield field_number, message[position - size : position]
