"""Tests for SentencePiece encoding and decoding against the SentencePiece library."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from millrace.llm import jobs
from millrace.llm.piece_model import load_piece_model
from millrace.llm.pieces import PieceCodec, decode_ids, encode_texts
from millrace.sources.tables import read_table
from tests.comparing import create_df, sort_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    create_documents_df,
)

# Serialized protobuf fields that override a model's settings when appended to its file.
AS_UNIGRAM = b"\x12\x02\x18\x01"
TRIMMING_SPACES = b"\x1a\x02\x20\x01"
AS_WORD_MODEL = b"\x12\x02\x18\x03"


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def hard_texts(library):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(library.get_piece_size())
    ]
    concatenated_pieces = ("".join(rng.choices(pieces, k=12)) for _ in range(1500))
    tie_break_texts = ("".join(rng.choices(" ab-=*.e", k=50)) for _ in range(1500))
    return [
        *filter(None, EDGE_CASE_TEXTS),
        "",
        " " * 70,
        "=" * 301,
        "a▁b",
        "𠀀𠀀 \U0010ffff",
        *concatenated_pieces,
        *tie_break_texts,
    ]


def write_model_variant(model_file, tmp_path, overrides):
    path = tmp_path / "variant.model"
    path.write_bytes(Path(model_file).read_bytes() + overrides)
    return str(path)


@pytest.mark.parametrize("settings", [b"", TRIMMING_SPACES])
def test_bpe_encoding_matches_sentencepiece(model_file, tmp_path, hard_texts, settings):
    path = write_model_variant(model_file, tmp_path, settings)
    encoded = PieceCodec(load_piece_model(path)).encode(pa.array(hard_texts))
    assert encoded.to_pylist() == SentencePieceProcessor(model_file=path).encode(
        hard_texts, num_threads=1
    )


def test_unigram_encoding_finds_highest_scoring_segmentation(
    model_file, tmp_path, library
):
    def compute_best_score(text):
        splits = (
            (library.piece_to_id(text[:end]), text[end:])
            for end in range(1, len(text) + 1)
        )
        return max(
            (
                library.get_score(piece_id) + compute_best_score(suffix)
                for piece_id, suffix in splits
                if piece_id
            ),
            default=0,
        )

    rng = random.Random(1)
    texts = ["".join(rng.choices("aeinrst", k=rng.randint(1, 10))) for _ in range(300)]
    encoded = PieceCodec(
        load_piece_model(write_model_variant(model_file, tmp_path, AS_UNIGRAM))
    ).encode(pa.array(texts))
    assert [sum(map(library.get_score, ids)) for ids in encoded.to_pylist()] == [
        compute_best_score(f"▁{text}") for text in texts
    ]


def test_rejects_unsupported_model_type(model_file, tmp_path):
    with pytest.raises(ValueError, match="unigram or BPE"):
        load_piece_model(write_model_variant(model_file, tmp_path, AS_WORD_MODEL))


def test_encodes_and_decodes_edge_case_rows(spark, model_file, library):
    model = load_piece_model(model_file)
    rows = [*enumerate([*EDGE_CASE_TEXTS, "a▁b"]), (4, "one"), (None, "no id")]
    encoded_df = encode_texts(
        with_conflicting_columns(create_documents_df(spark, rows)), model
    )
    assert rows_of(encoded_df) == sort_rows(
        (
            (doc_id, None, None, None)
            if text is None
            else (doc_id, ids := library.encode(text), len(ids), "▁" not in text)
        )
        for doc_id, text in rows
    )
    assert rows_of(
        decode_ids(with_conflicting_columns(encoded_df), model)
    ) == sort_rows((doc_id, text and text.replace("▁", " ")) for doc_id, text in rows)
    assert encode_texts(create_documents_df(spark, []), model).isEmpty()


def test_decodes_special_and_invalid_token_ids(spark, model_file, library):
    id_lists = [
        [1, 264, 2],
        [0, 264],
        [35, 264],
        [229, 264],
        [1],
        [264, None, -1, 32_000],
    ]
    decoded_df = decode_ids(
        create_df(spark, enumerate(id_lists), "doc_id long, ids array<int>"),
        load_piece_model(model_file),
    )
    assert rows_of(decoded_df) == list(
        enumerate(library.decode([*id_lists[:-1], [264, 0, 0, 0]]))
    )


def test_job_matches_sentencepiece_on_all_documents(spark, medium_source, library):
    docs = rows_of(
        read_table(spark, medium_source, "documents").select("doc_id", "text")
    )
    encoded_df = jobs.sentencepiece_ids(spark, medium_source).select(
        "doc_id", "ids", "round_trip"
    )
    assert rows_of(encoded_df) == [
        (doc_id, library.encode(text), True) for doc_id, text in docs
    ]
