"""Tests for WARC round trips and file compatibility with an independent reader."""

from __future__ import annotations

import hashlib
import random
import re
import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from millrace.llm import jobs
from millrace.llm.warc import read_archives, with_payload_sizes, write_archives
from millrace.plans.catalog import get_expected_sql
from tests.comparing import assert_matches_sql, create_df, sort_rows, rows_of
from tests.llm.corpus import with_conflicting_columns, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic page content that mimics the boundary between two WARC records.
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"


def archives(directory: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in directory.iterdir()}


def test_round_trips_edge_case_pages_and_deduplicates_payloads(spark, tmp_path):
    large_html = generate_text(random.Random(0), 500_000)
    threshold_html = "é" * 50
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "a\r\nb: ü", FAKE_WARC_HEADER),
        (4, "u", "x" * 99),
        (5, "u", "x" * 99),
    ]
    pages += [
        (7, "u", threshold_html),
        (-6, "v", threshold_html),
        (7, "u", threshold_html),
        (None, "u", threshold_html),
        (8, "u", large_html),
        (9, "w", large_html),
    ]
    original_ids = {7: -6, 9: 8}
    output_dir = str(tmp_path / "with space")
    write_archives(
        with_conflicting_columns(create_df(spark, pages, PAGES_SCHEMA)).repartition(3),
        output_dir,
        archive_bytes=1500,
    )

    records = read_archives(spark, output_dir)
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    expected_payloads = sort_rows(
        (page_id, None if page_id in original_ids else payload)
        for page_id, payload in payloads
    )
    assert rows_of(records.select("page_id", "payload")) == expected_payloads
    assert rows_of(records.filter("page_id IN (1, 3)").select("url")) == [
        ("a%0D%0Ab:%20%C3%BC",),
        ("about:blank",),
    ]
    assert rows_of(
        with_payload_sizes(records).select(
            "page_id", "payload_bytes", "payload_digest", "refers_to"
        )
    ) == (
        sort_rows(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                original_ids.get(page_id),
            )
            for page_id, payload in payloads
        )
    )


def test_embedded_dictionary_supports_offset_reads_and_improves_compression(
    spark, medium_source, tmp_path
):
    assert_matches_sql(
        jobs.warc_round_trip(spark, medium_source, str(tmp_path)),
        medium_source,
        get_expected_sql(jobs.warc_round_trip),
    )
    (content,) = archives(tmp_path).values()
    magic, size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    decompressor = zstandard.ZstdDecompressor(dictionary)
    records = [
        decompressor.decompress(content[offset:])
        for offset, in rows_of(read_archives(spark, str(tmp_path)).select("offset"))
    ]
    assert magic == 0x184D2A5D
    assert (
        zstandard.get_frame_parameters(content[8 + size :]).dict_id
        == dictionary.dict_id()
        != 0
    )
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        for record in records
    )
    assert len(content) < 0.85 * sum(
        len(zstandard.compress(record)) for record in records
    )


def test_revisit_record_refers_to_response_and_output_is_deterministic(spark, tmp_path):
    pages = create_df(
        spark,
        [(1, "http://a.example", "x" * 200), (2, "http://b.example", "x" * 200)],
        PAGES_SCHEMA,
    ).coalesce(1)
    for name in ("first", "second"):
        write_archives(pages, str(tmp_path / name), datetime(2024, 1, 1, tzinfo=UTC))
    assert archives(tmp_path / "first") == archives(tmp_path / "second")
    (content,) = archives(tmp_path / "first").values()
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(content[8:]))
    text = (
        zstandard.ZstdDecompressor(dictionary)
        .stream_reader(content, read_across_frames=True)
        .read()
        .decode()
    )
    assert (
        re.findall("WARC-Refers-To: (.*)", text)
        == re.findall("WARC-Record-ID: (.*)", text)[:1]
    )
    with pytest.raises(FileExistsError):
        write_archives(pages, str(tmp_path / "first"))


def test_reading_truncated_archive_raises(spark, tmp_path):
    write_archives(create_df(spark, [(1, "u", "page")], PAGES_SCHEMA), str(tmp_path))
    (path,) = tmp_path.iterdir()
    path.write_bytes(path.read_bytes()[:-5])
    with pytest.raises(PythonException, match="ends inside"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_table_writes_no_archives(spark, tmp_path):
    assert write_archives(create_df(spark, [], PAGES_SCHEMA), str(tmp_path)).isEmpty()
    assert with_payload_sizes(read_archives(spark, str(tmp_path))).isEmpty()
