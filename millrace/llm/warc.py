"""Read and write Zstandard-compressed WARC web archives on the executors.

A ``.warc.zst`` file starts with a skippable frame containing a compression dictionary. Each record is a separate
frame, which allows random access by offset. The dictionary makes up for the poor compression of small frames.
"""

from __future__ import annotations

import hashlib
import itertools
import struct
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.folder import Folder
from millrace.llm.arrays import slice_batches
from millrace.llm.spread import Materializer, stored, join_group_stats
from millrace.sinks.scratch import scratch_tables

# The dictionary frame's magic number and the revisit profile URI are defined by the WARC specifications.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
FRAME_HEADER, FRAME_HEADER_BYTES = "<II", 8
BLANK_LINE = b"\r\n\r\n"
# Characters allowed in a URI without percent-encoding.
URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
DEFAULT_URL = "about:blank"

ARCHIVE_BYTES = 32 << 20
DICTIONARY_BYTES = 110 << 10
# Approximate size of a dictionary's training data, sampled evenly across its archive.
TRAINING_BYTES = 4 << 20
READ_BYTES = 1 << 13

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per ``(page_id, url, html)`` row to archives in the new or empty directory ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is written as a
    response and the rest as revisits of it. Each archive holds about ``archive_bytes`` before compression. Files are
    written atomically, and task retries are idempotent. Returns one row per ``archive`` with its record count and sizes.

    Null ``html`` becomes an empty payload. A null or empty ``url`` becomes ``about:blank``, and invalid URI characters
    are percent-encoded. Duplicate rows each get a record; a page without an ID is always a response. Other columns are
    ignored. ``captured_at`` defaults to the current time.
    """
    folder = Folder(pages.sparkSession, path).make()
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    output_dir = folder.qualified_path
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path_prefix = f"{output_dir}/part-{TaskContext.get().partitionId():06d}"
        rows = (
            page
            for batch in slice_batches(batches, "payload")
            for page in batch.to_pylist()
        )
        for index, records in enumerate(
            _chunk_records(
                (_serialize_record(page, date) for page in rows), archive_bytes
            )
        ):
            archive = f"{path_prefix}-{index:04d}.warc.zst"
            sizes = {
                "raw_bytes": sum(map(len, records)),
                "stored_bytes": _write_archive(archive, records),
            }
            yield pa.RecordBatch.from_pylist(
                [{"archive": archive, "n_records": len(records), **sizes}]
            )

    payloads = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("digest", sha2("payload", 256))
    with scratch_tables(pages.sparkSession) as materialize:
        joined = payloads.join(
            _find_revisits(payloads, min_revisit_bytes, materialize),
            ["page_id", "digest"],
            "left",
        )
        ordered = joined.sortWithinPartitions("page_id", "digest", "url")
        return stored(
            ordered.mapInArrow(
                write_partition,
                "archive string, n_records long, raw_bytes long, stored_bytes long",
            )
        )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the records that ``write_archives`` wrote to ``path``, each with its ``archive`` and frame ``offset``.

    A revisit has a null payload and the original page ID in ``refers_to``. A corrupt or truncated archive fails the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_uri, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                frames, name = _read_frames(memoryview(content.as_buffer())), unquote(
                    archive_uri
                )
                rows = (
                    {"archive": name, "offset": offset, **_parse_record(record)}
                    for offset, record in frames
                )
                while chunk := list(itertools.islice(rows, 512)):
                    yield pa.RecordBatch.from_pylist(chunk, RECORD_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(path)
    )
    return files.select("path", "content").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def with_payload_sizes(records: DataFrame) -> DataFrame:
    """Replace ``payload`` with its size, ``payload_bytes``. A revisit gets the size of its original response."""
    with_sizes = stored(
        records.withColumn("own_bytes", length("payload").cast("long")).drop("payload")
    )
    stats = with_sizes.groupBy("payload_digest").agg(
        F.max("own_bytes").alias("payload_bytes"), count("*").alias("copies")
    )
    return join_group_stats(with_sizes, stored(stats), "payload_digest", "copies").drop(
        "own_bytes", "copies"
    )


def _find_revisits(
    payloads: DataFrame, min_bytes: int, materialize: Materializer
) -> DataFrame:
    """Return pages with a duplicate payload, each with the ID and URL of its ``original``. Payloads are not shuffled."""
    eligible = payloads.where(
        col("page_id").isNotNull() & (length("payload") >= min_bytes)
    )
    digests = materialize(eligible.select("page_id", "url", "digest"))
    originals = digests.groupBy("digest").agg(
        F.min(F.struct("page_id", "url")).alias("original"), count("*").alias("n")
    )
    duplicates = join_group_stats(
        digests, materialize(originals.where("n > 1")), "digest", "n"
    )
    return materialize(
        duplicates.where("page_id > original.page_id")
        .select("page_id", "digest", "original")
        .distinct()
    )


def _serialize_record(page: Mapping, date: str) -> bytes:
    payload = page["payload"]
    digest = page["digest"]
    original = page["original"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1", header.encode(), BLANK_LINE, block, BLANK_LINE])


def _target_uri(page: Mapping) -> str:
    return quote(page["url"] or DEFAULT_URL, URI_SAFE_CHARS)


def _record_id(page: Mapping, digest: str, date: str) -> str:
    """Return a deterministic record ID, so a revisit in any task can derive the ID of its original."""
    capture_key = f"{page['url']} {page['page_id']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"


def _chunk_records(
    records: Iterable[bytes], target_bytes: int
) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for record in records:
        chunk.append(record)
        size += len(record)
        if size >= target_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """Train a compression dictionary on ``records``, splitting them because the trainer needs many samples."""
    total_bytes = sum(map(len, records))
    sample_bytes = min(total_bytes // 16, READ_BYTES)
    samples = [
        record[i : i + sample_bytes]
        for record in records
        for i in range(0, len(record), sample_bytes)
    ]
    size = min(max(total_bytes // 100, 1024), DICTIONARY_BYTES)
    return zstandard.train_dictionary(
        size, samples[:: 1 + total_bytes // TRAINING_BYTES], k=256, d=8, split_point=1.0
    )


def _write_archive(location: str, records: list[bytes]) -> int:
    """Write an archive to a hidden temporary file, rename it into place, and return its size in bytes."""
    dictionary = _train_dictionary(records)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    compressed_dict = zstandard.compress(dictionary.as_bytes())
    fs, path = FileSystem.from_uri(quote(location, "/:@"))
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None, buffer_size=1 << 20) as out:
        size = out.write(
            struct.pack(FRAME_HEADER, DICTIONARY_FRAME_MAGIC, len(compressed_dict))
            + compressed_dict
        )
        size += sum(out.write(compressor.compress(record)) for record in records)
    fs.move(temp_path, path)
    return size


def _read_frames(archive: memoryview) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each frame after the dictionary."""
    magic, size = struct.unpack_from(FRAME_HEADER, archive)
    if magic != DICTIONARY_FRAME_MAGIC:
        raise ValueError("the archive does not start with a dictionary")
    position = FRAME_HEADER_BYTES + size
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[FRAME_HEADER_BYTES:position])
    )
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while position < len(archive):
        frame = decompressor.decompressobj()
        offset = position
        parts = []
        while not frame.eof:
            if not (chunk := archive[position : position + READ_BYTES]):
                raise ValueError(f"the archive ends inside the record at {offset}")
            parts.append(frame.decompress(chunk))
            position += len(chunk) - len(frame.unused_data)
        yield offset, b"".join(parts)


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[: int(fields["Content-Length"])].partition(BLANK_LINE)[2]
        if hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} does not match its digest"
            )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "payload_digest": digest,
        "payload": payload,
    }
