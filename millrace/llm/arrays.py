"""Conversions between Arrow batches and flat numpy arrays inside a task.

Variable-length rows are stored as one flat array plus ``offsets``: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Limits on the text that a task processes at once. Intermediate arrays are tens of times larger.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 16


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive rows with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row. Empty rows sum to zero."""
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows])
    return sums


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``max_bytes`` in ``column``. Oversized values are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = (
            offsets_from_lengths(sizes)[:-1] // max_bytes
            + np.arange(len(batch)) // SLICE_ROWS
        )
        for start, stop in pairwise(run_offsets(slice_ids)):
            yield batch.slice(start, stop - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` so that no key spans multiple batches. Each key's group must be small."""
    pending = None
    for batch in filter(len, batches):
        batch = pa.concat_batches([pending, batch]) if pending else batch
        last_group_start = run_offsets(batch[key].to_numpy())[-2]
        pending = batch.slice(last_group_start)
        if last_group_start:
            yield batch.slice(0, last_group_start)
    if pending:
        yield pending


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten string or binary values into bytes and offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Flatten strings into code points and offsets."""
    return np.frombuffer(
        "".join(texts).encode("utf-32-le"), np.uint32
    ), offsets_from_lengths([len(text) for text in texts])


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the rows of a flat array as Arrow binary values without copying the data."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert the rows of a flat array to Arrow lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique hashes and the inverse indices that map each input hash to them.

    Sorting the leading bits packed together with the positions is much faster than an argsort, and leaves almost
    no work for the exact sort that follows.
    """
    position_bits = len(hashes).bit_length()
    deltas = hashes - hashes.min()
    prefixes = deltas >> max(int(deltas.max()).bit_length() + position_bits - 64, 0)
    order = np.sort(
        prefixes << position_bits | np.arange(len(hashes), dtype=np.uint64)
    ).view(np.int64)
    order &= (1 << position_bits) - 1
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    is_first = np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
    inverse = np.empty(len(hashes), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_hashes[is_first], inverse


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode rows of non-negative integers as varints (seven bits per byte), so small values use fewer bytes."""
    values, widths = values.astype(np.uint64), np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    byte_offsets = offsets_from_lengths(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1].copy()
    while len(values):
        has_more = values > 0x7F
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        if not has_more.all():
            values = values[has_more]
            positions = positions[has_more]
        values >>= 7
        positions += 1
    return to_binary_array(data, byte_offsets[offsets]).cast(pa.binary())


def decode_varints(
    encoded: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_varints`` into unsigned integers and row offsets."""
    data, offsets = flatten_bytes(encoded)
    end_positions = np.flatnonzero(data < 0x80)
    values = data[end_positions].astype(np.uint64)
    widths = np.diff(end_positions, prepend=-1).astype(np.uint8)
    for step in range(1, widths.max(initial=0)):
        incomplete = (
            slice(None) if widths.min() > step else np.flatnonzero(widths > step)
        )
        values[incomplete] = (
            values[incomplete] << 7 | data[end_positions[incomplete] - step] & 0x7F
        )
    return values, np.searchsorted(end_positions, offsets)
