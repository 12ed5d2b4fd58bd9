"""Pack documents into fixed-length training sequences using best-fit bin packing with conflicts."""

from __future__ import annotations

import bisect
import itertools
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from millrace.llm.spread import num_partitions_for, stored

# Target number of pieces per shard. A shard leaves about one sequence in a thousand half empty.
SHARD_PIECES = 4096
# A shard whose fill ratio is below this threshold is worth repacking.
TARGET_FILL_RATIO = 0.99
PACKING_COLUMNS = ("n_tokens", "source", "cluster")


def pack_sequences(
    docs: DataFrame,
    n_tokens: Column,
    source: Column,
    cluster: Column,
    capacity: int = 2048,
    max_per_source: int = 4,
    shard_pieces: int = SHARD_PIECES,
    repacks: int = 0,
) -> DataFrame:
    """Pack all tokens of every ``doc_id`` into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split. The most constrained pieces are placed first, each in the
    fullest sequence that has room for it, no piece from its duplicate ``cluster`` and fewer than ``max_per_source``
    pieces from its ``source``. Pieces are hash-partitioned into shards, so a large source or cluster is spread across
    all of them. An underfilled shard is repacked up to ``repacks`` times.

    Returns one row per piece: ``doc_id``, ``source``, ``cluster``, ``token_start`` (its offset in the document),
    ``n_tokens``, ``sequence_id`` and ``sequence_offset``. A null source or cluster never conflicts. Documents with a
    null or non-positive length produce no pieces. Duplicate rows are each packed, and ties are broken
    by id. Other columns are ignored.
    """
    if capacity < 1 or max_per_source < 1:
        raise ValueError("capacity and per_source must be at least 1")
    doc_lengths = docs.select(
        "doc_id",
        source.alias("source"),
        cluster.alias("cluster"),
        n_tokens.cast("long").alias("total"),
    )
    starts = when(col("total") > 0, sequence(lit(0), col("total") - 1, lit(capacity)))
    length = least(col("total") - col("token_start"), lit(capacity))
    pieces = stored(
        doc_lengths.withColumn("token_start", explode(starts))
        .withColumn("n_tokens", length)
        .drop("total")
    )
    num_shards = num_partitions_for(pieces.count(), shard_pieces)

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [
                (name, "ascending")
                for name in ("doc_id", "token_start", *PACKING_COLUMNS)
            ]
        )
        order, bin_ids, offsets = find_best_packing(
            *(table[name].to_pylist() for name in PACKING_COLUMNS),
            capacity,
            max_per_source,
            repacks,
        )
        table = table.take(order)
        shard_id = table["shard"][0].as_py()
        packed = table.append_column(
            "sequence_id", [[bin_id * num_shards + shard_id for bin_id in bin_ids]]
        )
        return packed.append_column("sequence_offset", [offsets]).drop_columns("shard")

    sharded = pieces.withColumn(
        "shard", pmod(xxhash64(*pieces.columns), lit(num_shards))
    )
    return sharded.groupBy("shard").applyInArrow(
        pack_shard, f"{pieces.schema.toDDL()}, sequence_id long, sequence_offset long"
    )


@dataclass
class Bin:
    """A sequence being packed. Its bitmasks mark the sources and clusters that have reached their limit."""

    full_sources: int = 0
    clusters: int = 0
    pieces_by_source: Counter = field(default_factory=Counter)


def find_best_packing(
    lengths: Sequence[int],
    sources: Sequence,
    clusters: Sequence,
    capacity: int,
    max_per_source: int,
    repacks: int,
) -> tuple[list[int], Sequence[int], Sequence[int]]:
    """Return the ordered piece indices, bin ids and offsets of the attempt that used the fewest bins.

    Pieces that conflicts pushed beyond the lower bound on the bin count are placed first in the next attempt.
    """
    order, attempts = (
        order_by_difficulty(lengths, sources, clusters, capacity, max_per_source),
        [],
    )
    min_bins = sum(lengths) / capacity
    for _ in range(1 + repacks):
        ordered = (
            [values[index] for index in order]
            for values in (lengths, sources, clusters)
        )
        bin_ids, offsets = zip(*best_fit(*ordered, capacity, max_per_source))
        attempts.append((order, bin_ids, offsets))
        overflow = {
            index for index, bin_id in zip(order, bin_ids) if bin_id >= min_bins
        }
        if not overflow or min_bins >= TARGET_FILL_RATIO * (max(bin_ids) + 1):
            break
        order = sorted(order, key=overflow.__contains__, reverse=True)
    return min(attempts, key=lambda attempt: max(attempt[1]))


def order_by_difficulty(
    lengths: Sequence[int],
    sources: Sequence,
    clusters: Sequence,
    capacity: int,
    max_per_source: int,
) -> list[int]:
    """Return the piece indices in descending order of packing difficulty.

    Difficulty is the fraction of a bin that a piece fills plus the fraction of all bins its source or cluster needs.
    Sorted by length alone, the short pieces of a large source would come last, when the bins are already full.
    """
    source_counts, cluster_counts = (
        Counter(value for value in values if value is not None)
        for values in (sources, clusters)
    )
    min_bins = sum(lengths) / capacity

    def score_difficulty(index: int) -> float:
        required_bins = max(
            source_counts[sources[index]] / max_per_source,
            cluster_counts[clusters[index]],
        )
        return lengths[index] / capacity + required_bins / min_bins

    return sorted(range(len(lengths)), key=score_difficulty, reverse=True)


def best_fit(
    lengths: Sequence[int],
    sources: Sequence,
    clusters: Sequence,
    capacity: int,
    max_per_source: int,
) -> Iterator[tuple[int, int]]:
    """Place each piece in the fullest compatible bin, yielding the bin id and the piece's offset in it."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for length, source_bit, cluster_bit in zip(
        lengths,
        _assign_conflict_bits(sources, max_per_source),
        _assign_conflict_bits(clusters, 1),
    ):
        for index in range(bisect.bisect_left(open_bins, (length, 0)), len(open_bins)):
            candidate = bins[open_bins[index][1]]
            if not (
                candidate.full_sources & source_bit or candidate.clusters & cluster_bit
            ):
                free_space, bin_id = open_bins.pop(index)
                break
        else:
            free_space, bin_id = capacity, len(bins)
            bins.append(Bin())

        target_bin = bins[bin_id]
        target_bin.clusters |= cluster_bit
        target_bin.pieces_by_source[source_bit] += 1
        if target_bin.pieces_by_source[source_bit] == max_per_source:
            target_bin.full_sources |= source_bit
        if free_space > length:
            bisect.insort(open_bins, (free_space - length, bin_id))
        yield bin_id, capacity - free_space


def _assign_conflict_bits(values: Sequence, max_per_bin: int) -> list[int]:
    """Assign a unique bit to each non-null value that occurs more than ``max_per_bin`` times, and 0 to the rest."""
    positions = itertools.count()
    bits = {
        value: 1 << next(positions)
        for value, n in Counter(values).items()
        if n > max_per_bin and value is not None
    }
    return [bits.get(value, 0) for value in values]
