"""Vector operations for the cosine neighbour search. Each processes one cell of bounded size at a time."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from millrace.llm.arrays import offsets_from_lengths, run_offsets, rebatch_by_key
from millrace.llm.words import extend_ngram_hashes

# Target number of vectors per random-hyperplane LSH bucket.
BUCKET_VECTORS = 128
# Maximum probability that a pair at the threshold shares no bucket. Determines the number of hash tables.
MISS_CHANCE = 0.005
AUDIT_BATCH_SIZE = 1024
# Upper bound on the rounding error in a sum of angles, in radians.
ANGLE_TOLERANCE = 1e-5


def hyperplane_buckets(nodes: DataFrame, min_cosine: float, seed: int) -> DataFrame:
    """Return ``(hub, id)`` rows assigning each node to one bucket per random-hyperplane LSH table of its space."""
    collision_prob = 1 - math.acos(min_cosine) / math.pi

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for space, rows, vectors in _group_by_space(batches):
            n_planes = max(
                0, math.ceil(math.log2(rows["space_size"][0].as_py() / BUCKET_VECTORS))
            )
            table_miss_prob = max(1 - collision_prob**n_planes, MISS_CHANCE)
            for table_idx in range(
                math.ceil(math.log(MISS_CHANCE) / math.log(table_miss_prob))
            ):
                rng = np.random.default_rng([seed, table_idx, space % (1 << 64)])
                sign_bits = (
                    vectors @ rng.standard_normal((vectors.shape[1], n_planes)) > 0
                )
                bucket_ids = sign_bits @ (1 << np.arange(n_planes)) ^ rng.integers(
                    1 << 63
                )
                yield pa.record_batch({"hub": bucket_ids, "id": rows["id"]})

    return nodes.select("id", "space", "space_size", "vector").mapInArrow(
        assign_buckets, "hub long, id long"
    )


def propose_neighbours(cells: DataFrame, min_cosine: float) -> DataFrame:
    """For each ``id`` in a cell, return the top candidate neighbours (``other``) scoring above its ``worst`` entry.

    A pair's score (``merit``) is its cosine similarity, except that all links score above 1 in an arbitrary but
    deterministic order. A full neighbour list is therefore an unbiased sample of a node's links, and does not
    disconnect a dense cluster from an adjacent one.
    """

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "cell"):
            ids, worst_scores, capacity = (
                batch[name].to_numpy() for name in ("id", "worst", "capacity")
            )
            candidates = []
            for cell, vectors in _runs(batch, "cell"):
                scores = np.where(
                    _comparison_mask(batch[cell]), vectors @ vectors.T, -np.inf
                )
                rows, columns = np.nonzero(scores >= min_cosine)
                if len(rows):
                    unsigned_ids = ids[cell].view(np.uint64)
                    scores[rows, columns] = (
                        2
                        + extend_ngram_hashes(unsigned_ids[rows], unsigned_ids[columns])
                        / 2.0**64
                    )
                cutoffs = worst_scores[cell]
                if len(scores) > (top_k := capacity[cell].max()) + 1:
                    cutoffs = np.maximum(
                        cutoffs, np.partition(scores, -top_k - 1, axis=1)[:, -top_k - 1]
                    )
                rows, columns = np.nonzero(scores > cutoffs[:, None])
                candidates.append(
                    (ids[cell][rows], ids[cell][columns], scores[rows, columns])
                )
            yield pa.record_batch(
                list(map(np.concatenate, zip(*candidates))), ["id", "other", "merit"]
            )

    sorted_cells = _repartition_and_sort_by_cell(
        cells, "id", "tile", "two_tiles", "worst", "capacity"
    )
    return sorted_cells.mapInArrow(
        generate_candidates, "id long, other long, merit double"
    )


def count_links(cells: DataFrame, min_cosine: float) -> DataFrame:
    """Count each node's links within a cell, or only its cross-tile links if ``two_tiles`` is set.

    Returns one row per cell and linked ``id``, with the number of linked ``nodes`` and of the ``vectors`` they
    represent. ``other`` holds one linked neighbour. It is set for every ``lone`` node, and for one row per cell so
    that two connected tiles end up in the same component.
    """

    def count_cell_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "cell"):
            ids, copies, is_singleton = (
                np.asarray(batch[name]) for name in ("id", "copies", "lone")
            )
            for cell, vectors in _runs(batch, "cell"):
                adjacency = (vectors @ vectors.T >= min_cosine) & _comparison_mask(
                    batch[cell]
                )
                degrees = adjacency.sum(axis=1)
                emit_link = is_singleton[cell] | (
                    np.arange(len(degrees)) == degrees.argmax()
                )
                neighbour_ids = pa.array(
                    ids[cell][adjacency.argmax(axis=1)], mask=~emit_link
                )
                counts = {
                    "id": ids[cell],
                    "nodes": degrees,
                    "vectors": adjacency @ copies[cell],
                    "other": neighbour_ids,
                }
                yield pa.record_batch(counts).filter(degrees > 0)

    sorted_cells = _repartition_and_sort_by_cell(
        cells, "id", "tile", "two_tiles", "copies", "lone"
    )
    return sorted_cells.mapInArrow(
        count_cell_links, "id long, nodes long, vectors long, other long"
    )


def compute_bounding_balls(cells: DataFrame) -> DataFrame:
    """Return each cell's bounding ball: the cell as ``id``, its ``space``, centre ``vector`` and angular ``radius``."""

    def compute_cell_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "cell"):
            balls = []
            for cell, vectors in _runs(batch, "cell"):
                vector_sum = vectors.sum(axis=0)
                centre = (
                    vector_sum / norm
                    if (norm := np.linalg.norm(vector_sum)) > 0.5
                    else vectors[0]
                )
                balls.append(
                    (cell.start, centre, _cosines_to_angles(vectors @ centre).max())
                )
            cell_starts, centres, radii = map(pa.array, zip(*balls))
            yield pa.record_batch(
                [
                    *batch.select(["id", "space"]).take(cell_starts).columns,
                    centres,
                    radii,
                ],
                output_columns,
            )

    output_columns = ["id", "space", "vector", "radius"]
    sorted_cells = _repartition_and_sort_by_cell(
        cells.withColumn("id", col("cell")), "id", "space"
    )
    return sorted_cells.mapInArrow(
        compute_cell_bounds, "id long, space long, vector array<double>, radius double"
    )


def within_reach(cells: DataFrame, min_cosine: float) -> DataFrame:
    """Return the pairs ``(a, b)`` of bounding balls in each cell that the triangle inequality cannot prune.

    A ``lone`` ball is a single node. Pairs of two singletons are excluded, and a singleton is always on side ``b``.
    """
    max_angle = math.acos(min_cosine) + ANGLE_TOLERANCE

    def find_candidate_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "cell"):
            ids, radii, is_singleton = (
                np.asarray(batch[name]) for name in ("id", "radius", "lone")
            )
            for cell, centres in _runs(batch, "cell"):
                gaps = (
                    _cosines_to_angles(centres @ centres.T)
                    - radii[cell, None]
                    - radii[cell]
                )
                is_ordered = ~is_singleton[cell, None] & (
                    is_singleton[cell] | (ids[cell, None] < ids[cell])
                )
                rows, columns = np.nonzero(
                    (gaps <= max_angle) & is_ordered & _comparison_mask(batch[cell])
                )
                yield pa.record_batch(
                    {
                        "a": ids[cell][rows],
                        "b": ids[cell][columns],
                        "lone": is_singleton[cell][columns],
                    }
                )

    sorted_cells = _repartition_and_sort_by_cell(
        cells, "id", "tile", "two_tiles", "radius", "lone"
    )
    return sorted_cells.mapInArrow(find_candidate_pairs, "a long, b long, lone boolean")


def count_true_links(
    nodes: DataFrame, min_cosine: float, sample_size: int
) -> DataFrame:
    """Count ``true_links`` by brute force for up to ``sample_size`` ``dense`` nodes and as many non-dense nodes."""
    vectors_df = nodes.select("id", "space", "vector")
    strata = (
        nodes.filter(condition).select(vectors_df.columns)
        for condition in ("dense IS TRUE", "dense IS NOT TRUE")
    )
    sample = pa.concat_tables(
        stratum.orderBy(xxhash64("id")).limit(sample_size).toArrow()
        for stratum in strata
    )
    sample_batches = sample.combine_chunks().to_batches() if len(sample) else []
    probes_by_space = {
        space: (rows["id"].to_numpy(), vectors)
        for space, rows, vectors in _group_by_space(sample_batches)
    }
    broadcast_probes = nodes.sparkSession.sparkContext.broadcast(probes_by_space)

    def count_probe_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, AUDIT_BATCH_SIZE)
            for batch in batches
            for offset in range(0, len(batch), AUDIT_BATCH_SIZE)
        )
        for space, rows, vectors in _group_by_space(chunks):
            if space in broadcast_probes.value:
                probe_ids, probe_vectors = broadcast_probes.value[space]
                link_counts = (
                    (probe_vectors @ vectors.T >= min_cosine)
                    & (probe_ids[:, None] != rows["id"].to_numpy())
                ).sum(axis=1)
                yield pa.record_batch({"id": probe_ids, "links": link_counts}).filter(
                    link_counts > 0
                )

    return (
        vectors_df.mapInArrow(count_probe_links, "id long, links long")
        .groupBy("id")
        .agg(F.sum("links").alias("true_links"))
    )


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _comparison_mask(cell: pa.RecordBatch) -> np.ndarray:
    """Return a mask of row pairs to compare: cross-tile pairs if ``two_tiles`` is set, otherwise all but self-pairs."""
    group_ids = cell["tile" if cell["two_tiles"][0].as_py() else "id"].to_numpy()
    return group_ids[:, None] != group_ids


def _repartition_and_sort_by_cell(cells: DataFrame, *columns: str) -> DataFrame:
    keyed_cells = cells.select(
        xxhash64("cell", "space").alias("cell"), "vector", *columns
    )
    return keyed_cells.repartition("cell").sortWithinPartitions("cell", "id")


def _group_by_space(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        batch = batch.sort_by("space")
        for row_slice, vectors in _runs(batch, "space"):
            yield batch["space"][row_slice.start].as_py(), batch[row_slice], vectors


def _runs(batch: pa.RecordBatch, key: str) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the slice and L2-normalized float64 vectors of each run of consecutive rows with the same ``key``."""
    lengths = batch["vector"].value_lengths().to_numpy()
    values = batch["vector"].flatten().to_numpy().astype(np.float64)
    offsets = offsets_from_lengths(lengths)
    # Scale by the largest absolute component first so that squaring neither overflows nor underflows.
    values /= np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, offsets[:-1])), lengths)
    for start, stop in pairwise(run_offsets(batch[key].to_numpy()).tolist()):
        yield slice(start, stop), values[offsets[start] : offsets[stop]].reshape(
            stop - start, -1
        )
