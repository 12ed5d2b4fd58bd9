"""Connected components of a graph with integer node IDs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from millrace.llm.spread import Materializer, join_pair_endpoints
from millrace.operators.lookup import lookup

LINKS_PER_TASK = 1 << 20


def connected_components(
    links: DataFrame,
    materialize: Materializer,
    links_per_task: int = LINKS_PER_TASK,
    seed: int = 0,
) -> DataFrame:
    """Map each ``id`` in the edge list ``(a, b)`` to its ``component_id``, the smallest ID in its component.

    Each round contracts every node into its lowest-hash neighbour (itself included), which collapses a hub at once and
    shrinks a chain by a constant factor. Once at most ``links_per_task`` links remain, a single task resolves them.
    """
    links = materialize(links.select("a", "b").filter("a <> b"))
    if links.count() <= links_per_task:
        return materialize(
            links.coalesce(1).mapInArrow(
                _resolve_partition_components, "id long, component_id long"
            )
        )

    adjacency = links.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (id, other)")
    leaders = materialize(
        adjacency.groupBy("id").agg(
            min_by("other", xxhash64("other", lit(seed))).alias("leader")
        )
    )
    contracted_links = (
        join_pair_endpoints(links, leaders)
        .selectExpr("leader_a AS a", "leader_b AS b")
        .distinct()
    )
    leader_components = connected_components(
        contracted_links, materialize, links_per_task, seed + 1
    ).toDF("leader", "merged")
    joined = lookup(leaders, leader_components, ["leader"], spread_by="id")
    assignments = materialize(
        joined.select("id", coalesce("merged", "leader").alias("leader"))
    )
    component_ids = assignments.groupBy("leader").agg(F.min("id").alias("component_id"))
    return materialize(
        lookup(assignments, component_ids, ["leader"], spread_by="id").drop("leader")
    )


def local_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct node IDs of an in-memory edge list and the smallest ID in each node's component."""
    ids, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return ids, ids[roots]


def _resolve_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        links = pa.Table.from_batches(batches)
        ids, component_ids = local_components(
            links["a"].to_numpy(), links["b"].to_numpy()
        )
        yield pa.record_batch({"id": ids, "component_id": component_ids})
