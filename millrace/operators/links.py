"""Graph traversal to any depth, in a number of iterations that is logarithmic in the depth.

Both public functions take a ``materialize`` callback, which stores an intermediate result to truncate its lineage.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millrace.operators.lookup import lookup
from millrace.operators.tally import ObservedMetrics

Materializer = Callable[[DataFrame], DataFrame]

JUMPS_PER_PASS = 3


def resolve_chains(links: DataFrame, materialize: Materializer) -> DataFrame:
    """Resolve links ``(id, next_id)``, one per id, to the terminal ``end_id`` and the number of ``hops`` to it.

    Both are null if the path leads into a cycle. Each iteration uses pointer jumping to extend a path by the paths
    computed so far. Every unresolved path that terminates contains an id one link away from a resolved id, so an
    iteration that resolves no new path proves that only paths into cycles remain.
    """
    paths = materialize(
        links.selectExpr("id", "next_id AS end_id", "1L AS hops", "false AS finished")
    )
    previous_finished_count = 0
    while True:
        next_paths = paths.selectExpr(
            "id AS end_id", "struct(end_id, hops, finished) AS onward"
        )
        for _ in range(JUMPS_PER_PASS):
            paths = lookup(paths, next_paths, ["end_id"]).selectExpr(
                "id",
                "coalesce(onward.end_id, end_id) AS end_id",
                "hops + coalesce(onward.hops, 0) AS hops",
                "coalesce(onward.finished, true) AS finished",
            )
        paths, counts = _materialize_with_counts(
            paths, materialize, finished="finished", open="NOT finished"
        )
        if not counts["open"] or counts["finished"] == previous_finished_count:
            return paths.selectExpr(
                "id",
                "IF(finished, end_id, NULL) AS end_id",
                "IF(finished, hops, NULL) AS hops",
            )
        previous_finished_count = counts["finished"]


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Return each connected ``id`` and its component's ``group_id``, given undirected integer edges ``(a, b)``.

    The group id is a member of the component. Each iteration merges every vertex into a nearby one with a low hash
    and keeps the edges between merged vertices. This collapses a hub in one step and shrinks even a sorted chain by
    a constant factor (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    mappings = []
    for iteration in itertools.count():
        symmetric_edges = (
            edges.filter("a <> b")
            .selectExpr("stack(2, a, b, b, a) AS (a, b)")
            .distinct()
        )
        edges, counts = _materialize_with_counts(
            symmetric_edges, materialize, edges="true"
        )
        if not counts["edges"]:
            break
        mappings.append(_find_local_representatives(edges, seed=iteration))
        edges = _contract_edges(edges, mappings[-1])

    components = (
        mappings.pop() if mappings else edges.selectExpr("a AS id", "b AS group_id")
    )
    for mapping in reversed(mappings):
        joined = lookup(
            mapping,
            components.selectExpr("id AS group_id", "group_id AS _final"),
            ["group_id"],
        )
        components = joined.selectExpr("id", "coalesce(_final, group_id) AS group_id")
    return components


def _find_local_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Follow the lowest-hash neighbour for two hops from each ``id``; the hop with the lower hash is ``group_id``."""
    min_neighbours = edges.groupBy("a").agg(
        expr(f"min_by(b, xxhash64(b, {seed})) AS b")
    )
    hops = lookup(
        min_neighbours.toDF("id", "first"),
        min_neighbours.toDF("first", "second"),
        ["first"],
    )
    return hops.selectExpr(
        "id",
        f"IF(xxhash64(first, {seed}) < xxhash64(second, {seed}), first, second) AS group_id",
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Keep one direction of each edge and replace both endpoints with their representatives."""
    source_mapped = lookup(
        edges.filter("a < b").selectExpr("a AS id", "b"), representatives, ["id"]
    )
    both_mapped = lookup(
        source_mapped.selectExpr("group_id AS a", "b AS id"), representatives, ["id"]
    )
    return both_mapped.selectExpr("a", "group_id AS b")


def _materialize_with_counts(
    df: DataFrame, materialize: Materializer, **conditions: str
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``df`` and count the rows matching each SQL condition in the same pass."""
    metrics = ObservedMetrics(
        df, {name: f"count_if({condition})" for name, condition in conditions.items()}
    )
    return materialize(metrics.rows), metrics.result()
