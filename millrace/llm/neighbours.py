"""Near-duplicate detection for embeddings, using a nearest-neighbour graph refined by NN-descent (Dong et al., 2011).

Identical vectors are deduplicated into one node. Random-hyperplane LSH provides the initial neighbours. Each pass
then compares nodes that share a neighbour and keeps the best candidates per node. A neighbour list that fills up
with links doubles in capacity. Nodes that fill a list of maximum capacity belong to a dense group, whose links are
counted exactly, tile by tile, instead of being stored. This covers all links leaving a dense group and merges the
components they reach. Every other node is compared with all members of its buckets and neighbourhoods, regardless
of their size.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    exists,
    expr,
    first,
    forall,
    greatest,
    least,
    lit,
    row_number,
    size,
    when,
    xxhash64,
)

from millrace.llm.components import connected_components
from millrace.llm.cosines import (
    count_true_links,
    compute_bounding_balls,
    count_links,
    hyperplane_buckets,
    propose_neighbours,
    within_reach,
)
from millrace.llm.spread import Materializer, stored, uniform, join_group_stats
from millrace.operators.lookup import lookup
from millrace.sinks.scratch import scratch_tables

TILE_NODES = 512
# Maximum number of times a neighbour list can double in capacity.
MAX_CAPACITY_DOUBLINGS = 2
# The graph has converged when a pass adds at most this fraction of its links.
CONVERGENCE_THRESHOLD = 0.001
IS_LINK = "merit >= 2"


def link_embeddings(
    vectors: DataFrame,
    group: Column,
    min_cosine: float = 0.93,
    num_neighbours: int = 8,
    min_recall: float = 0.97,
    sample_size: int = 2000,
    max_passes: int = 12,
    tile_nodes: int = TILE_NODES,
) -> DataFrame:
    """Link ``(vec_id, embedding)`` rows in the same ``group`` whose cosine similarity is at least ``min_cosine``.

    Recall is audited on a stratified sample of up to ``sample_size`` nodes in dense groups and as many outside them.
    Iteration stops once the graph has converged and the mean per-node recall of each stratum reaches ``min_recall``;
    a warning is issued if that does not happen within ``max_passes``. Returns one row per input row: ``vec_id``,
    ``n_links``, ``component_id`` (the smallest id in its connected component), ``kept`` (whether that id is its own)
    and ``audited_recall`` (the fraction of sampled links found in the worse stratum, or 1 if there are none).

    A row has no links if its id, group or vector is null, or if the vector is empty, zero, or contains a null or
    non-finite value. Vectors of different dimensions are not compared. Duplicate rows count as copies of each other.
    Other columns are ignored.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    fingerprinted = _fingerprint_vectors(vectors, group)
    max_capacity = num_neighbours << MAX_CAPACITY_DOUBLINGS
    with scratch_tables(vectors.sparkSession) as materialize:
        nodes = _nodes(fingerprinted, materialize)

        def refine_graph(graph: DataFrame, cells: DataFrame) -> DataFrame:
            cells = lookup(
                cells, _with_list_limits(nodes, graph, num_neighbours), ["id"]
            )
            return materialize(
                _build_neighbour_lists(
                    propose_neighbours(cells, min_cosine).union(
                        graph.select("id", "other", "merit")
                    ),
                    num_neighbours,
                )
            )

        def tile_hubs(hubs: DataFrame, graph: DataFrame) -> DataFrame:
            # Dense nodes need not be compared with each other here, because all their links are counted at the end.
            flagged = lookup(hubs, _find_dense_nodes(graph, max_capacity), ["id"])
            return _assign_tiles(
                flagged, tile_nodes, materialize, passive="dense IS TRUE"
            )

        graph = _build_neighbour_lists(
            nodes.limit(0).selectExpr("id", "id AS other", "0D AS merit"),
            num_neighbours,
        )
        tiles, link_count = (
            tile_hubs(hyperplane_buckets(nodes, min_cosine, 0), graph),
            None,
        )
        if not (large_hub_tiles := tiles.filter("tiles > 1")).isEmpty():
            # Comparing within each tile detects most dense nodes, so the first pass can skip pairs of them.
            graph = refine_graph(
                graph, _build_cells(large_hub_tiles).filter("NOT two_tiles")
            )
            tiles = tile_hubs(tiles.select("hub", "id"), graph)
        ground_truth = materialize(
            count_true_links(
                lookup(nodes, _find_dense_nodes(graph, max_capacity), ["id"]),
                min_cosine,
                sample_size,
            )
        )
        for iteration in range(1, max_passes + 1):
            graph = refine_graph(graph, _build_cells(tiles))
            prev_link_count, link_count = link_count, graph.filter(IS_LINK).count()
            hubs = _neighbourhoods(graph, num_neighbours, iteration)
            if (
                prev_link_count is not None
                and link_count - prev_link_count <= CONVERGENCE_THRESHOLD * link_count
            ):
                top_neighbours = graph.filter("rank = 1")
                if (
                    min(
                        _estimate_recall(
                            ground_truth,
                            top_neighbours,
                            col("links"),
                            max_capacity,
                            up_to=max_capacity,
                        )
                    )
                    >= min_recall
                ):
                    break
                hubs = hubs.union(hyperplane_buckets(nodes, min_cosine, iteration))
            tiles = tile_hubs(hubs, graph)
        else:
            warnings.warn(
                f"the neighbour graph has not met its audit after {max_passes} passes",
                stacklevel=2,
            )

        counts, spanning_links = _counts_and_links(
            nodes, graph, max_capacity, min_cosine, tile_nodes, materialize
        )
        components = connected_components(spanning_links, materialize)
        node_stats = lookup(
            lookup(nodes.select("id", "fingerprint", "copies"), counts, ["id"]),
            components,
            ["id"],
        )
        recall, _ = _estimate_recall(ground_truth, counts, col("nodes"), max_capacity)
        return stored(
            _join_results_to_rows(fingerprinted, materialize(node_stats)).withColumn(
                "audited_recall", lit(recall)
            )
        )


def _fingerprint_vectors(vectors: DataFrame, group: Column) -> DataFrame:
    """Compute each row's ``space`` (the key shared by comparable vectors) and ``fingerprint`` (null if invalid)."""
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    is_valid = (
        col("vec_id").isNotNull()
        & group.isNotNull()
        & is_finite
        & exists(vector, lambda x: x != 0)
    )
    space = xxhash64(group, size(vector))
    fingerprint = when(
        is_valid, concat_ws(":", xxhash64(space, vector), F.hash(space, vector))
    )
    return vectors.select(
        col("vec_id").cast("long"),
        vector.alias("vector"),
        space.alias("space"),
        fingerprint.alias("fingerprint"),
    )


def _nodes(fingerprinted: DataFrame, materialize: Materializer) -> DataFrame:
    """Deduplicate the vectors of each space into nodes with their smallest ``id``, ``copies`` and ``space_size``."""
    aggregations = (
        F.min("vec_id").alias("id"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
    )
    nodes = materialize(
        fingerprinted.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint", "space")
        .agg(*aggregations)
    )
    space_sizes = materialize(
        nodes.groupBy("space").agg(count("*").alias("space_size"))
    )
    return materialize(join_group_stats(nodes, space_sizes, "space", "space_size"))


def _build_neighbour_lists(candidates: DataFrame, num_neighbours: int) -> DataFrame:
    """Keep each node's top candidates by ``rank``, doubling its ``capacity`` while its ``links`` would fill it."""
    node_window = Window.partitionBy("id")
    ranked = (
        candidates.groupBy("id", "other")
        .agg(F.max("merit").alias("merit"))
        .withColumns(
            {
                "rank": row_number().over(node_window.orderBy(desc("merit"), "other")),
                "links": count_if(expr(IS_LINK)).over(node_window),
            }
        )
    )
    doublings = sum(
        (col("links") >= num_neighbours << shift).cast("int")
        for shift in range(MAX_CAPACITY_DOUBLINGS)
    )
    return ranked.withColumn(
        "capacity", (num_neighbours * F.pow(2, doublings)).cast("int")
    ).filter("rank <= capacity")


def _with_list_limits(
    nodes: DataFrame, graph: DataFrame, num_neighbours: int
) -> DataFrame:
    """Add each node's neighbour list ``capacity`` and, if the list is full, its ``worst`` merit."""
    worst_merit = F.max(when(col("rank") == col("capacity"), col("merit")))
    limits = graph.groupBy("id").agg(
        F.max("capacity").alias("capacity"), worst_merit.alias("worst")
    )
    return lookup(nodes.select("id", "space", "vector"), limits, ["id"]).fillna(
        {"capacity": num_neighbours, "worst": -2.0}
    )


def _neighbourhoods(graph: DataFrame, num_neighbours: int, seed: int) -> DataFrame:
    """Return ``(hub, id)`` rows that group each node with its forward and reverse neighbours.

    Longer lists are resampled to about ``num_neighbours`` entries on each pass, as the pair count grows quadratically.
    """
    sampled = graph.filter(
        uniform("id", "other", lit(seed)) * least("capacity", "links") < num_neighbours
    )
    return sampled.selectExpr(
        "stack(3, id, id, id, other, other, id) AS (hub, id)"
    ).distinct()


def _find_dense_nodes(graph: DataFrame, max_capacity: int) -> DataFrame:
    """Return the nodes with at least ``max_capacity`` links."""
    return graph.filter((col("rank") == 1) & (col("links") >= max_capacity)).select(
        "id", lit(True).alias("dense")
    )


def _assign_tiles(
    hubs: DataFrame, tile_nodes: int, materialize: Materializer, passive: str = "false"
) -> DataFrame:
    """Hash-partition each hub into ``tiles``. If there are several, ``passive`` nodes go after the ``active_tiles``."""
    hubs = materialize(hubs.selectExpr("hub", "id", f"{passive} AS passive"))
    node_counts = count_if(~col("passive")).alias("active"), count_if("passive").alias(
        "passive"
    )
    tile_counts = (
        ceil(col(kind) / tile_nodes).alias(f"{kind}_tiles")
        for kind in ("active", "passive")
    )
    large_hubs = materialize(
        hubs.groupBy("hub")
        .agg(*node_counts)
        .filter(f"active + passive > {tile_nodes}")
        .select("hub", *tile_counts)
    )
    tile_expr = "IF(passive, active_tiles + pmod(xxhash64(hub, id), passive_tiles), pmod(xxhash64(hub, id), active_tiles))"
    return lookup(hubs, large_hubs, ["hub"], spread_by="id").selectExpr(
        "hub",
        "id",
        f"coalesce({tile_expr}, 0) AS tile",
        "coalesce(active_tiles + passive_tiles, 1) AS tiles",
        "coalesce(active_tiles, 1) AS active_tiles",
    )


def _build_cells(tiles: DataFrame) -> DataFrame:
    """Assign nodes to comparison cells. A cell is an active tile, alone or paired with another tile of its hub."""
    partners = expr(
        "explode(sequence(0, IF(tile < active_tiles, tiles, active_tiles) - 1))"
    )
    paired = tiles.filter("active_tiles > 0").withColumn("partner", partners)
    cell_id = xxhash64("hub", least("tile", "partner"), greatest("tile", "partner"))
    return paired.select(
        "id",
        cell_id.alias("cell"),
        "tile",
        (col("tile") != col("partner")).alias("two_tiles"),
    )


def _counts_and_links(
    nodes: DataFrame,
    graph: DataFrame,
    max_capacity: int,
    min_cosine: float,
    tile_nodes: int,
    materialize: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Count, for each linked ``id``, its adjacent ``nodes`` and the ``vectors`` they represent.

    Also returns enough links ``(a, b)`` to span the same connected components as the counted links.
    """
    dense_nodes = _find_dense_nodes(graph, max_capacity)
    endpoints = lookup(nodes.select("id", "copies"), dense_nodes, ["id"])
    links = (
        graph.filter(IS_LINK)
        .selectExpr("least(id, other) AS a", "greatest(id, other) AS b")
        .distinct()
    )
    for side in "ab":
        links = lookup(
            links, endpoints.toDF(side, f"copies_{side}", f"dense_{side}"), [side]
        )
    links = materialize(links)
    in_dense_group = expr("(dense_a AND dense_b) IS TRUE")
    sparse_links = links.filter("dense_a IS NULL AND dense_b IS NULL")

    counts = sparse_links.selectExpr(
        "stack(2, a, 1L, copies_b, b, 1L, copies_a) AS (id, nodes, vectors)"
    )
    spanning_links = sparse_links.select("a", "b")
    if not dense_nodes.isEmpty():
        dense_components = connected_components(
            links.filter(in_dense_group), materialize
        )
        hubs = lookup(dense_nodes, dense_components, ["id"]).selectExpr(
            "coalesce(component_id, id) AS hub", "id"
        )
        exact_counts = materialize(
            count_links(
                _build_candidate_cells(
                    nodes, hubs, min_cosine, tile_nodes, materialize
                ),
                min_cosine,
            )
        )
        counts = counts.union(exact_counts.drop("other"))
        spanning_links = spanning_links.union(dense_components).union(
            exact_counts.filter("other IS NOT NULL").select("id", "other")
        )
    return (
        materialize(
            counts.groupBy("id").agg(
                F.sum("nodes").alias("nodes"), F.sum("vectors").alias("vectors")
            )
        ),
        spanning_links,
    )


def _build_candidate_cells(
    nodes: DataFrame,
    hubs: DataFrame,
    min_cosine: float,
    tile_nodes: int,
    materialize: Materializer,
) -> DataFrame:
    """Build cells that cover, exactly once, every pair that has an endpoint in ``hubs`` and is close enough to link.

    Each tile is paired with itself and with the in-range tiles and ``lone`` nodes (those in no hub) of its space.
    """
    nodes = nodes.select("id", "space", "vector", "copies")
    tile_assignments = _assign_tiles(hubs, tile_nodes, materialize).select(
        "id", xxhash64("hub", "tile").alias("tile")
    )
    members = materialize(lookup(tile_assignments, nodes, ["id"]))
    balls = materialize(
        compute_bounding_balls(members.withColumnRenamed("tile", "cell"))
    )
    same_space_nodes = lookup(
        nodes, balls.select("space").distinct(), ["space"], "inner", spread_by="id"
    )
    points = same_space_nodes.join(members, "id", "left_anti").selectExpr(
        "id", "space", "vector", "0D AS radius", "true AS lone"
    )
    points_and_balls = materialize(
        points.unionByName(balls.withColumn("lone", lit(False)))
    )
    space_cells = _build_cells(
        _assign_tiles(
            points_and_balls.withColumnRenamed("space", "hub"),
            tile_nodes,
            materialize,
            passive="lone",
        )
    )
    candidate_pairs = materialize(
        within_reach(lookup(space_cells, points_and_balls, ["id"]), min_cosine)
    )

    non_members = _assign_tiles(
        candidate_pairs.filter("lone").selectExpr("a AS hub", "b AS id"),
        tile_nodes,
        materialize,
    )
    non_members = non_members.selectExpr("id", "hub AS a", "xxhash64(hub, tile) AS b")
    tile_pairs = (
        candidate_pairs.filter("NOT lone").drop("lone").union(balls.select("id", "id"))
    )
    tile_pairs = tile_pairs.union(non_members.select("a", "b").distinct())
    cell_exprs = "xxhash64(a, b) AS cell", "a <> b AS two_tiles"
    member_cells = tile_pairs.selectExpr(
        *cell_exprs, "explode(array_distinct(array(a, b))) AS tile", "false AS lone"
    )
    non_member_cells = non_members.selectExpr(
        *cell_exprs, "b AS tile", "true AS lone", "id"
    )
    return members.join(member_cells, "tile").unionByName(
        lookup(non_member_cells, nodes, ["id"])
    )


def _estimate_recall(
    ground_truth: DataFrame,
    found: DataFrame,
    link_count: Column,
    max_capacity: int,
    up_to: int | None = None,
) -> tuple[float, float]:
    """Return the overall and mean per-node recall on the audit sample, counting at most ``up_to`` links per node.

    Nodes with fewer than ``max_capacity`` links form a separate stratum; each metric is the minimum across strata.
    """
    expected = least("true_links", lit(up_to))
    is_dense = (col("true_links") >= max_capacity).alias("dense")
    hits = found.join(broadcast(ground_truth), "id").select(
        is_dense, least(link_count, expected).alias("hits"), expected.alias("own")
    )
    combined = ground_truth.select(is_dense, expected.alias("wanted")).unionByName(
        hits, allowMissingColumns=True
    )
    recalls = combined.groupBy("dense").agg(
        expr("coalesce(sum(hits), 0) / sum(wanted)").alias("of_links"),
        expr("coalesce(sum(hits / own), 0) / count(wanted)").alias("per_node"),
    )
    return tuple(
        recalls.selectExpr(
            "coalesce(min(of_links), 1D)", "coalesce(min(per_node), 1D)"
        ).first()
    )


def _join_results_to_rows(rows: DataFrame, node_stats: DataFrame) -> DataFrame:
    rows = rows.select("vec_id", "fingerprint")
    valid_rows = join_group_stats(
        rows.filter("fingerprint IS NOT NULL"), node_stats, "fingerprint", "copies"
    )
    result = valid_rows.unionByName(
        rows.filter("fingerprint IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(vectors, 0) AS n_links",
        "coalesce(component_id, id, vec_id) AS component_id",
    )
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
