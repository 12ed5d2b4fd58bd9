"""Tests for near-duplicate embedding detection against a brute-force all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from millrace.llm import cosines
from millrace.llm.neighbours import link_embeddings
from tests.comparing import create_df, rows_of
from tests.llm.corpus import with_conflicting_columns, compute_component_ids

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def sample_vectors_near(rng, centre, count, noise):
    return list(
        centre / np.linalg.norm(centre)
        + noise * rng.standard_normal((count, len(centre))) / len(centre) ** 0.5
    )


def reference_neighbours(rows):
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([row[2] for row in rows])
    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    component_ids = compute_component_ids(
        range(len(rows)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(len(rows))
    ]


def build_cluster_with_border_points(num_core, num_border):
    """Build rows of near-duplicate core points, followed by border points that each neighbour one core point."""
    directions = np.random.default_rng(3).standard_normal((num_core, 63))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    points = [
        *((0.18, direction) for direction in directions),
        *((0.46, direction) for direction in directions[:num_border]),
    ]
    return [
        (n, [math.cos(angle), *(math.sin(angle) * direction).tolist()], 0)
        for n, (angle, direction) in enumerate(points)
    ]


def run_link_embeddings(spark, rows, **kwargs):
    return link_embeddings(
        with_conflicting_columns(create_df(spark, rows, EMBEDDINGS_SCHEMA)),
        col("label"),
        **kwargs,
    )


def test_matches_brute_force_on_pairs_chains_and_sparse_and_dense_clusters(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((500, 32))
    vectors = [
        *centres[40:],
        *[centres[0]] * 30,
        *sample_vectors_near(rng, centres[0], 350, 0.1),
        *sample_vectors_near(rng, centres[1], 20, 0.05),
    ]
    vectors += sample_vectors_near(rng, centres[2], 90, 0.27) + [
        vector
        for centre in centres[5:40]
        for vector in sample_vectors_near(rng, centre, 2, 0.26)
    ]
    vectors += [
        vector
        for centre in sample_vectors_near(rng, centres[3], 2, 0.2)
        for vector in sample_vectors_near(rng, centre, 45, 0.01)
    ]
    vectors += [
        math.cos(step / 4) * centres[4] + math.sin(step / 4) * centres[39]
        for step in range(12)
    ]
    rows = [
        (n, vector.tolist(), int(n % 10 == 0))
        for n, vector in enumerate(rng.permutation(vectors))
    ]
    result_df = run_link_embeddings(spark, rows, tile_nodes=150)
    assert rows_of(result_df.drop("audited_recall")) == reference_neighbours(rows)
    assert rows_of(result_df.select("audited_recall").distinct()) == [(1.0,)]


def test_bridge_edge_merges_two_large_clusters_and_leaves_third_separate(spark):
    def make_unit_vector(angle):
        return np.array([math.cos(angle), math.sin(angle), *[0.0] * 14])

    rng, size = np.random.default_rng(2), 2000
    # The last two vectors form the bridge: each neighbours the other and every member of one cluster.
    vectors = [
        *(
            vector
            for angle in (0, 0.77, 1.25)
            for vector in sample_vectors_near(rng, make_unit_vector(angle), size, 0.02)
        ),
        make_unit_vector(0.2),
        make_unit_vector(0.57),
    ]
    expected = [
        *[(size, 0)] * (2 * size),
        *[(size - 1, 2 * size)] * size,
        *[(size + 1, 0)] * 2,
    ]
    result_df = run_link_embeddings(
        spark, [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]
    )
    assert rows_of(result_df.filter("kept").select("vec_id")) == [(0,), (2 * size,)]
    assert {
        row.vec_id: (row.n_links, row.component_id) for row in result_df.collect()
    } == dict(enumerate(expected))


def test_finds_only_neighbour_of_border_point_in_multi_tile_cluster(spark):
    rows = build_cluster_with_border_points(1200, 40)
    assert rows_of(
        run_link_embeddings(spark, rows, tile_nodes=64).drop("audited_recall")
    ) == reference_neighbours(rows)


def test_dense_cluster_does_not_inflate_audited_recall(spark, monkeypatch):
    monkeypatch.setattr(cosines, "MISS_CHANCE", 0.6)
    rng = np.random.default_rng(4)
    paired_vectors = [
        vector
        for centre in rng.standard_normal((40, 64))
        for vector in sample_vectors_near(rng, centre, 2, 0.2)
    ]
    rows = [
        *build_cluster_with_border_points(1200, 0),
        *((n, vector.tolist(), 0) for n, vector in enumerate(paired_vectors, 1200)),
    ]
    with pytest.warns(UserWarning, match="audit"):
        result_df = run_link_embeddings(spark, rows, max_passes=1)
    pair_recall, audited_recall = (
        result_df.filter("vec_id >= 1200")
        .selectExpr("avg(n_links)", "max(audited_recall)")
        .first()
    )
    assert audited_recall == pytest.approx(pair_recall) and audited_recall < 0.97


def test_nn_descent_recovers_from_poor_initial_graph_and_warns_on_low_recall(
    spark, monkeypatch
):
    monkeypatch.setattr(cosines, "BUCKET_VECTORS", 2)
    monkeypatch.setattr(cosines, "MISS_CHANCE", 0.6)
    rng = np.random.default_rng(1)
    vectors = [
        vector
        for centre in rng.standard_normal((25, 32))
        for vector in sample_vectors_near(rng, centre, 20, 0.22)
    ]
    rows = [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]
    expected_edge_count = sum(row[1] for row in reference_neighbours(rows))
    with pytest.warns(UserWarning, match="audit"):
        edge_count, audited_recall = (
            run_link_embeddings(spark, rows, max_passes=1)
            .selectExpr("sum(n_links)", "max(audited_recall)")
            .first()
        )
    assert (
        edge_count / expected_edge_count == pytest.approx(audited_recall)
        and audited_recall < 0.6
    )
    assert (
        run_link_embeddings(spark, rows).selectExpr("sum(n_links)").first()[0]
        >= 0.97 * expected_edge_count
    )


def test_invalid_or_mismatched_rows_have_no_neighbours(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, -math.inf],
    ]
    isolated_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    isolated_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    connected_rows = [(30, [3e38, 0.0], 1), (30, [3e38, 0.0], 1), (31, [1e-40, 0.0], 1)]
    assert rows_of(
        run_link_embeddings(
            spark, [*isolated_rows, *connected_rows, (None, [1.0, 0.0], 1)]
        ).drop("audited_recall")
    ) == [
        (None, 0, None, True),
        *((row[0], 0, row[0], True) for row in isolated_rows),
        (30, 2, 30, True),
        (30, 2, 30, True),
        (31, 2, 30, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_link_embeddings(spark, []).isEmpty()
