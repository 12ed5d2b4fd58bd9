"""Check chain resolution and connected components against plain Python reference implementations."""

from __future__ import annotations

import random

import pytest

from millrace.operators.links import connected_components, resolve_chains
from millrace.sinks.scratch import scratch_tables
from tests.comparing import create_df, rows_of


@pytest.fixture
def keep(spark):
    """Yield a function that materializes intermediate results and counts its calls in ``keep.passes``."""
    with scratch_tables(spark) as materialize:

        def materialize_spy(df):
            materialize_spy.passes += 1
            return materialize(df)

        materialize_spy.passes = 0
        yield materialize_spy


def test_resolves_long_merging_and_cyclic_chains(spark, keep):
    long_chain = {n: n + 1 for n in range(300)}
    cycle_with_tail = {1000 + n: 1001 + n for n in range(40)} | {1040: 1020}
    links = long_chain | cycle_with_tail | {-1: 150, -2: -2, -3: -2, -4: 5000}

    def follow_chain(start):
        node, visited = start, set()
        while node in links and node not in visited:
            visited.add(node)
            node = links[node]
        return (start, None, None) if node in links else (start, node, len(visited))

    chains_df = resolve_chains(
        create_df(spark, links.items(), "id bigint, next_id bigint"), keep
    )
    assert rows_of(chains_df) == sorted(map(follow_chain, links))
    assert keep.passes <= 8


def test_connected_components_of_sorted_chain_star_and_random_edges(spark, keep):
    rng = random.Random(2)
    chain_edges = [(n, n + 1) for n in range(300)]
    star_edges = [(1000 + n, 1500) for n in range(200)]
    random_edges = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(170)
    ]
    edges = [*chain_edges, *star_edges, *star_edges, *random_edges, (-1, -1)]
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))

    actual = {}
    for node, component_id in rows_of(
        connected_components(create_df(spark, edges, "a bigint, b bigint"), keep)
    ):
        actual.setdefault(component_id, []).append(node)
    assert sorted(actual.values()) == sorted(
        sorted(nodes) for nodes in set(component_by_node.values()) if len(nodes) > 1
    )
    assert all(component_id in nodes for component_id, nodes in actual.items())
    assert keep.passes <= 14
