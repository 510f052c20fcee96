from __future__ import annotations

import random
from itertools import combinations

from tessera.operators.graph import Graph
from tessera.operators.graph_shape import (
    distance_counts, graph_clustering, graph_scale_free, graph_separation, joined_pairs,
)


def _graph(spark, n, edges):
    return Graph(spark.range(n), spark.createDataFrame(edges, "src long, dst long"))


def test_triangles_equal_brute_force(spark):
    pick = random.Random(9)
    for n, m in ((30, 200), (12, 12)):
        edges = [(pick.randrange(n), pick.randrange(n)) for _ in range(m)]
        near = {v: {b for a, b in edges + [(b, a) for a, b in edges] if a == v != b} for v in range(n)}
        got = {r.id: tuple(r)[1:] for r in graph_clustering(_graph(spark, n, edges)).collect()}
        for v, contacts in near.items():
            found = sum(b in near[a] for a, b in combinations(contacts, 2))
            pairs = len(contacts) * (len(contacts) - 1) / 2
            assert got[v] == (len(contacts), found, found / pairs if pairs else None)
        # The direction of an edge doesn't matter, and every triangle has three corners.
        turned = graph_clustering(_graph(spark, n, [(b, a) for a, b in edges])).collect()
        assert {r.id: tuple(r)[1:] for r in turned} == got and sum(t for _, t, _ in got.values()) % 3 == 0


def test_a_hub_does_not_pair_its_contacts(spark):
    """A star with 3,000 arms has millions of pairs of contacts and no triangle."""
    star = _graph(spark, 3001, [(0, i) for i in range(1, 3001)])
    hub = graph_clustering(star).where("id = 0").first()
    assert (hub.contacts, hub.triangles, hub.clustering) == (3000, 0, 0.0)


def test_without_a_long_tail_there_is_no_fit(spark):
    for edges in ([], [(i, 0) for i in range(60)], [(0, 1), (0, 2), (1, 2)]):
        row = graph_scale_free(_graph(spark, 60, edges)).collect()
        assert [tuple(r) for r in row] == [(None, 0, None, None, False)]


def test_distances_equal_breadth_first_search(spark):
    pick = random.Random(6)
    n = 150  # more than two words of sources
    edges = [(pick.randrange(n), pick.randrange(n)) for _ in range(170)] + [(3, 3)]
    near = {v: {b for a, b in edges + [(b, a) for a, b in edges] if a == v != b} for v in range(n)}
    want = {}
    for start in range(n):
        seen, edge, steps = {start}, {start}, 0
        while edge := {b for a in edge for b in near[a]} - seen:
            steps += 1
            want[steps] = want.get(steps, 0) + len(edge)
            seen |= edge
    g = _graph(spark, n, edges)
    counts = distance_counts(g)
    assert counts == [want[steps] for steps in sorted(want)]
    for prob, distance in graph_separation(g, (0.0001, 0.5, 0.9, 1.0)).collect():
        whole = int(distance)
        share = sum(counts[:whole]) + (distance - whole) * (counts[whole] if whole < len(counts) else 0)
        assert abs(share / sum(counts) - prob) < 1e-9
    # From half of the pages the shares stay close.
    some = distance_counts(g, 75)
    for steps in range(1, len(some)):
        assert abs(sum(some[:steps]) / sum(some) - sum(counts[:steps]) / sum(counts)) < 0.1


def test_unjoined_pages_have_no_distance(spark):
    assert [tuple(r) for r in graph_separation(_graph(spark, 5, [(1, 1)])).collect()] == [(0.5, None), (0.9, None)]


def test_a_long_chain_takes_no_round_for_each_page(spark):
    """40 of 60 pages know each other, the rest hang in a chain: the search ends with the share."""
    edges = [*combinations(range(40), 2), *((i, i + 1) for i in range(39, 59))]
    g = _graph(spark, 60, edges)
    assert joined_pairs(g) == 60 * 59
    every = distance_counts(g)
    assert len(every) == 21 and sum(every) == 60 * 59
    assert distance_counts(g, wanted=1700) == every[:2]
