from __future__ import annotations

import random

from tessera.operators.graph import Graph, graph_components


def test_paths_stay_whole(spark):
    """Many six-page paths at once, each in random order and with ids of its own."""
    pick = random.Random(2)
    paths = [[1, 3, 4, 6, 5, 2]] + [pick.sample(range(10 * k + 1, 10 * k + 7), 6) for k in range(1, 120)]
    edges = spark.createDataFrame([e for p in paths for e in zip(p, p[1:])], "src long, dst long")
    pages = spark.createDataFrame([(i,) for p in paths for i in p], "id long")
    got = sorted(tuple(r) for r in graph_components(Graph(pages, edges)).collect())
    assert got == sorted((i, min(p)) for p in paths for i in p)
