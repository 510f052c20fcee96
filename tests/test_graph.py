from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.operators import graph as ops
from tessera.plans import graph as plans
from tests.oracle import assert_same, duck

ORACLE_CASES = [
    (plans.graph_edges, plans.EDGES_SQL),
    (plans.graph_size, plans.GRAPH_SIZE_SQL),
    (plans.graph_out_degrees, plans.OUT_DEGREES_SQL),
    (plans.graph_subgraph, plans.SUBGRAPH_SQL),
    (plans.graph_components, plans.COMPONENTS_SQL),
    (plans.graph_component_sizes, plans.COMPONENT_SIZES_SQL),
    (plans.graph_page_type_counts, plans.PAGE_TYPE_COUNTS_SQL),
    (plans.graph_degree_histogram, plans.DEGREE_HISTOGRAM_SQL),
    (plans.graph_clustering, plans.CLUSTERING_SQL),
    (plans.graph_scale_free, plans.SCALE_FREE_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_graph_jobs_match_sql(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), sql, tables)


def _edges_and_vertices(tables):
    con = duck(tables)
    edges = con.sql(plans.EDGES_SQL).fetchall()
    vertices = [r[0] for r in con.sql("SELECT id FROM page_nodes").fetchall()]
    return edges, vertices


def _pagerank_python(vertices, edges, reset=0.15, tol=0.01, with_rounds=False):
    out_deg = defaultdict(int)
    for s, _ in edges:
        out_deg[s] += 1
    rank = {v: reset for v in vertices}
    delta = dict(rank)
    active = set(vertices)
    rounds = 0
    while True:
        msg = defaultdict(float)
        sent = False
        for s, d in edges:
            if s in active and delta[s] > tol:
                msg[d] += delta[s] / out_deg[s]
                sent = True
        if not sent:
            break
        for v, m in msg.items():
            delta[v] = (1 - reset) * m
            rank[v] += delta[v]
        active = set(msg)
        rounds += 1
    factor = len(vertices) / sum(rank.values())
    ranks = {v: r * factor for v, r in rank.items()}
    return (ranks, rounds, len(active)) if with_rounds else ranks


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_pagerank_matches_plain_python(spark, request, which):
    tables = request.getfixturevalue(which)
    edges, vertices = _edges_and_vertices(tables)
    want = _pagerank_python(vertices, edges)
    got = {r.id: r.pagerank for r in plans.graph_pagerank(spark, tables).collect()}
    assert set(got) == set(want)
    for v in want:
        assert math.isclose(got[v], want[v], rel_tol=1e-9, abs_tol=1e-12)
    assert math.isclose(sum(got.values()), len(vertices), rel_tol=1e-9)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_pagerank_rounds_match_plain_python(spark, request, which):
    tables = request.getfixturevalue(which)
    edges, vertices = _edges_and_vertices(tables)
    _, rounds, reached = _pagerank_python(vertices, edges, with_rounds=True)
    got = plans.graph_pagerank_rounds(spark, tables).collect()
    assert [tuple(r) for r in got] == [(rounds, len(vertices), reached)]


def test_pagerank_spreads_a_hub_with_equal_ranks(spark):
    """A third of all links leave one page; they are dealt over many parts."""
    pick = random.Random(4)
    vertices = list(range(300))
    edges = [(0, pick.randrange(300)) for _ in range(400)] + [(pick.randrange(300), pick.randrange(300)) for _ in range(800)]
    g = ops.Graph(spark.range(300), spark.createDataFrame(edges, "src long, dst long"))
    want = _pagerank_python(vertices, edges)
    for r in ops.graph_pagerank(g, part_links=20).collect():
        assert math.isclose(r.pagerank, want[r.id], rel_tol=1e-9)
    parts = [r["count"] for r in ops.weighted_links(g.edges, 20).where("src = 0").groupBy("part").count().collect()]
    assert len(parts) >= 20 and max(parts) <= 40


def _reach_python(vertices, edges, seeds=3, fraction=0.25, steps=5):
    contacts = defaultdict(set)
    for s, d in edges:
        if s != d:
            contacts[s].add(d)
            contacts[d].add(s)
    out_deg = defaultdict(int)
    for s, _ in edges:
        out_deg[s] += 1
    seed_ids = sorted(out_deg, key=lambda v: (-out_deg[v], v))[:seeds]
    reached = set(seed_ids)
    frontier = set(seed_ids)
    rows = [(0, len(seed_ids), len(reached))]
    for s in range(1, steps + 1):
        new = set()
        for u in frontier:
            cs = sorted(contacts[u], key=lambda v: (hashlib.md5(f"{u},{v},{s}".encode()).hexdigest(), v))
            for v in cs[: math.ceil(fraction * len(cs))]:
                if v not in reached:
                    new.add(v)
        reached |= new
        frontier = new
        rows.append((s, len(new), len(reached)))
    return rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sampled_reach_matches_plain_python(spark, request, which):
    tables = request.getfixturevalue(which)
    edges, vertices = _edges_and_vertices(tables)
    want = _reach_python(vertices, edges)
    got = [(r.step, r.new_pages, r.reached) for r in plans.graph_sampled_reach(spark, tables).orderBy("step").collect()]
    assert got == want


def test_rank_extremes_and_dominant_type(spark, sf001):
    rv = plans.graph_rank_vs_degree(spark, sf001)
    rows = rv.collect()
    assert all(r.out_degree >= 1 for r in rows)
    ext = ops.graph_rank_extremes(rv).collect()
    high = [r for r in ext if r.group == "high"]
    low = [r for r in ext if r.group == "low"]
    assert len(high) == 50 and len(low) == 50
    assert min(r.out_degree for r in high) >= max(r.out_degree for r in low)
    dom = {r.group: (r.page_type, r.pages) for r in plans.graph_dominant_type(spark, sf001).collect()}
    for group, rows_g in (("high", high), ("low", low)):
        counts = defaultdict(int)
        for r in rows_g:
            counts[r.page_type] += 1
        best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[0]
        assert dom[group] == best


def test_is_connected_counts_components(spark, sf001):
    got = {r.scope: r for r in plans.graph_is_connected(spark, sf001).collect()}
    con = duck(sf001)
    for scope, cond in (("all", "TRUE"), ("government", "page_type = 'government'"), ("tvshow", "page_type = 'tvshow'")):
        want = con.sql(f"""
          WITH RECURSIVE v AS (SELECT id FROM page_nodes WHERE {cond}),
          e AS (SELECT * FROM ({plans.EDGES_SQL}) WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)),
          und AS (SELECT src a, dst b FROM e UNION SELECT dst, src FROM e),
          reach(x, r) AS (SELECT id, id FROM v UNION SELECT reach.x, und.b FROM reach JOIN und ON reach.r = und.a)
          SELECT count(DISTINCT x), count(DISTINCT c) FROM (SELECT x, min(r) c FROM reach GROUP BY x)
        """).fetchall()[0]
        assert (got[scope].vertices, got[scope].components) == want
        assert got[scope].connected == (want[1] == 1)


def test_quantiles_within_allowed_error(spark, sf001):
    degs = sorted(r.out_degree for r in plans.graph_out_degrees(spark, sf001).collect())
    n = len(degs)
    for r in plans.graph_degree_quantiles(spark, sf001).collect():
        target = math.ceil(r.prob * n)
        positions = [i + 1 for i, d in enumerate(degs) if d == r.out_degree]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_components_on_a_small_graph(spark):
    v = spark.createDataFrame([(i, "x", "t") for i in range(1, 7)], "id bigint, page_name string, page_type string")
    e = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (4, 5), (5, 5), (4, 5), (9, 1)], "id_1 bigint, id_2 bigint")
    g = ops.graph_build(v, e)
    comps = {r.id: r.component for r in ops.graph_components(g).collect()}
    assert comps == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6}
    rv = {r.id for r in ops.graph_rank_vs_degree(g).collect()}
    assert rv == {1, 2, 3, 4, 5}


def test_components_on_a_long_chain(spark):
    n = 300
    v = spark.createDataFrame([(i, "x", "t") for i in range(n)], "id bigint, page_name string, page_type string")
    e = spark.createDataFrame([(i + 1, i) for i in range(n - 1)], "id_1 bigint, id_2 bigint")
    comps = ops.graph_components(ops.graph_build(v, e))
    assert comps.agg(F.max("component")).first()[0] == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_influence_report_from_saved_ranks(spark, request, tmp_path, which):
    tables = request.getfixturevalue(which)
    ranks = plans.save_ranks(spark, tables, str(tmp_path / "ranks"))
    got = {r.page_type: r for r in plans.graph_influence_report(spark, tables, ranks).collect()}
    rank = {r.id: r.pagerank for r in ranks.collect()}
    edges, vertices = _edges_and_vertices(tables)
    type_of = dict(duck(tables).sql("SELECT id, page_type FROM page_nodes").fetchall())
    degree = Counter(s for s, _ in edges)
    assert set(rank) == set(vertices) and set(got) == set(type_of.values())

    pool = sorted(degree, key=lambda v: (-round(rank[v], 6), v))[:1000]
    high = sorted(pool, key=lambda v: (-degree[v], -round(rank[v], 6), v))[:50]
    low = sorted(pool, key=lambda v: (degree[v], -round(rank[v], 6), v))[:50]
    for name, ids in (("pages", vertices), ("pool_pages", pool), ("high_pages", high), ("low_pages", low)):
        counts = Counter(type_of[v] for v in ids)
        assert {t: r[name] for t, r in got.items()} == {t: counts[t] for t in got}
    for page_type, row in got.items():
        share = sum(r for v, r in rank.items() if type_of[v] == page_type) / sum(rank.values())
        assert math.isclose(row.rank_share_pct, 100 * share, rel_tol=1e-9)
