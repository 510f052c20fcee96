from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

from tessera.functions.orderbook import orderbook_decode, orderbook_encode
from tessera.operators import graph as graph_ops
from tessera.operators import weblogs
from tessera.plans import market as market_plans
from tessera.plans import weblogs as weblog_plans
from tessera.streaming import market as market_ops

START = datetime(2024, 11, 14, tzinfo=timezone.utc)


def _union_find(n, edges):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: min(u for u in range(n) if find(u) == find(v)) for v in range(n)}


def test_components_equal_union_find_on_random_graphs(spark):
    rng = random.Random(7)
    n = 400
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(330)]
    edges += [(i, i + 1) for i in range(100, 160)]
    vertices = spark.createDataFrame([(i, "p", "t") for i in range(n)], "id bigint, page_name string, page_type string")
    links = spark.createDataFrame(edges, "id_1 bigint, id_2 bigint")
    got = {r.id: r.component for r in graph_ops.graph_components(graph_ops.graph_build(vertices, links)).collect()}
    assert got == _union_find(n, edges)


def _rsi(prices):
    d = [b - a for a, b in zip(prices, prices[1:])]
    gains = [x for x in d if x > 0]
    losses = [-x for x in d if x < 0]
    gain = sum(gains) / len(gains) if gains else 0.0
    loss = sum(losses) / len(losses) if losses else 0.0
    rs = gain / loss if loss else 0.0
    return 100 - 100 / (1 + rs)


def test_rsi_matches_python_and_stays_in_range(spark):
    rng = random.Random(11)
    rows, want = [], {}
    for w in range(200):
        prices = [round(rng.uniform(90, 110), 3) for _ in range(rng.randint(1, 12))]
        if rng.random() < 0.2:
            prices = sorted(prices)
        start = START + timedelta(minutes=w)
        for i, p in enumerate(prices):
            rows.append((0, w * 100 + i, start, "KRX/USD", start + timedelta(seconds=i), None, None, p))
        want[start.replace(tzinfo=None)] = _rsi(prices)
    quotes = spark.createDataFrame(rows, market_plans.QUOTE_SCHEMA)
    got = {r.window_start.replace(tzinfo=None): r.rsi for r in market_ops.stream_rsi(quotes).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert 0.0 <= got[k] <= 100.0
        assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-9)


def test_decoding_inverts_encoding_on_random_books(spark):
    rng = random.Random(5)
    books = []

    def side():
        return [(rng.uniform(0.01, 1e5), rng.choice([0.0, rng.uniform(0, 50)])) for _ in range(rng.randint(0, 6))]

    for i in range(150):
        stamp = START + timedelta(microseconds=rng.randrange(10**11))
        books.append((f"S{i % 7}/USD", stamp, side(), side(), rng.random() < 0.5))
    df = spark.createDataFrame(
        books,
        "symbol string, ts timestamp, bids array<struct<price:double,size:double>>, "
        "asks array<struct<price:double,size:double>>, reset boolean",
    )
    decoded = orderbook_decode(orderbook_encode(df))
    cols = ["symbol", "ts", "bids", "asks", "reset"]
    assert decoded.where("NOT is_valid").count() == 0
    assert sorted(map(str, decoded.select(*cols).collect())) == sorted(map(str, df.select(*cols).collect()))


def test_repartitioning_changes_nothing(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/access_log.parquet")
    for job in (weblogs.log_top_domains, weblogs.log_status_by_hour, weblogs.log_bot_share_compare):
        a = sorted(map(str, job(lines).collect()))
        b = sorted(map(str, job(lines.repartition(5)).collect()))
        c = sorted(map(str, job(lines.coalesce(1)).collect()))
        assert a == b == c
    assert weblog_plans.distinct_ips(spark, sf001).count() > 0
