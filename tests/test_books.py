"""As-of matches and rebuilt order books. Small books and trades here are made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tessera.functions.orderbook import orderbook_decode
from tessera.operators.asof import as_of_join
from tessera.operators.books import ORDER, rebuild_books
from tessera.plans import market
from tests.oracle import assert_same

START = datetime(2024, 11, 14)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trades_meet_the_quote_in_force(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(market.trade_quote_match(spark, tables), market.TRADE_QUOTE_MATCH_SQL, tables)


def test_as_of_join_equals_brute_force(spark):
    pick = random.Random(2)

    def made(n, keys):
        return [(pick.choice(keys), START + timedelta(seconds=pick.randint(0, 400)), i) for i in range(n)]

    left = made(400, ["a", "a", "a", "b", "c", None]) + [("a", None, 400)]
    right = made(120, ["a", "a", "b", None]) + [("b", None, 120)]
    kind = "k string, at timestamp, n int"
    for seconds in (7, 100_000):
        got = as_of_join(spark.createDataFrame(left, kind), spark.createDataFrame(right, kind), "k", "at", ("n",), seconds)
        rows = got.collect()
        assert len(rows) == len(left)
        for r in rows:
            before = [(at, n) for k, at, n in right if k == r.k and k and at and r.at and at <= r.at]
            assert (r.match and (r.match.at, r.match.n)) == max(before, default=None)
    # One key over many blocks is many groups, so many tasks share it.
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(k" in plan and "_block" in plan


def replayed(messages) -> dict:
    """Top and depth after each message, by replaying every symbol from its first message."""
    books, out = defaultdict(lambda: ({}, {})), {}
    for m in sorted(messages, key=lambda m: tuple(m[c] for c in ORDER)):
        bids, asks = books[m.symbol]
        if m.reset:
            bids.clear(), asks.clear()
        for side, levels in ((bids, m.bids), (asks, m.asks)):
            for level in levels:
                if level.price is not None and level.size is not None:
                    side.pop(level.price, None)
                    if level.size > 0:
                        side[level.price] = level.size
        out[m.topic_partition, m.msg_offset] = (
            m.symbol, m.ts, max(bids, default=None), min(asks, default=None), len(bids), len(asks))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_books_equal_a_plain_replay(spark, request, which):
    tables = request.getfixturevalue(which)
    decoded = orderbook_decode(spark.read.parquet(f"{tables}/orderbook_messages.parquet")).where("is_valid").collect()
    got = market.orderbook_rebuild(spark, tables).collect()
    assert len(got) == len(decoded)
    assert {(r.topic_partition, r.msg_offset): tuple(r)[2:] for r in got} == replayed(decoded)


def test_levels_cross_blocks_until_changed_or_reset(spark):
    pick = random.Random(5)
    kind = ("topic_partition int, msg_offset long, ingest_time timestamp, symbol string, ts timestamp, "
            "bids array<struct<price:double,size:double>>, asks array<struct<price:double,size:double>>, reset boolean")

    def levels():
        return [(pick.choice([None, *map(float, range(6))]), pick.choice([None, 0.0, -1.0, 1.0, 2.0])) for _ in range(pick.randint(0, 3))]

    rows = [
        (i % 3, i, START + timedelta(seconds=pick.randint(0, 9)), pick.choice(["A", "A", "A", "a"]),
         START + timedelta(seconds=pick.randint(0, 300)), levels(), levels(), pick.random() < 0.05)
        for i in range(500)
    ]
    messages = spark.createDataFrame(rows, kind)
    want = replayed(messages.collect())
    for seconds in (3, 40, 10_000):
        got = rebuild_books(messages, seconds).collect()
        assert {(r.topic_partition, r.msg_offset): tuple(r)[2:] for r in got} == want
    assert rebuild_books(messages.limit(0)).count() == 0
