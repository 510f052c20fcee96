from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from tessera.operators.gaps import missed_trades
from tessera.plans import market
from tests.oracle import assert_same

START = datetime(2024, 11, 14)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_missed_trades_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(market.feed_missed_trades(spark, tables), market.FEED_MISSED_TRADES_SQL, tables)


def test_stretches_equal_brute_force(spark):
    """Made-up feeds: repeated messages, a product that never arrived, ids below and above all."""
    pick = random.Random(8)
    received = {(pick.choice("aab"), pick.randrange(20, 180)) for _ in range(40)}
    reported = {(pick.choice("aabc"), pick.randrange(200)) for _ in range(120)} | {("a", -5)}
    got_rows = [(p, i, START + timedelta(seconds=i)) for p, i in received] * 2
    want = {}
    for p, i in reported - received:
        ids = [r for q, r in received if q == p]
        stretch = p, max((r for r in ids if r < i), default=None), min((r for r in ids if r > i), default=None)
        want[stretch] = want.get(stretch, 0) + 1
    ticks = spark.createDataFrame(got_rows, "product_id string, trade_id long, time timestamp")
    beats = spark.createDataFrame(list(reported) * 3, "product_id string, trade_id long")
    for block in (7, 50, 100_000):
        rows = missed_trades(ticks, beats, block).collect()
        assert {(r.product_id, r.after_trade_id, r.before_trade_id): r.missed for r in rows} == want
        assert len(rows) == len(want)
        for r in rows:
            for i, at in ((r.after_trade_id, r.after_time), (r.before_trade_id, r.before_time)):
                assert at == (None if i is None else START + timedelta(seconds=i))
    assert missed_trades(ticks, beats.limit(0)).count() == 0


def test_no_window_reaches_to_its_end(spark):
    """A frame that runs to the end of a crowded block is read anew for each of its rows."""
    ticks = spark.createDataFrame([("a", 1, START)], "product_id string, trade_id long, time timestamp")
    plan = missed_trades(ticks, ticks.select("product_id", "trade_id"))._jdf.queryExecution().toString().lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
