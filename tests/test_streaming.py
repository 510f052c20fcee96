from __future__ import annotations

import json
import math
import os
import random
import threading
import time
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tessera.functions.orderbook import orderbook_decode, orderbook_encode
from tessera.plans import market as plans
from tessera.streaming import market as ops
from tessera.streaming import runner

START = datetime(2024, 11, 1, tzinfo=timezone.utc)


def _tick(seconds: float, product: str = "AAA-USD", side: str = "buy", trade_id: int = 1) -> dict:
    stamp = (START + timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return {"product_id": product, "price": float(seconds), "time": stamp, "side": side, "trade_id": trade_id}


def _land(folder, batches: list[list[dict]], start: int = 0) -> None:
    """Write one JSON file per batch with growing modification times (made-up ticks)."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches, start=start):
        path = os.path.join(folder, f"batch-{i:03d}.json")
        hidden = os.path.join(folder, f".batch-{i:03d}.json")  # a running stream must not see half a file
        with open(hidden, "w") as fh:
            fh.write("\n".join(json.dumps(r) for r in rows) + "\n")
        os.utime(hidden, (1_700_000_000 + i, 1_700_000_000 + i))
        os.replace(hidden, path)


# Arrivals per micro-batch, in seconds after START (price = seconds), and the windows each
# batch updates as (window start, mean). Second 1 misses both of its windows and second 26
# the first of them.
LATE_TRACE = [
    ([3, 12, 18], {-5: 3, 0: 3, 5: 12, 10: 15, 15: 18}),
    ([9, 33], {0: 6, 5: 10.5, 25: 33, 30: 33}),
    ([2, 44], {-5: 2.5, 0: 4.6667, 35: 44, 40: 44}),
    ([11, 1, 60], {5: 10.6667, 10: 13.6667, 55: 60, 60: 60}),
    ([26], {25: 29.5}),
]


def test_watermarked_average_late_data_trace(spark, tmp_path):
    ticks, work = str(tmp_path / "ticks"), str(tmp_path / "work")
    arrivals = [[_tick(s) for s in batch] for batch, _ in LATE_TRACE]
    _land(ticks, arrivals[:3])
    assert plans.watermarked_avg_stream(spark, ticks, work)[1] == 0
    _land(ticks, arrivals[3:], start=3)  # a second run resumes with the same watermark
    final, dropped = plans.watermarked_avg_stream(spark, ticks, work)
    assert dropped == 2
    rows = ops.stream_watermarked_avg(spark.read.parquet(f"{work}/out")).select("*").collect()
    by_batch = [spark.read.parquet(f"{work}/out/_batch={b}") for b in range(len(LATE_TRACE))]

    def means(df):
        return {int((r.window_start.replace(tzinfo=timezone.utc) - START).total_seconds()): round(r.avg_price, 4)
                for r in df.collect()}

    assert [means(ops.stream_watermarked_avg(b)) for b in by_batch] == [want for _, want in LATE_TRACE]
    assert means(final) == {k: v for _, want in LATE_TRACE for k, v in want.items()}
    assert len(rows) == sum(len(want) for _, want in LATE_TRACE)


def test_sliding_average_resumes_without_double_counting(spark, tmp_path):
    ticks = tmp_path / "ticks"
    first = [[_tick(s, trade_id=i) for i, s in enumerate([10, 70, 130])]]
    second = [[_tick(s, trade_id=9 + i) for i, s in enumerate([75, 200])]]
    work = str(tmp_path / "work")
    _land(str(ticks), first)
    plans.sliding_avg_stream(spark, str(ticks), work)
    _land(str(ticks), second, start=1)
    resumed = plans.sliding_avg_stream(spark, str(ticks), work).collect()
    batch = ops.stream_sliding_avg(spark.read.schema(runner.TICKER_SCHEMA).json(str(ticks))).collect()
    assert [tuple(r) for r in resumed] == [tuple(r) for r in batch]
    assert len(batch) == 5


def test_join_repeats_for_each_heartbeat(spark, tmp_path):
    ticks, beats = tmp_path / "ticks", tmp_path / "beats"
    _land(str(ticks), [[_tick(1, trade_id=7), _tick(2, trade_id=8, side="sell")]])
    hb = [{"last_trade_id": 7, "product_id": "AAA-USD", "time": "1970-01-02T00:00:00.000000Z"}] * 3
    _land(str(beats), [hb])
    out = plans.trade_heartbeat_join_stream(spark, str(ticks), str(beats), str(tmp_path / "work")).collect()
    assert len(out) == 3 and all(r.trade_id == 7 and r.price == 1.0 for r in out)


# Hand-made order-book messages (made up for the test): double encoded, single encoded,
# truncated, JSON null, empty object, missing side and reset, and a zero-size ask.
MESSAGES = [
    json.dumps(json.dumps({"symbol": "QLM/USD", "timestamp": "2024-11-14T00:00:00.250000+00:00",
                           "bids": [], "asks": [{"price": 7.5, "size": 0}], "reset": False})),
    json.dumps({"symbol": "KRX/USD", "timestamp": "2024-11-14T00:00:01.5+00:00",
                "bids": [{"price": 10.0, "size": 1.0}, {"price": 11.0, "size": 0.0}],
                "asks": [{"price": 12.0, "size": 2.0}]}),
    '"{\\"symbol\\": \\"KRX/USD\\", \\"timest',
    "null",
    "{}",
    None,
    "",
    json.dumps(json.dumps({"symbol": "KRX/USD", "timestamp": "2024-11-14T00:00:02Z", "asks": [{"price": 13.0, "size": 1.0}]})),
]


def _messages(spark):
    rows = [(0, i, START + timedelta(seconds=i), v) for i, v in enumerate(MESSAGES)]
    return spark.createDataFrame(rows, "topic_partition int, msg_offset bigint, ingest_time timestamp, value string")


def test_decode_rejects_what_is_not_one_whole_book(spark):
    good = {"symbol": "KRX/USD", "timestamp": "2024-11-14T00:00:02Z", "bids": [{"price": 1.0, "size": 2.0}]}
    text = json.dumps(good)
    bad = [
        json.dumps(good | {"symbol": 5}), json.dumps(good | {"symbol": {"a": "b"}}), text + " x", text + "}",
        f"{text},{text}", json.dumps(text) + " x", json.dumps(text[:-3]), json.dumps(text + "]"), text[:-1], "[]", "5",
    ]
    rows = [(0, i, START, v) for i, v in enumerate([text, json.dumps(text), f" {text} ", *bad])]
    df = spark.createDataFrame(rows, "topic_partition int, msg_offset bigint, ingest_time timestamp, value string")
    got = {r.msg_offset: r for r in orderbook_decode(df).collect()}
    assert [i for i, r in got.items() if r.is_valid] == [0, 1, 2]
    assert all(got[i].bids[0].size == 2.0 for i in range(3)) and got[4].symbol is None


def test_decode_marks_bad_messages_and_fills_defaults(spark):
    got = {r.msg_offset: r for r in orderbook_decode(_messages(spark)).collect()}
    assert [got[i].is_valid for i in range(len(MESSAGES))] == [True, True, False, False, False, False, False, True]
    assert got[0].symbol == "QLM/USD" and got[0].bids == [] and got[0].reset is False
    assert got[0].ts.microsecond == 250000
    assert got[7].bids == [] and got[7].reset is False
    assert got[2].symbol is None and got[2].bids is None


def test_quotes_use_sized_levels(spark):
    got = {r.msg_offset: r for r in ops.orderbook_quotes(_messages(spark)).collect()}
    assert set(got) == {1, 7}
    assert (got[1].best_bid, got[1].best_ask, got[1].price) == (10.0, 12.0, 11.0)
    assert (got[7].best_bid, got[7].price) == (None, 13.0)


def test_encode_then_decode_gives_back_the_books(spark):
    books = orderbook_decode(_messages(spark)).where("is_valid")
    encoded = orderbook_encode(books)
    again = orderbook_decode(encoded.select(F.lit(0).alias("topic_partition"), "value"))
    cols = ["symbol", "ts", "bids", "asks", "reset", "is_valid"]
    assert sorted(map(str, again.select(*cols).collect())) == sorted(map(str, books.select(*cols).collect()))
    assert all(v.startswith('"{') for (v,) in encoded.collect())


@pytest.mark.parametrize(
    "prices,rsi,median,gain,loss",
    [
        ([10, 12, 11, 15], 75.0, 11.5, 4.0, 1.0),
        ([1, 2, 4], 0.0, 2.0, 2.0, -1.0),
        ([9, 7, 6], 0.0, 7.0, -1.0, 2.0),
        ([5, 5], 0.0, 5.0, 0.0, 0.0),
        ([5], 0.0, 5.0, None, None),
    ],
)
def test_indicator_goldens(spark, prices, rsi, median, gain, loss):
    rows = [(0, i, START, "KRX/USD", START + timedelta(seconds=i), None, None, float(p)) for i, p in enumerate(prices)]
    quotes = spark.createDataFrame(rows, plans.QUOTE_SCHEMA)
    got = ops.window_indicators(quotes).collect()
    assert len(got) == 1
    r = got[0]
    assert math.isclose(r.rsi, rsi) and r.median_price == median
    assert r.max_gain == gain and r.max_loss == loss
    moves = ops.stream_max_gain_loss(quotes).collect()
    assert len(moves) == (0 if gain is None else 1)


def test_all_window_sizes_share_one_decode(spark, sf001):
    quotes = plans.quotes(spark, sf001)
    together = ops.stream_indicators(quotes)
    assert together._jdf.queryExecution().executedPlan().toString().count("Scan parquet") == 1
    for size in ops.INDICATOR_SIZES:
        alone = ops.window_indicators(quotes, size)
        got = together.where(F.col("window_size") == size).select(*alone.columns)
        assert sorted(map(str, got.collect())) == sorted(map(str, alone.collect()))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_decode_and_quotes_match_sql(spark, request, which):
    from tests.oracle import assert_same

    tables = request.getfixturevalue(which)
    assert_same(plans.orderbook_decode(spark, tables), plans.ORDERBOOK_DECODE_SQL, tables)
    assert_same(plans.quotes(spark, tables), plans.QUOTES_SQL, tables)


def test_windows_resume_then_flush_equal_batch(spark, sf001, tmp_path):
    messages = spark.read.parquet(os.path.join(sf001, "orderbook_messages.parquet"))
    cut = messages.selectExpr("percentile_approx(unix_micros(ingest_time), 0.5)").first()[0]
    topic = str(tmp_path / "topic")
    early = messages.where(F.expr(f"unix_micros(ingest_time) <= {cut}"))
    late = messages.where(F.expr(f"unix_micros(ingest_time) > {cut}"))
    early.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(f"{topic}/part-1")
    work = str(tmp_path / "work")
    first = plans.windowed_quotes_stream(spark, f"{topic}/*", work, ops.stream_tumbling_windows, flush=False)
    emitted_first = first.count()
    late.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(f"{topic}/part-2")
    final = plans.windowed_quotes_stream(spark, f"{topic}/*", work, ops.stream_tumbling_windows, flush=True)
    batch = ops.stream_tumbling_windows(plans.quotes(spark, sf001))
    assert 0 < emitted_first < final.count()
    assert sorted(map(str, final.select(*batch.columns).collect())) == sorted(map(str, batch.collect()))


def test_join_within_keeps_pairs_inside_the_interval(spark):
    ticks = spark.createDataFrame(
        [(7, "AAA-USD", "buy", 1.0, START), (8, "AAA-USD", "buy", 2.0, START)],
        "trade_id bigint, product_id string, side string, price double, time timestamp",
    )
    beats = spark.createDataFrame(
        [(7, "AAA-USD", START + timedelta(seconds=30)), (7, "AAA-USD", START + timedelta(minutes=5)),
         (8, "BBB-USD", START - timedelta(seconds=59))],
        "last_trade_id bigint, product_id string, ingest_time timestamp",
    )
    got = ops.stream_trade_heartbeat_join(ticks, beats, within="1 minute", beat_time="ingest_time").collect()
    assert sorted((r.trade_id, r.heartbeat_product_id) for r in got) == [(7, "AAA-USD"), (8, "BBB-USD")]
    unbounded = ops.stream_trade_heartbeat_join(ticks, beats.withColumnRenamed("ingest_time", "time")).collect()
    assert len(unbounded) == 3


def test_textbook_rsi_is_100_without_losses(spark):
    rows = [(0, i, START, "KRX/USD", START + timedelta(seconds=i), None, None, p) for i, p in enumerate([1.0, 2.0, 4.0])]
    quotes = spark.createDataFrame(rows, plans.QUOTE_SCHEMA)
    assert ops.window_indicators(quotes).first().rsi == 0.0
    assert ops.window_indicators(quotes, textbook=True).first().rsi == 100.0


def test_complete_mode_sink_keeps_one_result(spark, tmp_path):
    ticks = tmp_path / "ticks"
    _land(str(ticks), [[_tick(s, trade_id=i)] for i, s in enumerate([10, 70, 130, 190])])
    source = runner.stream_channel_source(spark, str(ticks), "ticker", max_files_per_trigger=1)
    sink = str(tmp_path / "out")
    runner.run_batches(ops.stream_sliding_avg(source), sink, str(tmp_path / "ckpt"), "complete")
    folders = sorted(p for p in os.listdir(sink) if p.startswith("_batch="))
    assert len(folders) == 1
    final = runner.latest_complete(spark, sink).collect()
    batch = ops.stream_sliding_avg(spark.read.schema(runner.TICKER_SCHEMA).json(str(ticks))).collect()
    assert sorted(tuple(r) for r in final) == sorted(tuple(r) for r in batch)


def test_live_candles_take_what_lands_and_resume(spark, tmp_path):
    """Made-up trades in three landings: before a timed run, while it lasts, and after it."""
    pick = random.Random(3)
    made = {i: {**_tick(pick.randint(0, 240), pick.choice(["AAA-USD", "BBB-USD"]), trade_id=i // 2), "price": i % 7 + 1.0,
                "last_size": i % 3 * 0.5} for i in range(120)}
    known = {(t["product_id"], t["trade_id"]): t for t in made.values()}
    trades = [t for t in known.values() for _ in range(pick.randint(1, 3))]  # some are delivered again
    pick.shuffle(trades)
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    third = len(trades) // 3
    _land(feed, [trades[:third]])

    def land_during_the_run():
        while not os.path.exists(f"{work}/parts/_batch=0/_SUCCESS"):
            time.sleep(0.1)
        _land(feed, [trades[third:2 * third]], start=1)

    landing = threading.Thread(target=land_during_the_run)
    landing.start()
    begun = time.monotonic()
    live = plans.trade_candles_stream(spark, feed, work, seconds=15)
    assert 15 <= time.monotonic() - begun < 40
    landing.join()

    def expected(taken):
        candles = {}
        for t in {(t["product_id"], t["trade_id"]): t for t in taken}.values():
            candles.setdefault((t["time"][:16], t["product_id"]), []).append((t["time"], t["trade_id"], t["price"], t["last_size"]))
        for key, ts in candles.items():
            volume, prices = sum(t[3] for t in ts), [t[2] for t in ts]
            vwap = sum(t[2] * t[3] for t in ts) / volume if volume else None
            candles[key] = (min(ts)[2], max(prices), min(prices), max(ts)[2], len(ts), volume, vwap and round(vwap, 9))
        return candles

    def got(df):
        return {(r.window_start.isoformat()[:16], r.product_id): (*tuple(r)[2:8], r.vwap and round(r.vwap, 9)) for r in df.collect()}

    assert got(live) == expected(trades[:2 * third])
    _land(feed, [trades[2 * third:]], start=2)
    assert got(plans.trade_candles_stream(spark, feed, work)) == expected(trades)
    assert got(plans.trade_candles_stream(spark, feed, work)) == expected(trades)


def test_caller_function_on_a_stream_equals_the_batch(spark, sf001, tmp_path):
    records = spark.read.parquet(f"{sf001}/orderbook_messages.parquet")
    topic, work = str(tmp_path / "topic"), str(tmp_path / "work")
    stamps = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    middle = records.agg(F.median(F.unix_micros("ingest_time"))).first()[0]
    early = F.unix_micros("ingest_time") <= middle
    records.where(early).write.options(**stamps).json(topic)
    plans.window_process_stream(spark, topic, work, flush=False)
    records.where(~early).write.mode("append").options(**stamps).json(topic)
    streamed = plans.window_process_stream(spark, topic, work).collect()
    quotes = ops.orderbook_quotes(records)
    whole = ops.stream_window_process(quotes, plans.largest_fall, "max_fall double").collect()
    assert sorted(map(tuple, streamed)) == sorted(map(tuple, whole)) and len(whole) > 10
    prices = {}
    for q in sorted(quotes.collect(), key=lambda q: (q.ts, q.ingest_time, q.topic_partition, q.msg_offset)):
        prices.setdefault((q.ts.replace(second=0, microsecond=0), q.symbol), []).append(q.price)
    assert {(r.window_start, r.symbol): r.max_fall for r in whole} == {
        key: max(p - later for i, p in enumerate(ps) for later in ps[i:]) for key, ps in prices.items() if len(ps) > 1
    }
