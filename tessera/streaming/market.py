"""Market-data transforms for trade ticks, heartbeats and order-book quotes.

Each transform takes a batch or a streaming DataFrame and returns the same kind, so one
definition serves a replay, a backfill and a live query. Windowed indicators need the
quotes of a window in time order; streams reject ``lag``, so each window collects its
``(ts, ingest_time, topic_partition, msg_offset, price)`` tuples, sorts them, and derives
the steps with ``zip_with`` over two slices. The state of a window is released once the
watermark passes its end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.orderbook import best_ask, best_bid, orderbook_decode

INDICATOR_SIZES = ("30 seconds", "1 minute", "5 minutes", "10 minutes")


def ticker_buys(ticks: DataFrame) -> DataFrame:
    """Stateless stream of buy trades: trade id, product, price and trade time."""
    return ticks.where(F.col("side") == "buy").select("trade_id", "product_id", "price", "time")


def _window_columns(agg: DataFrame, *rest: str) -> DataFrame:
    return agg.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *rest
    )


def stream_sliding_avg(ticks: DataFrame, size: str = "2 minutes", slide: str = "1 minute") -> DataFrame:
    """Mean price per product and epoch-aligned sliding window, with no watermark: late
    ticks always count. On a stream it runs in complete mode, which allows the sort."""
    agg = ticks.groupBy(F.window("time", size, slide), "product_id").agg(
        F.avg("price").alias("avg_price")
    )
    return _window_columns(agg, "product_id", "avg_price").orderBy("window_start", "product_id")


def open_window_avg(
    ticks: DataFrame, delay: str = "30 seconds", size: str = "10 seconds", slide: str = "5 seconds"
) -> DataFrame:
    """Mean price per product and sliding window (window, product_id, avg_price). The state of a
    window goes once the watermark, ``delay`` behind the latest time seen, has passed its end."""
    return ticks.withWatermark("time", delay).groupBy(F.window("time", size, slide), "product_id").agg(
        F.avg("price").alias("avg_price"))


def stream_watermarked_avg(updates: DataFrame) -> DataFrame:
    """The windows that a run of :func:`open_window_avg` has written, start and end apart."""
    return _window_columns(updates, "product_id", "avg_price")


def stream_trade_heartbeat_join(
    ticks: DataFrame,
    beats: DataFrame,
    within: str | None = None,
    beat_time: str = "time",
) -> DataFrame:
    """Buy trades joined to every heartbeat naming them as the product's last trade.

    Without ``within`` the join has no time bound, as the channels give none, so both
    sides stay in state. ``within`` adds watermarks and keeps pairs whose heartbeat time
    (``beat_time``, for example an ingest time) lies within that interval of the trade.
    """
    buys = ticks.where(F.col("side") == "buy").select(
        "trade_id",
        F.col("product_id").alias("buy_product_id"),
        "price",
        F.col("time").alias("buy_time"),
    )
    hb = beats.select(
        F.col("last_trade_id"),
        F.col("product_id").alias("heartbeat_product_id"),
        F.col(beat_time).alias("_beat_time"),
    )
    cond = F.col("trade_id") == F.col("last_trade_id")
    if within is not None:
        buys = buys.withWatermark("buy_time", within)
        hb = hb.withWatermark("_beat_time", within)
        span = F.expr(f"INTERVAL {within}")
        cond = cond & F.col("_beat_time").between(F.col("buy_time") - span, F.col("buy_time") + span)
    return buys.join(hb, cond, "inner").select(
        "trade_id", "buy_product_id", "heartbeat_product_id", "price", "buy_time"
    )


def orderbook_quotes(messages: DataFrame) -> DataFrame:
    """One quote per valid order-book message: best bid and ask with size above zero and
    their midpoint (or the one side that exists). Messages with neither give no row."""
    books = orderbook_decode(messages).where("is_valid")
    bid, ask = best_bid("bids"), best_ask("asks")
    quoted = books.select(
        "topic_partition", "msg_offset", "ingest_time", "symbol", "ts",
        bid.alias("best_bid"), ask.alias("best_ask"),
    )
    price = F.when(
        F.col("best_bid").isNotNull() & F.col("best_ask").isNotNull(),
        (F.col("best_bid") + F.col("best_ask")) / 2,
    ).otherwise(F.coalesce("best_bid", "best_ask"))
    return quoted.withColumn("price", price).where(F.col("price").isNotNull())


def stream_tumbling_windows(quotes: DataFrame, size: str = "1 minute", delay: str = "3 hours") -> DataFrame:
    """Quote count and price range per symbol in epoch-aligned tumbling windows, each
    emitted once after the watermark passes its end (append mode)."""
    agg = (
        quotes.withWatermark("ts", delay)
        .groupBy(F.window("ts", size), "symbol")
        .agg(F.count("*").alias("quotes"), F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    )
    return _window_columns(agg, "symbol", "quotes", "min_price", "max_price")


def _mean(xs: Column, sign: float) -> Column:
    total = F.aggregate(xs, F.lit(0.0), lambda acc, x: acc + F.lit(sign) * x)
    return F.when(F.size(xs) > 0, total / F.size(xs)).otherwise(F.lit(0.0))


def step_indicators(prices: Column, textbook: bool = False) -> dict[str, Column]:
    """RSI and largest moves from an array of prices in time order.

    gain and loss are the means of the positive steps and of minus the negative steps
    (0 when none); rs = gain / loss, or 0 when loss is 0; rsi = 100 - 100 / (1 + rs).
    ``textbook=True`` gives 100 instead of 0 when there are gains and no losses.
    """
    n = F.size(prices)
    steps = F.zip_with(
        F.slice(prices, 2, n - 1), F.slice(prices, 1, n - 1), lambda later, earlier: later - earlier
    )
    gains = F.filter(steps, lambda d: d > 0)
    losses = F.filter(steps, lambda d: d < 0)
    gain, loss = _mean(gains, 1.0), _mean(losses, -1.0)
    rs = F.when(loss == 0, F.lit(0.0)).otherwise(gain / loss)
    rsi = F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + rs)
    if textbook:
        rsi = F.when((loss == 0) & (gain > 0), F.lit(100.0)).otherwise(rsi)
    return {
        "rsi": rsi,
        "max_gain": F.array_max(steps),
        "max_loss": F.array_max(F.transform(steps, lambda d: -d)),
        "steps": F.size(steps),
    }


def exact_median(values: Column) -> Column:
    """Exact median of a non-empty array: the middle value, or the mean of the two middle
    values for an even count."""
    ranked = F.array_sort(values)
    n = F.size(ranked)
    low = F.element_at(ranked, F.floor((n + 1) / 2).cast("int"))
    high = F.element_at(ranked, F.floor(n / 2).cast("int") + 1)
    return F.when(n % 2 == 1, low).otherwise((low + high) / 2)


def _held_indicators(windows: GroupedData, keys: list[str | Column], textbook: bool = False) -> DataFrame:
    """Indicators from all quotes of each window, in order of ts, ingest time, partition, offset."""
    held = windows.agg(F.array_sort(
        F.collect_list(F.struct("ts", "ingest_time", "topic_partition", "msg_offset", "price"))
    ).alias("_q"))
    prices = F.transform("_q", lambda q: q["price"])
    ind = step_indicators(prices, textbook)
    return held.select(
        *keys,
        ind["rsi"].alias("rsi"),
        exact_median(prices).alias("median_price"),
        ind["max_gain"].alias("max_gain"),
        ind["max_loss"].alias("max_loss"),
    )


def window_indicators(
    quotes: DataFrame, size: str = "1 minute", delay: str = "3 hours", textbook: bool = False
) -> DataFrame:
    """Per symbol and tumbling window: rsi, exact median price, largest step up and down
    (null below two quotes), from the quotes ordered by ts, ingest time, partition, offset."""
    start, end = F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")
    windows = quotes.withWatermark("ts", delay).groupBy(F.window("ts", size), "symbol")
    return _held_indicators(windows, [start, end, "symbol"], textbook)


def stream_rsi(quotes: DataFrame, size: str = "1 minute", delay: str = "3 hours") -> DataFrame:
    """Relative strength index per symbol and tumbling window."""
    return window_indicators(quotes, size, delay).select("window_start", "window_end", "symbol", "rsi")


def stream_median_price(quotes: DataFrame, size: str = "1 minute", delay: str = "3 hours") -> DataFrame:
    """Exact median quote price per symbol and tumbling window."""
    agg = (
        quotes.withWatermark("ts", delay)
        .groupBy(F.window("ts", size), "symbol")
        .agg(F.median("price").alias("median_price"))
    )
    return _window_columns(agg, "symbol", "median_price")


def stream_max_gain_loss(quotes: DataFrame, size: str = "1 minute", delay: str = "3 hours") -> DataFrame:
    """Largest step up and down per symbol and tumbling window with two or more quotes."""
    ind = window_indicators(quotes, size, delay).where(F.col("max_gain").isNotNull())
    return ind.select(
        "window_start", "window_end", "symbol",
        F.col("symbol").alias("gain_symbol"), "max_gain",
        F.col("symbol").alias("loss_symbol"), "max_loss",
    )


def stream_indicators(
    quotes: DataFrame, sizes: tuple[str, ...] = INDICATOR_SIZES, delay: str = "3 hours"
) -> DataFrame:
    """RSI, median and largest moves at several sizes of epoch-aligned tumbling windows.

    Every quote goes once to its window of each size, so messages are read and decoded once
    and one aggregate holds all sizes. The watermark follows the ends of the windows, which lie up
    to the largest size ahead of the quotes; the delay is longer by that much."""
    spans = {size: pd.Timedelta(size) // pd.Timedelta(microseconds=1) for size in sizes}
    starts = {size: F.floor(F.unix_micros("ts") / span) * span for size, span in spans.items()}
    placed = quotes.select("*", F.explode(F.array(*[
        F.struct(
            F.lit(size).alias("window_size"), F.timestamp_micros(start).alias("window_start"),
            F.timestamp_micros(start + spans[size]).alias("window_end"),
        ) for size, start in starts.items()
    ])).alias("_window")).select("*", "_window.*")
    keys = ["window_size", "window_start", "window_end", "symbol"]
    windows = placed.withWatermark("window_end", f"{delay} {max(spans, key=spans.get)}").groupBy(*keys)
    return _held_indicators(windows, keys)


def stream_window_process(
    quotes: DataFrame, fn: Callable[[pd.DataFrame], tuple | None], schema: str,
    size: str = "1 minute", delay: str = "3 hours",
) -> DataFrame:
    """A caller's function over all quotes of one symbol and tumbling window.

    ``fn`` gets them as a pandas frame in price order (ts, ingest time, partition, offset) and
    returns one row of ``schema``, or None for no row. The result puts window_start, window_end
    and symbol before it. On a stream each window is handed over once, when the watermark has
    passed its end; its quotes stay in state until then."""
    order = ("ts", "ingest_time", "topic_partition", "msg_offset")
    rest = [c for c in quotes.columns if c not in (*order, "symbol")]
    closed = quotes.withWatermark("ts", delay).groupBy(F.window("ts", size), "symbol").agg(
        F.array_sort(F.collect_list(F.struct(*order, *rest))).alias("quotes")
    ).select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "symbol", "quotes")
    names = [*closed.columns[:3], *[f.name for f in T._parse_datatype_string(schema).fields]]

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for start, end, symbol, held in batch.itertuples(index=False, name=None):
                out = fn(pd.DataFrame.from_records(list(held), columns=[*order, *rest]).assign(symbol=symbol))
                if out is not None:
                    rows.append((start, end, symbol, *out))
            yield pd.DataFrame.from_records(rows, columns=names)

    return closed.mapInPandas(per_batch, f"window_start timestamp, window_end timestamp, symbol string, {schema}")
