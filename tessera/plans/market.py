"""Market-data jobs: trade-tick streams, the trade/heartbeat join, order-book decoding,
quotes, windowed indicators and publishing.

Streaming jobs take the folder of landed channel messages or topic records and a work
folder of their own (sink and checkpoint), run the stream until the available input is
processed, and return the final result as a batch DataFrame read from the sink. Rerunning
with the same work folder resumes from the checkpoint and only processes new input.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.orderbook import orderbook_decode as decode_messages
from tessera.functions.orderbook import orderbook_encode
from tessera.operators.asof import as_of_join
from tessera.operators.books import rebuild_books
from tessera.operators.gaps import missed_trades
from tessera.session import configure, read_table
from tessera.streaming import candles, runner
from tessera.streaming import market as ops

QUOTE_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("ingest_time", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("best_bid", T.DoubleType()),
    T.StructField("best_ask", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
])


def largest_fall(quotes: pd.DataFrame) -> tuple | None:
    """The most that a price lies below an earlier one, 0 if none does; nothing for one quote."""
    prices = quotes["price"]
    return (float((prices.cummax() - prices).max()),) if len(prices) > 1 else None


def ticker_buy_stream(spark: SparkSession, ticker_path: str, work_dir: str) -> DataFrame:
    configure(spark)
    ticks = runner.stream_channel_source(spark, ticker_path, "ticker")
    runner.run_append(ops.ticker_buys(ticks), f"{work_dir}/out", f"{work_dir}/checkpoint")
    return spark.read.parquet(f"{work_dir}/out")


def sliding_avg_stream(spark: SparkSession, ticker_path: str, work_dir: str) -> DataFrame:
    configure(spark)
    ticks = runner.stream_channel_source(spark, ticker_path, "ticker")
    runner.run_batches(ops.stream_sliding_avg(ticks), f"{work_dir}/out", f"{work_dir}/checkpoint", "complete")
    return runner.latest_complete(spark, f"{work_dir}/out").orderBy("window_start", "product_id")


def watermarked_avg_stream(
    spark: SparkSession, ticker_path: str, work_dir: str, files_per_batch: int = 1
) -> tuple[DataFrame, int]:
    """Final windows of the average behind a 30-second watermark, and the number of rows
    dropped as late over all batches. Each micro-batch takes ``files_per_batch`` landed
    files, so the landing decides where the watermark moves on."""
    configure(spark)
    ticks = runner.stream_channel_source(spark, ticker_path, "ticker", files_per_batch)
    with runner.late_by_current_watermark(spark):
        runner.run_batches(
            ops.open_window_avg(ticks, "30 seconds"), f"{work_dir}/out", f"{work_dir}/checkpoint", "update")
    dropped = runner.count_late(ticks, f"{work_dir}/late", 30, "5 seconds")
    final = runner.latest_updates(spark, f"{work_dir}/out", ["window", "product_id"])
    return ops.stream_watermarked_avg(final), dropped


def trade_candles_stream(
    spark: SparkSession, ticker_path: str, work_dir: str, seconds: float | None = None
) -> DataFrame:
    """One-minute price candles of all trades so far. With ``seconds`` the run stays live for
    that time and takes in what lands meanwhile; the next run with the same ``work_dir`` goes
    on from there."""
    configure(spark)
    ticks = runner.stream_channel_source(spark, ticker_path, "ticker")
    return candles.build_candles(ticks, work_dir, seconds)


def trade_heartbeat_join_stream(
    spark: SparkSession, ticker_path: str, heartbeat_path: str, work_dir: str
) -> DataFrame:
    configure(spark)
    ticks = runner.stream_channel_source(spark, ticker_path, "ticker")
    beats = runner.stream_channel_source(spark, heartbeat_path, "heartbeat")
    joined = ops.stream_trade_heartbeat_join(ticks, beats)
    runner.run_append(joined, f"{work_dir}/out", f"{work_dir}/checkpoint")
    return spark.read.parquet(f"{work_dir}/out")


def orderbook_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order-book message decoded, bad ones marked invalid."""
    configure(spark)
    messages = read_table(spark, tables_dir, "orderbook_messages").drop("ingest_time")
    return decode_messages(messages)


def orderbook_quotes_stream(spark: SparkSession, topic_path: str, work_dir: str) -> DataFrame:
    configure(spark)
    messages = runner.stream_topic_source(spark, "json", path=topic_path)
    runner.run_append(ops.orderbook_quotes(messages), f"{work_dir}/out", f"{work_dir}/checkpoint")
    return spark.read.parquet(f"{work_dir}/out")


def windowed_quotes_stream(
    spark: SparkSession,
    topic_path: str,
    work_dir: str,
    build: Callable[[DataFrame], DataFrame],
    flush: bool = True,
) -> DataFrame:
    """Run ``build`` over the quote stream in append mode, each window emitted once after
    it closes, and return everything emitted so far.

    With ``flush`` the input is taken as complete: the windows still open are emitted too,
    and the stream cannot take later data. Pass ``flush=False`` to stop and resume later
    from the same ``work_dir`` without losing or repeating windows."""
    configure(spark)
    control = f"{work_dir}/control"
    messages = runner.stream_topic_source(spark, "json", path=topic_path)
    markers = spark.readStream.schema(QUOTE_SCHEMA).json(f"{control}/*")
    quotes = ops.orderbook_quotes(messages).unionByName(markers)
    # No filter may sit between the marker and the watermark: the optimizer would push it
    # below the watermark and the marker would never move it.
    windows = build(quotes)
    sink, checkpoint = f"{work_dir}/out", f"{work_dir}/checkpoint"
    runner.run_append(windows, sink, checkpoint)
    if flush:
        runner.end_of_input_marker(spark, control, QUOTE_SCHEMA, "ts")
        runner.run_append(windows, sink, checkpoint)
    return spark.read.parquet(sink)


def tumbling_windows_stream(spark: SparkSession, topic_path: str, work_dir: str) -> DataFrame:
    return windowed_quotes_stream(spark, topic_path, work_dir, ops.stream_tumbling_windows)


def rsi_stream(spark: SparkSession, topic_path: str, work_dir: str) -> DataFrame:
    return windowed_quotes_stream(spark, topic_path, work_dir, ops.stream_rsi)


def median_price_stream(spark: SparkSession, topic_path: str, work_dir: str) -> DataFrame:
    return windowed_quotes_stream(spark, topic_path, work_dir, ops.stream_median_price)


def max_gain_loss_stream(spark: SparkSession, topic_path: str, work_dir: str) -> DataFrame:
    return windowed_quotes_stream(spark, topic_path, work_dir, ops.stream_max_gain_loss)


def indicators_stream(spark: SparkSession, topic_path: str, work_dir: str) -> DataFrame:
    return windowed_quotes_stream(spark, topic_path, work_dir, ops.stream_indicators)


def window_process_stream(
    spark: SparkSession, topic_path: str, work_dir: str, fn: Callable = largest_fall,
    schema: str = "max_fall double", size: str = "1 minute", flush: bool = True,
) -> DataFrame:
    """A caller's function over all quotes of each symbol and window, on the running stream.
    The example gives the largest fall in price."""
    return windowed_quotes_stream(
        spark, topic_path, work_dir, lambda quotes: ops.stream_window_process(quotes, fn, schema, size), flush)


def orderbook_publish(spark: SparkSession, tables_dir: str, topic_dir: str) -> DataFrame:
    """Encode the valid decoded books as double-encoded JSON messages, publish them to a
    text topic folder, and return the published messages."""
    books = orderbook_decode(spark, tables_dir).where("is_valid")
    runner.stream_topic_sink(orderbook_encode(books), "text", f"{topic_dir}/_checkpoint", path=topic_dir)
    return spark.read.text(topic_dir).select("value")


def quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes of the ``orderbook_messages`` table as a batch: the backfill of the stream."""
    configure(spark)
    return ops.orderbook_quotes(read_table(spark, tables_dir, "orderbook_messages"))


def ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, "ticker")


def trade_quote_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trade beside the order-book price in force at its time, and their gap in percent,
    to measure how far the two feeds differ. A trade delivered twice counts once."""
    trades = ticker(spark, tables_dir).select("product_id", "trade_id", "time", "side", "price").dropDuplicates(
        ["product_id", "trade_id"])
    in_force = quotes(spark, tables_dir).select(
        F.replace("symbol", F.lit("/"), F.lit("-")).alias("product_id"), F.col("ts").alias("time"),
        "ingest_time", "topic_partition", "msg_offset", "price",
    )
    matched = as_of_join(trades, in_force, "product_id", "time", ("ingest_time", "topic_partition", "msg_offset"))
    quote = F.col("match.price")
    return matched.select(
        "product_id", "trade_id", "time", "side", "price", F.col("match.time").alias("quote_ts"),
        quote.alias("quote_price"), F.when(quote != 0, 100 * (F.col("price") - quote) / quote).alias("gap_pct"),
    )


def orderbook_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best prices and depth of each symbol's book after every valid message."""
    configure(spark)
    return rebuild_books(decode_messages(read_table(spark, tables_dir, "orderbook_messages")).where("is_valid"))


def feed_missed_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades that heartbeats name but the ticker feed never delivered, as stretches of trade ids
    to request again."""
    beats = read_table(spark, tables_dir, "heartbeat")
    return missed_trades(ticker(spark, tables_dir), beats.select("product_id", F.col("last_trade_id").alias("trade_id")))


ISO_INSTANT_SQL = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})"

ORDERBOOK_DECODE_SQL = rf"""
WITH m AS (
  SELECT topic_partition, msg_offset, ingest_time,
         CASE WHEN json_valid(value) THEN json_extract_string(value, '$') END AS inner_text
  FROM orderbook_messages
),
o AS (
  SELECT *, CASE WHEN json_valid(inner_text) AND json_type(inner_text) = 'OBJECT' THEN inner_text END AS obj FROM m
),
f AS (
  SELECT topic_partition, msg_offset, ingest_time,
         CASE WHEN json_type(obj, '$.symbol') = 'VARCHAR' THEN json_extract_string(obj, '$.symbol') END AS sym,
         CASE WHEN json_type(obj, '$.timestamp') = 'VARCHAR'
               AND regexp_full_match(json_extract_string(obj, '$.timestamp'), '{ISO_INSTANT_SQL}')
              THEN TRY_CAST(json_extract_string(obj, '$.timestamp') AS TIMESTAMPTZ) END AS t,
         TRY_CAST(json_extract(obj, '$.bids') AS STRUCT(price DOUBLE, size DOUBLE)[]) AS b,
         TRY_CAST(json_extract(obj, '$.asks') AS STRUCT(price DOUBLE, size DOUBLE)[]) AS a,
         TRY_CAST(json_extract(obj, '$.reset') AS BOOLEAN) AS r
  FROM o
),
v AS (SELECT *, coalesce(sym IS NOT NULL AND t IS NOT NULL, false) AS ok FROM f)
SELECT topic_partition, msg_offset,
       CASE WHEN ok THEN sym END AS symbol,
       CASE WHEN ok THEN t END AS ts,
       CASE WHEN ok THEN coalesce(b, []) END AS bids,
       CASE WHEN ok THEN coalesce(a, []) END AS asks,
       CASE WHEN ok THEN coalesce(r, false) END AS reset,
       ok AS is_valid
FROM v
"""

QUOTES_SQL = rf"""
WITH d AS ({ORDERBOOK_DECODE_SQL.replace("SELECT topic_partition, msg_offset,\n       CASE WHEN ok", "SELECT topic_partition, msg_offset, ingest_time,\n       CASE WHEN ok")}),
q AS (
  SELECT topic_partition, msg_offset, ingest_time, symbol, ts,
         list_max(list_transform(list_filter(bids, lambda l: l.size > 0), lambda l: l.price)) AS best_bid,
         list_min(list_transform(list_filter(asks, lambda l: l.size > 0), lambda l: l.price)) AS best_ask
  FROM d WHERE is_valid
)
SELECT *, CASE WHEN best_bid IS NOT NULL AND best_ask IS NOT NULL THEN (best_bid + best_ask) / 2
               ELSE coalesce(best_bid, best_ask) END AS price
FROM q WHERE coalesce(best_bid, best_ask) IS NOT NULL
"""

TRADE_QUOTE_MATCH_SQL = rf"""
WITH t AS (SELECT DISTINCT ON (product_id, trade_id) product_id, trade_id, time, side, price FROM ticker),
q AS (
  SELECT replace(symbol, '/', '-') AS product_id, ts AS quote_ts,
         max_by(price, (ingest_time, topic_partition, msg_offset)) AS quote_price
  FROM ({QUOTES_SQL}) GROUP BY 1, 2
)
SELECT t.product_id, trade_id, time, side, price, quote_ts, quote_price,
       CASE WHEN quote_price <> 0 THEN 100 * (price - quote_price) / quote_price END AS gap_pct
FROM t ASOF LEFT JOIN q ON t.product_id = q.product_id AND t.time >= q.quote_ts
"""

FEED_MISSED_TRADES_SQL = """
WITH t AS (SELECT DISTINCT ON (product_id, trade_id) product_id, trade_id, time FROM ticker),
m AS (SELECT DISTINCT product_id, last_trade_id AS id FROM heartbeat h
      WHERE NOT EXISTS (FROM t WHERE t.product_id = h.product_id AND t.trade_id = h.last_trade_id)),
b AS (SELECT m.*, t.trade_id AS after_trade_id, t.time AS after_time FROM m ASOF LEFT JOIN t
      ON m.product_id = t.product_id AND m.id >= t.trade_id)
SELECT b.product_id, after_trade_id, after_time, t.trade_id AS before_trade_id, t.time AS before_time, count(*) AS missed
FROM b ASOF LEFT JOIN t ON b.product_id = t.product_id AND b.id <= t.trade_id GROUP BY ALL
"""
