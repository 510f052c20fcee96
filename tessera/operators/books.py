"""Order books rebuilt from snapshots and changes.

A book is the outcome of all messages since the last snapshot, so a plain replay would take
each symbol's whole history in one task. Here time is cut into blocks. The levels that are
open when a block begins follow from the last change of each price in the blocks before, and
with them every block is replayed on its own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.asof import time_block

BLOCK_SECONDS = 600
ORDER = ("ts", "ingest_time", "topic_partition", "msg_offset")
_CHANGES = "array<struct<price:double,open:boolean>>"


class _Side:
    """Open prices of one side, and the best of them. ``sign`` is -1 for bids."""

    def __init__(self, sign: int):
        self.sign, self.open, self.heap = sign, set(), []

    def change(self, prices: list[float], stay: list[bool]) -> None:
        for price, opens in zip(prices, stay):
            if not opens:
                self.open.discard(price)
            elif price not in self.open:
                self.open.add(price)
                heapq.heappush(self.heap, self.sign * price)

    def best(self) -> float | None:
        while self.heap and self.sign * self.heap[0] not in self.open:
            heapq.heappop(self.heap)
        return self.sign * self.heap[0] if self.heap else None


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The book after every message. Each block comes in order, behind its opening levels."""
    names = ["topic_partition", "msg_offset", "symbol", "ts", "best_bid", "best_ask", "bid_levels", "ask_levels"]
    block, bids, asks = None, _Side(-1), _Side(1)
    for batch in batches:
        symbols, blocks, resets, opening, *changes = (batch.column(i).to_pylist() for i in range(4, 12))
        tops = []
        for symbol, number, reset, *levels in zip(symbols, blocks, resets, *changes):
            if reset or (symbol, number) != block:
                block, bids, asks = (symbol, number), _Side(-1), _Side(1)
            bids.change(*levels[:2])
            asks.change(*levels[2:])
            tops.append((bids.best(), asks.best(), len(bids.open), len(asks.open)))
        kinds = (pa.float64(), pa.float64(), pa.int64(), pa.int64())
        columns = [pa.array(c, k) for c, k in zip(zip(*tops) if tops else [()] * 4, kinds)]
        out = pa.RecordBatch.from_arrays([*(batch.column(i) for i in (0, 1, 4, 2)), *columns], names)
        yield out.filter(pa.array([not o for o in opening], pa.bool_()))


def rebuild_books(books: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Best bid, best ask and number of levels on each side after every message.

    ``books`` are decoded messages: topic_partition, msg_offset, ingest_time, symbol, ts, bids,
    asks and reset. A symbol's messages apply by ts, then ingest time, partition and offset. A
    reset empties both sides first; a size above 0 opens a price, any other closes it, and
    levels without price or size are ignored. A side without levels has a null best price.
    """

    def changes(levels: str) -> Column:
        known = F.filter(levels, lambda lv: lv["price"].isNotNull() & lv["size"].isNotNull())
        return F.transform(known, lambda lv: F.struct(lv["price"].alias("price"), (lv["size"] > 0).alias("open")))

    messages = books.select(
        "topic_partition", "msg_offset", "ts", "ingest_time", "symbol", time_block("ts", block_seconds).alias("block"),
        "reset", F.lit(False).alias("opening"), changes("bids").alias("bids"), changes("asks").alias("asks"),
    )
    rows = messages.unionByName(_opening_levels(messages), allowMissingColumns=True)
    in_order = rows.repartition("symbol", "block").sortWithinPartitions("symbol", "block", F.desc("opening"), *ORDER)
    return in_order.select(
        "topic_partition", "msg_offset", "ts", "ingest_time", "symbol", "block", "reset", "opening",
        *[F.col(f"{side}.{field}").alias(f"{side}_{field}") for side in ("bids", "asks") for field in ("price", "open")],
    ).mapInArrow(
        _replay, "topic_partition int, msg_offset bigint, symbol string, ts timestamp, "
                 "best_bid double, best_ask double, bid_levels bigint, ask_levels bigint"
    )


def _opening_levels(messages: DataFrame) -> DataFrame:
    """One row per symbol and block that begins with open levels, shaped like a message."""
    order = F.struct(*ORDER)
    by_symbol = Window.partitionBy("symbol").orderBy("block")
    later = by_symbol.rowsBetween(1, Window.unboundedFollowing)
    blocks = messages.groupBy("symbol", "block").agg(F.max(F.when(F.col("reset"), order)).alias("last_reset")).withColumn(
        "number", F.row_number().over(by_symbol)
    ).select(
        "symbol", "block", "last_reset", "number",
        # The last block that may still open with a level of this one.
        F.coalesce(F.min(F.when(F.col("last_reset").isNotNull(), F.col("number"))).over(later),
                   F.max("number").over(later)).alias("until"),
    )
    sides = F.explode(F.map_from_arrays(F.array(F.lit("bids"), F.lit("asks")), F.array("bids", "asks"))).alias("side", "levels")
    changes = messages.select("symbol", "block", order.alias("at"), sides).select(
        "symbol", "block", "at", "side", F.posexplode("levels").alias("place", "level")
    ).groupBy("symbol", "block", "side", F.col("level.price").alias("price")).agg(
        F.max(F.struct("at", "place", "level.open")).alias("last")
    )
    of_price = Window.partitionBy("symbol", "side", "price").orderBy("number")
    lasting = changes.join(blocks, on=["symbol", "block"]).where(
        F.col("last_reset").isNull() | (F.col("last.at") >= F.col("last_reset"))
    ).withColumn("until", F.least("until", F.lead("number").over(of_price))).where("last.open and until > number")
    carried = lasting.select("symbol", "side", "price", F.explode(F.sequence(F.col("number") + 1, "until")).alias("number"))
    level = F.struct("price", F.lit(True).alias("open"))
    return carried.groupBy("symbol", "number").agg(
        *[F.collect_list(F.when(F.col("side") == side, level)).cast(_CHANGES).alias(side) for side in ("bids", "asks")]
    ).join(blocks.select("symbol", "number", "block"), on=["symbol", "number"]).select(
        "symbol", "block", "bids", "asks", F.lit(False).alias("reset"), F.lit(True).alias("opening")
    )
