"""Gaps in a numbered feed, found from a second channel that names some of its messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def missed_trades(received: DataFrame, reported: DataFrame, block_ids: int = 100_000) -> DataFrame:
    """Stretches between received trades that hold reported trades which never arrived.

    ``received`` has product_id, trade_id and time, ``reported`` product_id and trade_id; both may
    repeat rows. One row per stretch: the received trades just below and above it (null where
    there is none) and how many different reported trades are missing in it.

    Trade ids are cut into blocks of ``block_ids``, so a product with most trades is spread over
    many tasks; what lies beyond a block's edges comes from one row per product and block.
    """
    got = F.struct("trade_id", "time").alias("got")
    rows = received.select("product_id", "trade_id", got).unionByName(
        reported.select("product_id", "trade_id"), allowMissingColumns=True
    ).where("product_id is not null and trade_id is not null")
    known = rows.groupBy("product_id", F.floor(F.col("trade_id") / block_ids).alias("block"), "trade_id").agg(
        F.max("got").alias("got"))
    # What follows a row is what precedes it in falling order. Such a frame only grows, where one that
    # ends with the partition would be gone through anew for each row.
    in_block, earlier = Window.partitionBy("product_id", "block"), (Window.unboundedPreceding, -1)
    below = F.last("got", ignorenulls=True).over(in_block.orderBy("trade_id").rowsBetween(*earlier))
    above = F.last("got", ignorenulls=True).over(in_block.orderBy(F.desc("trade_id")).rowsBetween(*earlier))
    missing = known.select("*", below.alias("below"), above.alias("above")).where("got is null")
    blocks = Window.partitionBy("product_id")
    edges = known.groupBy("product_id", "block").agg(F.min("got").alias("low"), F.max("got").alias("high")).select(
        "product_id", "block",
        F.last("high", ignorenulls=True).over(blocks.orderBy("block").rowsBetween(*earlier)).alias("before"),
        F.last("low", ignorenulls=True).over(blocks.orderBy(F.desc("block")).rowsBetween(*earlier)).alias("behind"),
    )
    return missing.join(edges, on=["product_id", "block"]).groupBy(
        "product_id", F.coalesce("below", "before").alias("after"), F.coalesce("above", "behind").alias("next")
    ).agg(F.count("*").alias("missed")).select(
        "product_id", F.col("after.trade_id").alias("after_trade_id"), F.col("after.time").alias("after_time"),
        F.col("next.trade_id").alias("before_trade_id"), F.col("next.time").alias("before_time"), "missed",
    )
