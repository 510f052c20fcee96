"""Price candles that late trades correct, however late they come.

No state is kept in the stream. Each batch finds the trades that were not seen before, adds
them to the table of known trades, and writes what they contribute to each candle. Such parts
merge in any order, so the candles do not depend on how the feed was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.streaming.runner import existing, run

KEYS = ("window_start", "product_id")


def candle_parts(trades: DataFrame) -> DataFrame:
    """What a set of different trades contributes to each one-minute candle."""
    at = F.struct("time", "trade_id", "price")
    return trades.groupBy(F.date_trunc("minute", "time").alias("window_start"), "product_id").agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.count("*").alias("trades"), F.sum("last_size").alias("volume"),
        F.sum(F.col("price") * F.col("last_size")).alias("turnover"),
    )


def merge_parts(parts: DataFrame) -> DataFrame:
    """Candles from their parts: the earliest trade opens and the latest closes; among equal
    times the smallest trade_id opens and the largest closes."""
    merged = parts.groupBy(*KEYS).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"),
        *[F.sum(c).alias(c) for c in ("trades", "volume", "turnover")],
    )
    return merged.select(
        *KEYS, F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"), "trades", "volume",
        F.when(F.col("volume") != 0, F.col("turnover") / F.col("volume")).alias("vwap"),
    )


def build_candles(ticks: DataFrame, work_dir: str, seconds: float | None = None) -> DataFrame:
    """Candles of all ticks that the stream has given so far, over all runs in ``work_dir``.

    A trade is known by product and trade id, and its copies agree in time, so a batch only
    looks into the hours that it touches. Whatever a batch writes carries its number; a batch
    that is done again writes the same once more."""
    spark = ticks.sparkSession

    def take(batch: DataFrame, batch_id: int) -> None:
        trades = batch.where("time is not null").select(
            "product_id", "trade_id", "time", "price", "last_size", F.date_format("time", "yyyyMMddHH").alias("hour")
        ).dropDuplicates(["product_id", "trade_id"]).persist()
        hours = [r.hour for r in trades.select("hour").distinct().collect()]  # few: one number per hour
        known = existing(spark, [f"{work_dir}/trades/hour={hour}" for hour in hours])
        new = trades
        if known:
            seen = spark.read.schema("product_id string, trade_id long, hour string, batch long").option(
                "basePath", f"{work_dir}/trades").parquet(*known).where(F.col("batch") < batch_id)
            new = trades.join(seen, on=["product_id", "trade_id"], how="left_anti")
        new = new.persist()
        candle_parts(new).write.mode("overwrite").parquet(f"{work_dir}/parts/_batch={batch_id}")
        new.select("product_id", "trade_id", "hour", F.lit(batch_id).alias("batch")).repartition("hour").write.mode(
            "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch").parquet(f"{work_dir}/trades")
        new.unpersist()
        trades.unpersist()

    run(ticks.writeStream.foreachBatch(take).option("checkpointLocation", f"{work_dir}/checkpoint"), seconds)
    kind = candle_parts(spark.createDataFrame([], "time timestamp, product_id string, trade_id long, price double, last_size double"))
    if not existing(spark, [f"{work_dir}/parts"]):
        return merge_parts(kind)
    return merge_parts(spark.read.schema(kind.schema).parquet(f"{work_dir}/parts"))
