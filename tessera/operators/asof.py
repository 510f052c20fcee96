"""As-of join: each row of one table beside the row of another that was in force at its time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_block(at: Column | str, seconds: int) -> Column:
    """Number of the epoch-aligned block of ``seconds`` that holds a moment."""
    return F.floor(F.unix_micros(at) / (seconds * 1_000_000))


def as_of_join(
    left: DataFrame, right: DataFrame, key: str, at: str, ties: tuple[str, ...] = (), block_seconds: int = 600
) -> DataFrame:
    """``left`` with ``match``: the ``right`` row of the same ``key`` with the latest ``at`` not after
    its own, as a struct; among equal times the last by ``ties``. Null where there is none,
    also for a null key or time.

    Time is cut into blocks, so a key that holds most rows is spread over many tasks: each
    block is merged in order, and what was in force when it began comes from one row per
    key and block.
    """
    kind = right.schema.simpleString()
    known = right.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(
        key, F.col(at).alias("_at"), F.struct(at, *ties).alias("_rank"), F.struct(*right.columns).alias("_right"),
        F.lit(None).cast(left.schema).alias("_left"),
    )
    asked = left.select(
        key, F.col(at).alias("_at"), F.lit(None).cast(known.schema["_rank"].dataType).alias("_rank"),
        F.lit(None).cast(kind).alias("_right"), F.struct(*left.columns).alias("_left"),
    )
    rows = known.unionByName(asked).withColumn("_block", time_block("_at", block_seconds))
    # At equal times a left row comes behind all right rows.
    in_block = Window.partitionBy(key, "_block").orderBy(
        "_at", F.col("_left").isNotNull(), "_rank"
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    at_start = rows.groupBy(key, "_block").agg(F.max_by("_right", "_rank").alias("_last")).select(
        key, "_block", F.last("_last", ignorenulls=True).over(earlier).alias("_before")
    )
    merged = rows.withColumn("_match", F.last("_right", ignorenulls=True).over(in_block)).where("_left is not null")
    return merged.join(at_start, on=[key, "_block"], how="left").select(
        "_left.*", F.coalesce("_match", "_before").alias("match")
    )
