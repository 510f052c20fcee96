"""Shards of bounded size by extendible hashing.

Every row has a path of 60 bits. A shard is a bit prefix: one that holds too many bytes
splits on its next bit, the others stay as they are, until every shard fits. The directory
maps prefixes to shards and is worked out from byte totals per prefix, never from rows
gathered in one place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.expressions import if_small, numbered
from tessera.session import cut_lineage

KEY_BITS, PATH_BITS = 40, 60
DIRECTORY_BROADCAST_ROWS = 1_000_000


def _prefix(path: Column, depth: int) -> Column:
    return F.shiftright(path, PATH_BITS - depth)


def _directory(rows: DataFrame, bits: int, max_bytes: int) -> DataFrame:
    """(cell, depth, shard_bytes, shard_rows) for the ``bits``-bit cells of ``rows``: the
    shortest prefix of the cell that fits, or null where even the whole cell is too large.

    Splitting one bit at a time gives the same prefixes; totals of all depths at once save
    the rounds.
    """
    cells = cut_lineage(rows.groupBy(_prefix(F.col("path"), bits).alias("cell")).agg(
        F.sum("size").alias("bytes"), F.count("*").alias("n")
    ))
    ladder = cells.select(
        "cell", "bytes", "n", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")
    ).withColumn("prefix", F.expr(f"shiftright(cell, {bits} - depth)"))
    fitting = ladder.groupBy("depth", "prefix").agg(
        F.sum("bytes").alias("bytes"), F.sum("n").alias("n")
    ).where((F.col("bytes") <= max_bytes) | (F.col("n") == 1))
    chosen = ladder.select("cell", "depth", "prefix").join(
        fitting, on=["depth", "prefix"]
    ).groupBy("cell").agg(F.min(F.struct("depth", "bytes", "n")).alias("at"))
    return cut_lineage(cells.select("cell").join(chosen, on="cell", how="left").select(
        "cell", F.col("at.depth").alias("depth"),
        F.col("at.bytes").alias("shard_bytes"), F.col("at.n").alias("shard_rows"),
    ))


def assign_shards(
    docs: DataFrame, max_bytes: int, size: Column, id_col: str = "doc_id"
) -> DataFrame:
    """``docs`` with ``shard`` (its bit prefix after an ``s``), ``shard_bytes``,
    ``shard_rows`` and ``over_limit``; columns of those names are replaced.

    The first 40 bits of a row's path hash its id. Where rows that share an id, null included,
    overfill even that, they are numbered and part on the last 20 bits, which hash the
    number; so a repeated id may fill many shards, and no other row is written for it. A null size counts as 0. A single row larger than ``max_bytes`` gets a shard
    of its own, marked ``over_limit``. An empty table gives no rows.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    key = F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 64 - KEY_BITS)
    rows = docs.select(
        F.struct("*").alias("row"), F.coalesce(size, F.lit(0)).cast("bigint").alias("size"),
        F.shiftleft(key, PATH_BITS - KEY_BITS).alias("path"),
    )

    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    first = min(KEY_BITS, math.ceil(math.log2(total / max_bytes + 1)) + 6)
    placed, waiting = [], rows
    # Cells of the first level are far smaller than a shard. Only one that a huge row or a
    # repeated id overfills is looked at again by longer prefixes.
    for bits in sorted({first, KEY_BITS, PATH_BITS}):
        if bits == PATH_BITS:
            number = F.shiftrightunsigned(F.xxhash64("row_id"), 64 - PATH_BITS + KEY_BITS)
            waiting = numbered(waiting).select("row", "size", (F.col("path") + number).alias("path"))
        directory = _directory(waiting, bits, max_bytes)
        last = bits == PATH_BITS
        known = directory if last else directory.where("depth is not null")
        entries = if_small(known.withColumn(
            "depth", F.coalesce("depth", F.lit(bits))
        ), DIRECTORY_BROADCAST_ROWS)
        located = waiting.withColumn("cell", _prefix(F.col("path"), bits))
        placed.append(located.join(entries, on="cell"))
        full = directory.where("depth is null")
        if last or full.limit(1).count() == 0:
            break
        waiting = located.join(
            if_small(full.select("cell"), DIRECTORY_BROADCAST_ROWS), on="cell", how="left_semi"
        ).drop("cell")

    result = placed[0]
    for more in placed[1:]:
        result = result.unionByName(more)
    own = {"shard", "shard_bytes", "shard_rows", "over_limit"}
    return result.select(
        *[F.col("row").getField(c).alias(c) for c in docs.columns if c not in own],
        F.concat(F.lit("s"), F.substring(
            F.lpad(F.bin("path"), PATH_BITS, "0"), F.lit(1), F.col("depth")
        )).alias("shard"),
        "shard_bytes", "shard_rows",
        (F.coalesce("shard_bytes", F.lit(max_bytes + 1)) > max_bytes).alias("over_limit"),
    )


def write_shards(docs: DataFrame, path: str, max_bytes: int, text_col: str = "text") -> None:
    """Write ``docs`` as Parquet below ``path``, one folder per shard of at most
    ``max_bytes`` of text. Fails when ``path`` exists."""
    assign_shards(docs, max_bytes, F.octet_length(text_col)).drop(
        "shard_bytes", "shard_rows", "over_limit"
    ).repartition("shard").write.partitionBy("shard").parquet(path)
