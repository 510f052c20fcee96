"""Order-book message codec: JSON objects, optionally wrapped once more as a JSON string.

Both layers are read as the first of two elements of a JSON array. Cut-off text, or text
behind the value, then spoils the array or its length, instead of being passed over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import ISO_INSTANT

LEVEL = T.StructType([T.StructField("price", T.DoubleType()), T.StructField("size", T.DoubleType())])
LEVELS = T.ArrayType(LEVEL)

WIRE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("bids", LEVELS),
    T.StructField("asks", LEVELS),
    T.StructField("reset", T.BooleanType()),
])

# ISO-8601 in UTC with six fractional digits, as the wire format writes it.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _empty_levels() -> Column:
    return F.array().cast(LEVELS)


def _with_empty(text: Column, kind: str) -> Column:
    """The JSON value that a text consists of and an empty object, as an array of two."""
    return F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), f"array<{kind}>")


def orderbook_decode(messages: DataFrame, col: str = "value") -> DataFrame:
    """Typed books from message text: ``symbol, ts, bids, asks, reset, is_valid`` replace
    ``col``. A message is valid when it holds a string symbol and an ISO-8601 timestamp
    with an offset; a missing side is an empty array and a missing ``reset`` is false.
    Invalid messages keep their row with ``is_valid`` false and null fields."""
    others = [c for c in messages.columns if c != col]
    # Each one-row inline materialises what is parsed, so the fields, the validity test and
    # later filters read it instead of parsing the message text again each.
    outer = messages.select(*others, F.inline(F.array(F.struct(_with_empty(F.col(col), "string").alias("_outer")))))
    text = F.when(F.size("_outer") == 2, F.get("_outer", F.lit(0)))
    books = outer.select(*others, F.inline(F.array(F.struct(
        _with_empty(text, WIRE_SCHEMA.simpleString()).alias("_books"),
        F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), "$.symbol", "variant")).alias("_kind"),
    ))))
    parsed = books.select(*others, F.when(
        (F.size("_books") == 2) & (F.col("_kind") == "STRING"), F.get("_books", F.lit(0))
    ).alias("_book"))
    stamp = F.col("_book.timestamp")
    ts = F.when(stamp.rlike(ISO_INSTANT), stamp.try_cast("timestamp"))
    stamped = parsed.select(*others, "_book", F.inline(F.array(F.struct(ts.alias("_ts")))))
    b = F.col("_book")
    ok = F.coalesce(b["symbol"].isNotNull() & F.col("_ts").isNotNull(), F.lit(False))
    valid = stamped.select(*others, "_book", "_ts", ok.alias("is_valid"))
    v = F.col("is_valid")
    return valid.select(
        *others,
        F.when(v, b["symbol"]).alias("symbol"),
        F.when(v, F.col("_ts")).alias("ts"),
        F.when(v, F.coalesce(b["bids"], _empty_levels())).alias("bids"),
        F.when(v, F.coalesce(b["asks"], _empty_levels())).alias("asks"),
        F.when(v, F.coalesce(b["reset"], F.lit(False))).alias("reset"),
        "is_valid",
    )


def orderbook_encode(books: DataFrame, double_encoded: bool = True) -> DataFrame:
    """One ``value`` message per book: the JSON object of symbol, timestamp (UTC, six
    fractional digits, '+00:00'), bids, asks and reset, wrapped once more as a JSON string
    when ``double_encoded``. Doubles are written so that they read back exactly."""
    stamp = F.concat(F.date_format("ts", WIRE_TIME_FORMAT), F.lit("+00:00"))
    obj = F.to_json(
        F.struct(
            F.col("symbol").alias("symbol"),
            stamp.alias("timestamp"),
            F.col("bids").alias("bids"),
            F.col("asks").alias("asks"),
            F.col("reset").alias("reset"),
        )
    )
    if double_encoded:
        # A one-element JSON array of the text, without its brackets, is the text as a
        # JSON string literal.
        obj = F.regexp_replace(F.to_json(F.array(obj)), r"^\[|\]$", "")
    return books.select(obj.alias("value"))


def best_bid(bids: Column | str) -> Column:
    """Highest bid price with a size above zero, or null."""
    levels = F.filter(bids, lambda lv: lv["size"] > 0)
    return F.array_max(F.transform(levels, lambda lv: lv["price"]))


def best_ask(asks: Column | str) -> Column:
    """Lowest ask price with a size above zero, or null."""
    levels = F.filter(asks, lambda lv: lv["size"] > 0)
    return F.array_min(F.transform(levels, lambda lv: lv["price"]))
