"""Jobs showing that a caller's own Python functions compose with the library's tables.

- Per value: parse each reading's ISO-8601 text with the caller's parser into a timestamp.
- Per row to many rows: list every URL written in each access-log line, with its host.
- Per key and window: a volume-weighted average price per product and one-minute window,
  emitted only for windows with at least two trades.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.functions.udf import udf_flat_map, udf_scalar, udf_window_process
from tessera.session import configure, read_table

_URL = re.compile(r"""https?://[^\s"]+""")


def parse_reading_time(text: str | None) -> datetime | None:
    """Caller-side ISO-8601 parser: the instant in UTC, or None for text it cannot read."""
    if not text:
        return None
    try:
        stamp = datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if stamp.tzinfo is None:
        return None
    return stamp.astimezone(timezone.utc)


def urls_of_line(row: dict):
    """Caller-side splitter: one (url, host) per URL written in a log line."""
    for url in _URL.findall(row["value"] or ""):
        host = re.split(r"[/:?#]", url.split("://", 1)[1], maxsplit=1)[0]
        yield (url, host)


VWAP_SCHEMA = "product_id string, window_start timestamp, window_end timestamp, trades long, vwap double"


def window_vwap(trades: pd.DataFrame) -> tuple | None:
    """Caller-side window function: VWAP of a window's trades, no row below two trades."""
    if len(trades) < 2:
        return None
    price = trades["price"].to_numpy()
    size = trades["last_size"].to_numpy()
    volume = size.sum()
    vwap = float((price * size).sum() / volume) if volume else None
    first = trades.iloc[0]
    return (first["product_id"], first["window_start"], first["window_end"], len(trades), vwap)


def reading_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    readings = read_table(spark, tables_dir, "readings").select("sensors_id", "parameter", "datetime")
    return udf_scalar(readings, "datetime", parse_reading_time, T.TimestampType(), out="reading_time")


def log_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    lines = read_table(spark, tables_dir, "access_log").select("value")
    return udf_flat_map(lines, urls_of_line, "url string, host string")


def ticker_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    ticks = read_table(spark, tables_dir, "ticker").select("product_id", "price", "last_size", "time")
    return udf_window_process(ticks, "product_id", "time", "1 minute", window_vwap, VWAP_SCHEMA)
