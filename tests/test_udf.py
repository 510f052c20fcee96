from __future__ import annotations

import math
import os

import pandas as pd
import pytest
import pyarrow.parquet as pq

from tessera.functions.udf import udf_window_process
from tessera.plans import udfs


def _table(tables: str, name: str) -> pd.DataFrame:
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pandas()


def test_reading_times_match_python(spark, sf001):
    got = udfs.reading_times(spark, sf001).toPandas()
    raw = list(_table(sf001, "readings")["datetime"])
    want = [udfs.parse_reading_time(t) for t in raw]
    assert len(got) == len(want)
    got_set = sorted((str(a), None if pd.isna(b) else b.to_pydatetime().replace(tzinfo=None)) for a, b in zip(got["datetime"], got["reading_time"]))
    want_set = sorted((str(a), None if b is None else b.replace(tzinfo=None)) for a, b in zip(raw, want))
    assert got_set == want_set


def test_log_urls_match_python(spark, sf001):
    got = sorted(map(tuple, udfs.log_urls(spark, sf001).toPandas().itertuples(index=False)))
    want = sorted(
        out for v in _table(sf001, "access_log")["value"] for out in udfs.urls_of_line({"value": v})
    )
    assert got == want and got


def test_ticker_vwap_matches_pandas(spark, sf001):
    got = udfs.ticker_vwap(spark, sf001).toPandas()
    ticks = _table(sf001, "ticker")
    ticks["window_start"] = ticks["time"].dt.floor("1min")
    want = {}
    for (product, start), w in ticks.groupby(["product_id", "window_start"]):
        if len(w) >= 2:
            want[(product, start.tz_convert("UTC").tz_localize(None))] = (
                len(w), (w["price"] * w["last_size"]).sum() / w["last_size"].sum())
    assert len(got) == len(want)
    for r in got.itertuples(index=False):
        key = (r.product_id, pd.Timestamp(r.window_start).tz_localize(None) if pd.Timestamp(r.window_start).tzinfo is None else pd.Timestamp(r.window_start).tz_convert("UTC").tz_localize(None))
        n, vwap = want[key]
        assert r.trades == n and math.isclose(r.vwap, vwap, rel_tol=1e-9)


def test_window_function_sees_whole_windows_and_gives_one_row(spark):
    rows = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, null, 'busy') AS k", "timestamp_seconds(id div 10000 * 60) AS time")
    got = udf_window_process(
        rows, "k", "time", "1 minute", lambda w: (w["k"].iloc[0], len(w)), "k string, n long").collect()
    assert sorted((str(r.k), r.n) for r in got) == sorted(
        [("None", n) for n in (3334, 3333, 3333)] + [("busy", n) for n in (6666, 6667, 6667)])
    with pytest.raises(Exception, match="may return one row"):
        udf_window_process(rows, "k", "time", "1 minute", lambda w: w[["k"]].head(2), "k string").collect()
