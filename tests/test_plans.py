from __future__ import annotations

import pytest

from tessera.plans import air, udfs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_caller_functions_do_use_python(spark, sf001):
    assert "ArrowEvalPython" in _plan(udfs.reading_times(spark, sf001))
    assert "MapInPandas" in _plan(udfs.log_urls(spark, sf001))
    assert "MapInPandas" in _plan(udfs.ticker_vwap(spark, sf001))


def test_filters_and_columns_reach_the_readings_scan(spark, sf001):
    df = air.hourly_peak(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(parameter,pm10)" in plan
    scan = [line for line in plan.splitlines() if "readings.parquet" in line and "ReadSchema" in line]
    assert scan and all("units" not in line for line in scan)
