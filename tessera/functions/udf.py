"""Caller-function extension points: per value, per row to many rows, and per key and window.

All three move data to Python workers in Arrow batches; they are for logic that native
expressions cannot state. The library's own operators never use them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def udf_scalar(
    df: DataFrame,
    col: str,
    fn: Callable,
    return_type: T.DataType,
    out: str | None = None,
    vectorized: bool = False,
) -> DataFrame:
    """Add ``out`` (default: replace ``col``) holding ``fn`` applied to each value of ``col``.

    ``vectorized=False`` calls ``fn`` once per value, exchanging Arrow batches with the
    worker; ``vectorized=True`` calls it once per batch with a pandas Series."""
    if vectorized:
        wrapped = F.pandas_udf(fn, return_type)
    else:
        wrapped = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(out or col, wrapped(F.col(col)))


def udf_flat_map(
    df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: T.StructType | str
) -> DataFrame:
    """Rows produced by ``fn`` for every input row, zero or more each, via ``mapInPandas``.

    ``fn`` receives one row as a dict and yields tuples in ``schema`` order."""
    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    names = [f.name for f in out_schema.fields]

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [out for rec in batch.to_dict("records") for out in fn(rec)]
            yield pd.DataFrame.from_records(rows, columns=names)

    return df.mapInPandas(per_batch, out_schema)


def udf_window_process(
    df: DataFrame,
    key: str,
    time_col: str,
    size: str,
    fn: Callable[[pd.DataFrame], pd.DataFrame | tuple | None],
    schema: T.StructType | str,
) -> DataFrame:
    """``fn`` applied to all rows of each (key, tumbling window), emitting zero or one row.

    The rows reach ``fn`` as one pandas frame with ``window_start`` and ``window_end``
    columns added; ``fn`` returns ``None`` or one row (a tuple in ``schema`` order, or a
    frame of zero or one row; more raise an error). Windows are sorted within their
    partition and handed over one after the other, so a task holds one window at a time.
    """
    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    names = [f.name for f in out_schema.fields]
    windowed = df.withColumn("_w", F.window(time_col, size)).select(
        "*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
    ).drop("_w")

    def one_row(parts: list[pd.DataFrame]) -> list[tuple]:
        out = fn(pd.concat(parts, ignore_index=True))
        if isinstance(out, pd.DataFrame):
            if len(out) > 1:
                raise ValueError(f"a window function may return one row, not {len(out)}")
            return list(out[names].itertuples(index=False, name=None))
        return [] if out is None else [tuple(out)]

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, current = [], None
        for batch in batches:
            records = []
            for values, part in batch.groupby([key, "window_start"], sort=False, dropna=False):
                window = tuple(None if pd.isna(v) else v for v in values)
                if held and window != current:
                    records += one_row(held)
                    held = []
                held.append(part)
                current = window
            yield pd.DataFrame.from_records(records, columns=names)
        if held:
            yield pd.DataFrame.from_records(one_row(held), columns=names)

    return windowed.repartition(key, "window_start").sortWithinPartitions(key, "window_start").mapInPandas(
        per_partition, out_schema
    )
