"""Bounded samples of labelled rows for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _chosen(text_col: str, share: Column | float) -> Column:
    return F.pmod(F.xxhash64(F.col(text_col)), F.lit(1_000_000)) < share * 1_000_000


def bounded_sample(df: DataFrame, column: str, at_most: int) -> DataFrame:
    """About ``at_most`` rows of ``df``, or all where there are fewer.

    Rows are chosen by a hash of one column, so the sample does not depend on how the table
    is split. Equal values are chosen together: give ``df`` distinct values there, or the
    sample may exceed its bound.
    """
    return df.where(_chosen(column, F.lit(min(1.0, at_most / max(1, df.count())))))


def bounded_sample_by_label(df: DataFrame, label: str, text_col: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, or all where there are fewer, chosen alike."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, n in sorted(counts.items(), key=str):
        share = F.when(F.col(label) == value, min(1.0, per_label / n)).otherwise(share)
    return df.where(_chosen(text_col, share))
