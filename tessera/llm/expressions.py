"""Column helpers for text held in one row: naming an intermediate array, prefix sums and
pattern matches with their positions. All are native expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

WORD_GAP = "[\\x20\\x09-\\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` names it.

    An array that a lambda reads must be bound this way: the optimizer may otherwise move
    its expression into the lambda and evaluate it once per element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text, in order: runs of anything but ASCII white space."""
    return F.filter(F.split(text, WORD_GAP), lambda w: w != "")


def positions(first: Column | int, last: Column) -> Column:
    """The whole numbers from ``first`` to ``last``; empty when there are none."""
    first = F.lit(first) if isinstance(first, int) else first
    return F.when(last >= first, F.sequence(first, last)).otherwise(
        F.array().cast("array<int>")
    )


def running_sums(numbers: Column) -> Column:
    """Sum of each element and all before it, in O(n log n): each pass adds the element
    twice as far back as the pass before."""

    def add_from_behind(sums: Column, power: Column) -> Column:
        back = F.pow(F.lit(2), power).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.when(i >= back, F.get(sums, i - back)).otherwise(F.lit(0))
        )

    passes = F.ceil(F.log2(F.size(numbers) + 1)).cast("int")
    return F.aggregate(
        positions(0, passes), numbers.cast("array<bigint>"), add_from_behind
    )


def match_spans(text: Column, pattern: str, value_group: int = 0) -> Column:
    """Leftmost non-overlapping matches as array<struct<start, end, value>>: code points,
    end exclusive, and the text of ``value_group``."""
    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")

    def located(found: Column) -> Column:
        values = found if value_group == 0 else F.regexp_extract_all(
            text, F.lit(pattern), F.lit(value_group)
        )
        gaps = F.split(text, pattern, -1)
        return let(values, lambda value: let(
            running_sums(F.zip_with(
                F.slice(gaps, F.lit(1), F.size(found)), found,
                lambda gap, match: (F.length(gap) + F.length(match)).cast("bigint"),
            )),
            lambda ends: F.transform(found, lambda match, i: F.struct(
                (F.get(ends, i) - F.length(match)).alias("start"),
                F.get(ends, i).alias("end"),
                F.get(value, i).alias("value"),
            )),
        ))

    return let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: F.when(F.size(found) == 0, none).otherwise(located(found)),
    )


def numbered(df: DataFrame, name: str = "row_id") -> DataFrame:
    """``df`` written to the shared checkpoint folder with a number for each row, so that
    equal rows stay apart and keep their numbers when an executor is lost."""
    return cut_lineage(df.withColumn(name, F.monotonically_increasing_id()))


def if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast only when it is known to hold ``max_rows`` at most; a
    larger one is left to a shuffled join. ``df`` should be written or cached: it is
    counted here."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
