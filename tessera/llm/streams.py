"""Groups that are read as a stream: rows come sorted by group, and a task holds one row of a
group at a time, so a group of any size fits."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from collections.abc import Iterator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def digest_in_order(rows: DataFrame, key: str, order: Column, line: Column, separator: str) -> DataFrame:
    """(``key``, digest): SHA-256 in lower-case hexadecimal of each key's lines in order, put
    together with ``separator`` between them. A null line counts as empty. The key is a
    bigint or binary column."""
    kind = rows.schema[key].dataType.simpleString()
    join = separator.encode()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(done: list[tuple]) -> pa.RecordBatch:
            keys, values = zip(*done) if done else ((), ())
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary() if kind == "binary" else pa.int64()), pa.array(values, pa.string())],
                [key, "digest"],
            )

        current, running = None, None
        for batch in batches:
            done = []
            for this, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if running is None or this != current:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = this, hashlib.sha256()
                else:
                    running.update(join)
                running.update((text or "").encode())
            yield batch_of(done)
        if running is not None:
            yield batch_of([(current, running.hexdigest())])

    return (
        rows.select(key, line.cast("string").alias("_line"), order.alias("_order"))
        .repartition(key).sortWithinPartitions(key, "_order").select(key, "_line")
        .mapInArrow(digests, f"{key} {kind}, digest string")
    )
