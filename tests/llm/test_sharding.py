from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.llm import jobs
from tessera.llm.sharding import assign_shards, write_shards


def test_every_shard_fits_and_no_split_was_needless(spark):
    rows = [(i, i % 97 + 1) for i in range(3000)] + [(7, 50)] * 1500 + [(None, 10)] * 400 + [(9001, 5000), (9002, None)]
    docs = spark.createDataFrame(rows, "doc_id long, shard_bytes int").withColumn("n", F.col("shard_bytes"))
    limit = 2000
    got = assign_shards(docs, limit, F.col("n")).toPandas()
    assert len(got) == len(rows)
    sizes = got.groupby("shard")["n"].sum()
    alone = set(got[got.over_limit]["shard"])
    assert set(got[got.over_limit]["doc_id"]) == {9001}
    assert all(size <= limit for shard, size in sizes.items() if shard not in alone)
    told = got.drop_duplicates("shard").set_index("shard")["shard_bytes"]
    assert (told.sort_index() == sizes.sort_index()).all()
    names = sorted(sizes.index)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    for shard in names:  # its parent held too much, else it would not have split
        assert sum(v for k, v in sizes.items() if k.startswith(shard[:-1])) > limit


def test_small_and_empty_tables(spark):
    one = spark.createDataFrame([(1, "ab"), (2, None)], "doc_id long, text string")
    assert {r.shard for r in assign_shards(one, 10, F.octet_length("text")).collect()} == {"s"}
    assert assign_shards(one.limit(0), 10, F.octet_length("text")).count() == 0
    with pytest.raises(ValueError):
        assign_shards(one, 0, F.lit(1))


def test_written_shards_hold_every_row(spark, tmp_path):
    docs = spark.createDataFrame([(i, "x" * 100) for i in range(50)], "doc_id long, text string")
    write_shards(docs, str(tmp_path / "out"), 1000)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.count() == 50
    assert back.groupBy("shard").agg(F.sum(F.length("text")).alias("n")).where("n > 1000").count() == 0


def test_shards_on_disk_stay_within_their_limit(spark, sf001, monkeypatch):
    monkeypatch.setattr(jobs, "SHARD_BYTES", 200_000)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = jobs.document_shards(spark, sf001).collect()
    assert {r.doc_id: r.n_bytes for r in got} == {r.doc_id: len((r.text or "").encode()) for r in docs.collect()}
    totals = Counter()
    for r in got:
        totals[r.shard] += r.n_bytes
    assert len(totals) > 10 and all(totals[r.shard] == r.shard_bytes and (r.shard_bytes <= 200_000 or r.shard_rows == 1) for r in got)
