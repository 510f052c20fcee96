"""Groups of near-duplicate documents by the similarity of their shingle sets.

Each distinct set is sampled by 128 minimum hashes. Bands of four hashes propose
candidates; an odd sketch, in which every sampled hash flips one of 512 bits, tells from
the bits in which two sketches differ how far their samples differ, which is precise for
similar sets and drops most false candidates. Links are confirmed on the full sets.

A band's bucket may hold a large part of all documents. So its members are first compared
only with the smallest of them. What those links leave in different components is then
compared by a second bitmap, into which the whole set is folded: two such bitmaps never
differ in more bits than the sets in elements, so a pair that differs in too many is
certainly no link and never leaves the join. Very large buckets are divided by further
bands first. Two sets of similarity 0.8 share a band except once in 20 million cases.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.expressions import if_small, numbered
from tessera.operators.graph import component_labels
from tessera.session import cut_lineage

BANDS, BAND_ROWS, SKETCH_BITS = 32, 4, 512
SAMPLES = BANDS * BAND_ROWS
SHINGLE_BROADCAST_ROWS = 500_000
BUCKET_MEMBERS = 20_000
SET_TYPE = "array<bigint>"

_seeds = np.random.default_rng(2014)
_FACTORS = _seeds.integers(1, 2**63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _seeds.integers(0, 2**63, SAMPLES, np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of ``width`` consecutive words, A-Z in lower case.

    Words are separated by ASCII white space. Fewer words make one shingle of them all; a
    text without words has none."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):  # order matters: each word is mixed in after the one before
        total = (total ^ hashed[k:len(words) - width + 1 + k]) * _MIX
        total ^= total >> np.uint64(29)
    return np.unique(total)


def _sample(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each of 128 hash functions over the set."""
    least = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 2048):
        part = shingles[i:i + 2048, None] * _FACTORS + _SHIFTS
        np.minimum(least, part.min(axis=0), out=least)
    return least


def _odd_sketch(hashes: np.ndarray) -> np.ndarray:
    """512 parity bits: each hash flips one."""
    places = (hashes * _MIX) >> np.uint64(64 - int(math.log2(SKETCH_BITS)))
    odd = np.bincount(places.astype(np.int64), minlength=SKETCH_BITS).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64)


def _signatures(width: int):
    @F.arrow_udf("struct<n:bigint,digest:string,bands:array<bigint>,sketch:array<bigint>,parity:array<bigint>>")
    def signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for text in batch:
                shingles = shingle_set(text.as_py(), width)
                sample = _sample(shingles)
                bands = [xxhash.xxh3_64_intdigest(b.tobytes(), seed=i) - 2**63
                         for i, b in enumerate(sample.reshape(BANDS, BAND_ROWS))]
                rows.append({
                    "n": len(shingles), "digest": xxhash.xxh3_128_hexdigest(shingles.tobytes()),
                    "bands": bands, "sketch": _odd_sketch(sample ^ _SHIFTS).tolist(),  # by position
                    "parity": _odd_sketch(shingles).tolist(),
                })
            yield pa.array(rows, pa.struct([
                ("n", pa.int64()), ("digest", pa.string()),
                ("bands", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64())),
                ("parity", pa.list_(pa.int64())),
            ]))

    return signed


def _sets(width: int):
    @F.arrow_udf(SET_TYPE)
    def listed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([shingle_set(t.as_py(), width).view(np.int64) for t in batch], pa.list_(pa.int64()))

    return listed


def most_differing_bits(percent: int) -> int:
    """Bits in which the sketches of two sets of that similarity may differ: the expected
    number for a sample six standard deviations less alike."""
    alike = percent / 100
    least = max(0.0, alike - 6 * math.sqrt(alike * (1 - alike) / SAMPLES))
    return math.ceil(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * (1 - least) * SAMPLES)))


def _differing_bits(a: Column, b: Column) -> Column:
    return reduce(Column.__add__, [
        F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(SKETCH_BITS // 64)
    ])


def _links(pairs: DataFrame, reps: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The (src, dst) ``pairs`` whose full sets are at least ``percent`` similar."""
    about = reps.select("vertex", "n", "sketch", "content")

    def side(name: str) -> DataFrame:
        return about.select(*[F.col(c).alias(f"{name}_{c}" if c != "vertex" else name) for c in about.columns])

    likely = cut_lineage(pairs.join(side("src"), on="src").join(side("dst"), on="dst").where(
        (100 * F.least("src_n", "dst_n") >= percent * F.greatest("src_n", "dst_n"))
        & (_differing_bits(F.col("src_sketch"), F.col("dst_sketch")) <= most_differing_bits(percent))
    ).select("src", "dst", "src_content", "dst_content"))
    wanted = if_small(cut_lineage(
        likely.select(F.col("src").alias("vertex"), F.col("src_content").alias("content"))
        .unionByName(likely.select(F.col("dst").alias("vertex"), F.col("dst_content").alias("content")))
        .distinct()
    ), SHINGLE_BROADCAST_ROWS)
    # Equal texts have equal sets: one of them is enough.
    sets = cut_lineage(docs.join(wanted, on="content").dropDuplicates(["vertex"]).select(
        "vertex", _sets(width)("text").alias("shingles")
    ))
    shared = F.size(F.array_intersect("a", "b"))
    return likely.join(sets.select(F.col("vertex").alias("src"), F.col("shingles").alias("a")), on="src").join(
        sets.select(F.col("vertex").alias("dst"), F.col("shingles").alias("b")), on="dst"
    ).where(100 * shared >= percent * (F.size("a") + F.size("b") - shared)).select("src", "dst")


def _may_link(a: str, b: str, percent: int) -> Column:
    """False only for sets that are certainly less than ``percent`` similar."""
    sizes = F.col(f"{a}.n") + F.col(f"{b}.n")
    return _differing_bits(F.col(f"{a}.parity"), F.col(f"{b}.parity")) * (100 + percent) <= sizes * (100 - percent)


def _across_components(members: DataFrame, percent: int, depth: int = 1) -> DataFrame:
    """Pairs of bucket members that lie in different components and may be linked.

    ``members`` has (bucket, vertex, component, n, bands, parity). Buckets of more than
    20,000 members are divided by each further band, which similar sets share with near
    certainty; what is still larger after two divisions is compared as it is.
    """
    buckets = cut_lineage(members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("component").alias("lowest"), F.max("component").alias("highest")
    ).where("lowest < highest").select(
        "bucket", (F.lit(depth < 3) & (F.col("size") > BUCKET_MEMBERS)).alias("large")
    ))
    mixed = members.join(buckets.where("not large"), on="bucket").drop("large")
    # A pair that meets in several buckets is reported by the first band it shares.
    first_shared = F.get(F.filter(
        F.zip_with("a.bands", "b.bands", lambda x, y: F.when(x == y, x)), lambda x: x.isNotNull()
    ), F.lit(0))
    pairs = mixed.alias("a").join(mixed.alias("b"), on=(
        (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.vertex") < F.col("b.vertex"))
        & (F.col("a.component") != F.col("b.component")) & _may_link("a", "b", percent)
        & (F.lit(depth > 1) | (first_shared == F.col("a.bucket")))
    )).select(F.col("a.vertex").alias("src"), F.col("b.vertex").alias("dst"))
    if buckets.where("large").limit(1).count() == 0:
        return pairs
    divided = members.join(buckets.where("large").select("bucket"), on="bucket").withColumn(
        "inner", F.explode("bands")
    ).where(F.col("inner") != F.col("bucket")).withColumn("bucket", F.xxhash64("bucket", "inner")).drop("inner")
    return pairs.unionByName(_across_components(cut_lineage(divided), percent, depth + 1)).distinct()


def _verdicts(docs: DataFrame, width: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``near_duplicates`` with ``content``, a hash of their text."""
    rows = numbered(docs.select(
        F.col(id_col).alias("doc_id"), _signatures(width)(text_col).alias("s"),
        F.xxhash64(F.col(text_col), F.octet_length(text_col)).alias("content"),
    ).select("doc_id", "content", "s.*"), "vertex")
    texts = docs.select(
        F.xxhash64(F.col(text_col), F.octet_length(text_col)).alias("content"), F.col(text_col).alias("text")
    )
    classes = cut_lineage(rows.where("n > 0").groupBy("digest").agg(F.min("vertex").alias("rep")))
    reps = rows.join(classes.select(F.col("rep").alias("vertex")), on="vertex", how="left_semi")

    banded = cut_lineage(reps.select("vertex", F.explode("bands").alias("bucket")))
    buckets = banded.groupBy("bucket").agg(F.min("vertex").alias("least"), F.count("*").alias("n")).where("n > 1")
    shared = cut_lineage(banded.join(buckets.select("bucket", "least"), on="bucket"))
    first = shared.where("vertex != least").select(F.col("least").alias("src"), F.col("vertex").alias("dst")).distinct()
    links = cut_lineage(_links(first, reps, texts, width, percent))

    labels = component_labels(links)
    members = shared.join(labels.withColumnRenamed("id", "vertex"), on="vertex", how="left").select(
        "bucket", "vertex", F.coalesce("component", "vertex").alias("component")
    ).join(reps.select("vertex", "n", "bands", "parity"), on="vertex")
    more = cut_lineage(_links(_across_components(members, percent), reps, texts, width, percent))
    if more.limit(1).count():
        labels = component_labels(links.unionByName(more))

    of_class = classes.join(labels.withColumnRenamed("id", "rep"), on="rep", how="left").select(
        "digest", F.coalesce("component", "rep").alias("component")
    )
    grouped = cut_lineage(rows.select("doc_id", "content", "vertex", "n", "digest").join(
        of_class, on="digest", how="left"
    ).select("doc_id", "content", "vertex", "n", F.coalesce("component", "vertex").alias("component")))
    heads = grouped.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "vertex")).alias("head")
    )
    return grouped.join(heads, on="component").select(
        "doc_id", F.col("n").alias("n_shingles"), F.col("head.doc_id").alias("component_id"),
        (F.col("vertex") == F.col("head.vertex")).alias("kept"), "content",
    )


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: (doc_id, n_shingles, component_id, kept).

    Rows whose shingle sets have ``100 * shared >= percent * union`` are linked, and linked
    rows form a component, named by its smallest id; the row of that id is kept. A null
    text or one without words is linked with nothing. Of rows that share the smallest id
    one is kept; a null id is the largest. Other columns are ignored.
    """
    return _verdicts(docs, width, percent, id_col, text_col).drop("content")


def remove_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with the one row of each component that ``near_duplicates`` keeps; all else
    stays as it is.

    A row is known by its id and text together, as ids may be null or repeated. Rows that
    share both are copies, of which any one may stay.
    """
    copies = cut_lineage(_verdicts(docs, width, percent, id_col, text_col).groupBy(
        F.col("doc_id").alias("copy_id"), F.col("content").alias("copy_content")
    ).agg(F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay")).where("not all_stay"))
    same_row = docs[id_col].eqNullSafe(copies["copy_id"]) & (
        F.xxhash64(docs[text_col], F.octet_length(docs[text_col])) == copies["copy_content"]
    )
    single = docs.join(copies, on=same_row, how="left_anti")
    repeated = copies.where("one_stays")
    if repeated.limit(1).count() == 0:
        return single
    return single.unionByName(docs.join(repeated, on=same_row, how="left_semi").dropDuplicates([id_col, text_col]))
