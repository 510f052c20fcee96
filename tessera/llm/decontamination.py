"""Finding benchmark items inside training documents.

An item counts as leaked when a document holds at least 80% of its five-word shingles.
Items are partitioned by size, and each size keeps as many of its smallest shingle hashes
(a bottom-k MinHash sample) as an item of that size may miss, plus one. A document that
holds enough of the item then holds at least one sampled shingle, so probing documents
with the samples finds every candidate; exact containment decides. An item of fewer words
is one shingle as a whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.expressions import if_small, let, numbered, positions
from tessera.session import cut_lineage

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
PROBE_BROADCAST_ROWS = 1_000_000
LEAK_BROADCAST_ROWS = 1_000_000


# Writing without blanks between words: Thai, Lao, Burmese, Khmer, kana and Chinese characters,
# by code points, as looking up the script of every letter costs far more. Each letter counts
# as a word there.
UNSPACED = "[\\u0E00-\\u0EFF\\u1000-\\u109F\\u1780-\\u17FF\\u3040-\\u30FF\\u3400-\\u9FFF\\uF900-\\uFAFF\\x{20000}-\\x{323AF}]"
_FAR_LETTER = "[\\u0E00-\\x{323AF}]"  # one range, to pass over most texts quickly


def _words(text: Column) -> Column:
    """The words of a text, case and punctuation ignored."""
    spaced = F.when(text.rlike(_FAR_LETTER), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text)
    return F.filter(F.split(F.lower(spaced), "[^\\p{L}\\p{N}]+"), lambda w: w != "")


def _hashes(words: Column, width: int) -> Column:
    return F.transform(
        positions(0, F.size(words) - width), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]))


def shingle_hashes(text: Column, widths: list[int]) -> Column:
    """64-bit hashes of every run of so many words, for each of ``widths``."""
    if not widths:
        return F.array().cast("array<bigint>")
    return let(_words(text), lambda words: reduce(F.concat, [_hashes(words, width) for width in widths]))


def _item_shingles(text: Column) -> Column:
    """(width, shingles) of an item: five words each, or all its words if there are fewer."""

    def of(words: Column) -> Column:
        shingles = _hashes(words, SHINGLE_WORDS)
        for width in range(1, SHINGLE_WORDS):
            shingles = F.when(F.size(words) == width, _hashes(words, width)).otherwise(shingles)
        return F.struct(F.least(F.size(words), F.lit(SHINGLE_WORDS)).alias("width"), F.array_distinct(shingles).alias("shingles"))

    return let(_words(text), of)


def _content_key(text_col: str) -> Column:
    return F.xxhash64(F.col(text_col), F.octet_length(text_col))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, least_percent: int = LEAST_PERCENT,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """(doc_id, content_key, item_id, n_shared, n_shingles) for each document and benchmark
    item it holds: ``100 * n_shared >= least_percent * n_shingles``.

    ``benchmark`` has item_id and text; an item without id is found like any other. Null texts
    and texts without a word match nothing. Repeated rows are reported once, and other columns
    are ignored.
    """
    items = numbered(benchmark.select("item_id", F.inline(F.array(_item_shingles(F.col("text"))))).where(
        F.size("shingles") > 0).dropDuplicates(["item_id", "shingles"]), "item")
    widths = sorted(r.width for r in items.select("width").distinct().collect())  # five at most
    may_miss = F.floor(F.size("shingles") * (100 - least_percent) / 100).cast("int")
    probes = if_small(cut_lineage(items.select(
        F.explode(F.slice(F.sort_array("shingles"), F.lit(1), may_miss + 1)).alias("shingle"),
        "item",
    )), PROBE_BROADCAST_ROWS)

    keyed = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
        _content_key(text_col).alias("content_key"),
    ).where(F.col("text").isNotNull())
    candidates = if_small(cut_lineage(
        keyed.select("doc_id", "content_key", F.explode(shingle_hashes(F.col("text"), widths)).alias("shingle"))
        .join(probes, on="shingle")
        .groupBy(F.col("doc_id").alias("hit_id"), F.col("content_key").alias("hit_key"))
        .agg(F.collect_set("item").alias("items"))
    ), LEAK_BROADCAST_ROWS)

    probed = keyed.join(candidates, on=[
        F.col("doc_id").eqNullSafe(F.col("hit_id")), F.col("content_key") == F.col("hit_key")
    ]).dropDuplicates(["doc_id", "content_key"]).select(
        "doc_id", "content_key", "items", shingle_hashes(F.col("text"), widths).alias("held")
    ).select("doc_id", "content_key", "held", F.explode("items").alias("item"))
    return probed.join(items, on="item").select(
        "doc_id", "content_key", "item_id",
        F.size(F.array_intersect("held", "shingles")).cast("bigint").alias("n_shared"),
        F.size("shingles").cast("bigint").alias("n_shingles"),
    ).where(F.col("n_shared") * 100 >= F.col("n_shingles") * least_percent)


def remove_leaking(
    docs: DataFrame, benchmark: DataFrame, least_percent: int = LEAST_PERCENT,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all else stays as it is.

    Items of fewer than five words are left out here: they are ordinary phrases, and clean
    documents hold them too."""
    telling = benchmark.where(F.size(_words(F.col("text"))) >= SHINGLE_WORDS)
    leaks = if_small(cut_lineage(
        find_leaks(docs, telling, least_percent, id_col, text_col)
        .select(F.col("doc_id").alias("leak_id"), F.col("content_key").alias("leak_key")).distinct()
    ), LEAK_BROADCAST_ROWS)
    return docs.join(leaks, on=[
        docs[id_col].eqNullSafe(leaks["leak_id"]),
        F.xxhash64(docs[text_col], F.octet_length(docs[text_col])) == leaks["leak_key"],
    ], how="left_anti")
