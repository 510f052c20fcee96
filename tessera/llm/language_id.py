"""Language identification by n-gram filters whose cells hold one bit per language.

A Bloom filter is kept for every language, but sliced by cell: one look-up per hash returns
the bits of all languages at once, and the languages that contain an n-gram are those whose
bit is set in all of its cells. A text gets the language that contains most of its n-grams,
after taking off what a filter of that fill would claim by chance.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.samples import bounded_sample_by_label

GRAM_SIZES = (2, 3, 4)
CELL_BITS, PROBES = 20, 3
DOCUMENTS_PER_LANGUAGE = 4000
LEAST_SHARE = 2e-5   # of a language's n-grams, for an n-gram to be typical of it
LEAST_RATIO = 0.2    # of its share in the language that uses it most
PLANE = 62           # languages per bit mask
UNKNOWN = "und"
CHARS_AT_ONCE = 500_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageFilter:
    """``cells[plane, cell]`` holds the languages ``62 * plane`` onwards as bits."""

    languages: tuple[str, ...]
    cells: np.ndarray


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)), bool, 0x110000)


def gram_hashes(text: str) -> Iterator[np.ndarray]:
    """64-bit hashes of the n-grams of a text's words, with a blank at either end of a word,
    part by part for a long text. Nothing for a text without letters."""
    for at in range(0, len(text), CHARS_AT_ONCE):
        codes = np.frombuffer(text[at:at + CHARS_AT_ONCE].lower().encode("utf-32-le"), np.uint32)
        codes = np.concatenate([[32], np.where(_is_letter()[codes], codes, 32), [32]]).astype(np.uint64)
        blank = codes == 32
        codes, blank = (x[~(blank & np.concatenate([[False], blank[:-1]]))] for x in (codes, blank))
        if len(codes) < 3:
            continue
        for size in GRAM_SIZES:
            n = len(codes) - size + 1
            if n < 1:
                continue
            total, across = np.full(n, size, np.uint64), np.zeros(n, bool)
            for k in range(size):
                total = (total ^ codes[k:n + k]) * _MIX
                total ^= total >> np.uint64(31)
                if 0 < k < size - 1:
                    across |= blank[k:n + k]
            yield total[~across]


def _cells(grams: np.ndarray) -> list[np.ndarray]:
    shift = np.uint64(64 - CELL_BITS)
    return [((grams ^ np.uint64(i + 1)) * _MIX >> shift).astype(np.int64) for i in range(PROBES)]


def learn_languages(
    labelled: DataFrame, text_col: str = "text", label_col: str = "lang", per_language: int = DOCUMENTS_PER_LANGUAGE
) -> LanguageFilter:
    """The filter learned from about ``per_language`` texts of each language of ``labelled``.

    Null texts and labels are left out. The filter has a million cells at any size of table.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("lang")).dropna()
    sample = bounded_sample_by_label(rows, "lang", "text", per_language)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                by_language.setdefault(lang, []).extend(gram_hashes(text))
            for lang, parts in by_language.items():
                if parts:
                    grams, n = np.unique(np.concatenate(parts), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(n)), pa.array(grams.view(np.int64)), pa.array(n)], ["lang", "gram", "n"]
                    )

    counts = sample.mapInArrow(counted, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(
        F.sum("n").alias("n")
    ).cache()
    totals = {r.lang: r.n for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = tuple(sorted(totals))
    numbered = F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)]) if languages else F.lit(None)
    total = F.create_map(*[F.lit(x) for lang in languages for x in (lang, totals[lang])]) if languages else F.lit(None)
    cells = np.zeros((max(1, -(-len(languages) // PLANE)), 1 << CELL_BITS), np.int64)
    if languages:
        shares = counts.select("gram", numbered[F.col("lang")].alias("k"), (F.col("n") / total[F.col("lang")]).alias("share"))
        typical = shares.where(F.col("share") >= LEAST_SHARE).join(
            shares.groupBy("gram").agg(F.max("share").alias("most")), on="gram"
        ).where(F.col("share") >= LEAST_RATIO * F.col("most"))

        def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                k = batch.column("k").to_numpy()
                for cell in _cells(batch.column("gram").to_numpy().view(np.uint64)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(k // PLANE), pa.array(cell), pa.array(np.left_shift(1, k.astype(np.int64) % PLANE))],
                        ["plane", "cell", "bits"],
                    )

        filled = typical.select("gram", "k").mapInArrow(placed, "plane int, cell bigint, bits bigint").groupBy(
            "plane", "cell"
        ).agg(F.bit_or("bits").alias("bits")).toArrow()
        cells[filled["plane"].to_numpy(), filled["cell"].to_numpy()] = filled["bits"].to_numpy()
    counts.unpersist()
    return LanguageFilter(languages, cells)


def identify_language(docs: DataFrame, known: LanguageFilter, text_col: str = "text") -> DataFrame:
    """``docs`` with ``language``: struct<lang, score>; a column of that name is replaced.

    The score is the language's part of all corrected matches. Null texts and texts without
    a letter are ``und`` with score 0, as is everything when no language was learned. Ties,
    also of texts whose n-grams no language contains, go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    @F.arrow_udf("struct<lang:string,score:double>")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, cells = shared.value.languages, shared.value.cells
        places = [(i // PLANE, np.int64(1 << i % PLANE)) for i in range(len(languages))]
        by_chance = np.array([np.mean((cells[p] & bit) != 0) ** PROBES for p, bit in places])
        for batch in batches:
            langs, scores = [], []
            for text in batch:
                hits, n = np.zeros(len(languages)), 0
                for grams in gram_hashes(text.as_py() or ""):
                    n += len(grams)
                    at = _cells(grams)
                    held = [np.bitwise_and.reduce([plane[c] for c in at]) for plane in cells]
                    hits += [np.count_nonzero(held[p] & bit) for p, bit in places]
                if not n or not languages:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                true = np.maximum(hits / n - by_chance, 0) / (1 - by_chance)
                best = int(true.argmax())
                langs.append(languages[best])
                scores.append(float(true[best] / true.sum()) if true[best] else 0.0)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return docs.withColumn("language", identified(text_col))
