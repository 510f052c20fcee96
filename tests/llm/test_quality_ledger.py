from __future__ import annotations

import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tessera.llm.quality_ledger import (
    BASE_POLICY, DEFAULT_POLICY, ablations, passes, quality_ledger,
)

WORD = re.compile("[^\x20\x09-\x0D]+")


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)), len(covered),
    )


def texts():
    pick = random.Random(5)
    made = [None, "", " \n\t", "one", "a b c d e a b c d e", "a a a a a a a a", "x\ny\nx\n\n\ny",
            "é 𝒳 ß z\u0085q", "\x0bw\x0cw\r\nw", "a b c d e f g " * 3000]
    for _ in range(150):
        n = pick.randint(0, 60)
        made.append("".join(pick.choice("abc#") + pick.choice([" ", " ", "\n", "", "\t "]) for _ in range(n)))
    return made


def test_measurements_equal_plain_python(spark):
    rows = list(enumerate(texts()))
    got = quality_ledger(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    for r in got:
        want = measured(rows[r.doc_id][1])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want


def test_policies_and_ablations(spark):
    prose = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([
        (1, prose, 0), (1, prose, 0), (None, "short", 0), (3, prose.replace(" ", " ### "), 0),
        (4, prose.upper(), 0), (5, "### " * 12, 0),
    ], "doc_id long, text string, n_words int")
    ledger = quality_ledger(docs).cache()
    kept = [r.doc_id for r in ledger.where(passes(DEFAULT_POLICY)).collect()]
    assert kept == [1, 1]
    assert ledger.where(passes(BASE_POLICY)).count() == 4
    cost = {r.rule: (r.n_failed, r.n_only_this) for r in ablations(ledger).collect()}
    assert cost == {
        "too_few_words": (1, 1), "repeated_passages": (1, 0), "many_symbols": (2, 1), "shouting": (1, 1),
    }
    assert quality_ledger(docs.limit(0)).where(passes(DEFAULT_POLICY)).count() == 0
    assert ablations(ledger.where(F.lit(False))).count() == 0
    ledger.unpersist()


def test_clean_documents_stay(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).select(F.col("doc_id"), "quality")
    judged = quality_ledger(docs).withColumn("kept", passes(DEFAULT_POLICY)).join(labels, "doc_id")
    good = judged.where("quality = 1 and n_words >= 10 and 5 * n_repeat_words <= n_words")
    assert good.count() > 100
    assert good.where("not kept").count() == 0
    junk = judged.where("quality = 0")
    assert junk.where("not kept").count() > 0.6 * junk.count()
