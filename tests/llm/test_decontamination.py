from __future__ import annotations

import random
import re

from tessera.llm.decontamination import find_leaks, remove_leaking


def words_of(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(text, width=5):
    w = words_of(text)
    return {tuple(w[i:i + width]) for i in range(len(w) - width + 1)}


def test_leaks_equal_plain_python(spark):
    pick = random.Random(11)
    vocabulary = [f"w{i}" for i in range(300)]
    items = [(i, " ".join(pick.choices(vocabulary, k=pick.randint(3, 60)))) for i in range(40)] + [(90, None), (91, "")]
    docs = [(1, None, 0), (2, "", 0), (None, items[3][1], 0), (3, "x " * 5000, 0)]
    for d in range(10, 160):
        words = pick.choices(vocabulary, k=pick.randint(0, 200))
        for _ in range(pick.randint(0, 3)):
            part = pick.choice(items[:40])[1].split()
            for _ in range(pick.randint(0, 4)):
                part[pick.randrange(len(part))] = "changed"
            words[pick.randint(0, len(words)):0] = part
        docs.append((d, pick.choice([" ", ", ", "\n"]).join(words).title(), 1))
    docs += [docs[5], docs[5]]
    docs_df = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    items_df = spark.createDataFrame(items, "item_id long, text string")
    want = {
        (d, i) for d, t, _ in docs for i, x in items
        if (k := min(5, len(words_of(x)))) and (s := shingles(x, k)) and 100 * len(s & shingles(t, k)) >= 80 * len(s)
    }
    assert len(want) > 30
    got = find_leaks(docs_df, items_df).select("doc_id", "item_id").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    kept = remove_leaking(docs_df, items_df)
    assert kept.columns == docs_df.columns
    leaking = {d for d, i in want if len(words_of(dict(items)[i])) >= 5}
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(d) for d, _, _ in docs if d not in leaking)
    assert remove_leaking(docs_df, items_df.limit(0)).count() == len(docs)
    assert find_leaks(docs_df.limit(0), items_df).count() == 0


def test_items_of_every_kind_are_found(spark):
    """Made-up items: without id, of few words, and in a script that has no blanks."""
    items = spark.createDataFrame(
        [(None, "one two three four five six"), (1, "Quiet harbour"), (2, "今日は天気がいいですね"), (3, "...")], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, "so one two three four five six"), (2, "a quiet, harbour"), (3, "彼は今日は天気がいいですねと言った"), (4, "harbour quiet 今日"), (5, None)],
        "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(1, None), (2, 1), (3, 2)}
    assert sorted(r.doc_id for r in remove_leaking(docs, items).collect()) == [2, 4, 5]
