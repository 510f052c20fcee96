from __future__ import annotations

import random

import pytest

from tessera.llm.jobs import drop_near_duplicates
from tessera.llm.near_duplicates import near_duplicates


def shingles(text, width):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def components(docs, width):
    sets = [shingles(t, width) for _, t in docs]
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(docs)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                root[max(find(i), find(j))] = min(find(i), find(j))
    return [find(i) for i in range(len(docs))], sets


def test_components_equal_brute_force(spark):
    pick = random.Random(8)
    docs = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "ONE"), (5, "é É"), (6, "é é")]
    for _ in range(25):
        base = pick.choices([f"w{i}" for i in range(400)], k=pick.choice([3, 20, 60, 200, 800]))
        for _ in range(pick.randint(1, 12)):  # copies drift, so chains of links arise
            docs.append((len(docs), pick.choice([" ", "\n"]).join(base)))
            for _ in range(pick.randint(0, max(1, len(base) // 25))):
                base[pick.randrange(len(base))] = f"w{pick.randrange(400)}"
    for width in (2, 5):
        want, sets = components(docs, width)
        assert sum(a != i for i, a in enumerate(want)) > 40
        got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), width).collect()
        assert len(got) == len(docs)
        for r in got:
            assert (r.n_shingles, r.component_id, r.kept) == (
                len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id)


@pytest.mark.parametrize("bucket_members", [20_000, 50])
def test_many_documents_around_one_passage(spark, monkeypatch, bucket_members):
    """Texts that share most words but are not similar enough crowd the same buckets, also
    where buckets are divided."""
    monkeypatch.setattr("tessera.llm.near_duplicates.BUCKET_MEMBERS", bucket_members)
    pick = random.Random(4)
    passage = [f"p{i}" for i in range(60)]
    docs = [(i, " ".join(passage + [f"d{i}x{k}" for k in range(12)])) for i in range(260)]
    docs += [(1000 + i, docs[i][1] + " end") for i in pick.sample(range(260), 40)]
    got = {r.doc_id: r.component_id for r in near_duplicates(
        spark.createDataFrame(docs, "doc_id long, text string"), 2).collect()}
    assert got == {i: i % 1000 for i, _ in docs}


def test_repeated_and_null_ids(spark):
    text = "a b c d e f"
    docs = spark.createDataFrame([(7, text), (7, text), (None, text), (None, "x y z")], "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.component_id), r.kept) for r in near_duplicates(docs).collect())
    assert got == [("7", "7", False), ("7", "7", True), ("None", "7", False), ("None", "None", True)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    a, b, c, d = "a b c d e f", "g h i j k l", "m n o p q r", "s t u v w x"
    rows = [
        (7, a, 1), (7, a, 1), (8, a, 1),           # a row that occurs twice, and a copy
        (1, b, 1), (2, b, 1), (2, c, 1),           # an id on a copy and on a text of its own
        (None, d, 1), (None, d, 1), (None, c + " y", 1),
        (9, None, 1), (9, None, 1), (None, "", 1), (None, "", 1),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    got = drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    want = [(7, a), (1, b), (2, c), (None, d), (None, c + " y"), (9, None), (9, None), (None, ""), (None, "")]
    assert sorted(map(str, ((r.doc_id, r.text) for r in got.collect()))) == sorted(map(str, want))
