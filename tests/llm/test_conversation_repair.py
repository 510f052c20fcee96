"""Conversations in this file are made up for the tests, and broken on purpose."""

from __future__ import annotations

import random
from functools import cache

from pyspark.sql import functions as F

from tessera.llm.conversation_repair import align_turns, repair_conversations
from tessera.llm.streams import digest_in_order


def cheapest(turns: str) -> tuple[int, str]:
    """Cheapest repair by the role that must follow, comparing whole audits at every step."""

    @cache
    def best(i: int, state: str, insertions: int = 4) -> tuple[int, str]:
        """``state`` is start, user (after the system turn), assistant, or open (may end)."""
        role, after = ("a", "open") if state == "assistant" else ("u", "assistant")
        steps = []
        if i < len(turns):
            steps.append((3, "D", best(i + 1, state)))
            if turns[i] != "-":
                broken = int(turns[i].isupper())
                steps.append((2 + broken, "R", best(i + 1, after)))
                if turns[i].lower() == role:
                    steps.append((broken, "K", best(i + 1, after)))
                if turns[i].lower() == "s" and state == "start":
                    steps.append((broken, "K", best(i + 1, "user")))
        if insertions:
            steps.append((2, "I", best(i, after, insertions - 1)))
        ends = [(0, "")] if i == len(turns) and state in ("start", "open") else []
        return min(ends + [(cost + rest[0], edit + rest[1]) for cost, edit, rest in steps], default=(10**9, ""))

    return best(0, "start")


def test_alignment_is_the_cheapest_and_first_in_order():
    pick = random.Random(11)
    cases = ["", "s", "S", "su", "ua", "-", "--", "xx", "asu", "uuuu", "sss", "A", "aa", "u" * 30]
    cases += ["".join(pick.choices("suaxSUAX-", [2, 6, 6, 1, 1, 2, 2, 1, 3], k=pick.randint(1, 14))) for _ in range(6000)]
    for turns in cases:
        assert align_turns(turns) == cheapest(turns), turns


def test_long_conversations_align_in_time():
    pick = random.Random(1)
    turns = "".join(pick.choices("uaUAx-", [8, 8, 1, 1, 1, 2], k=3000))
    cost, audit = align_turns(turns)
    assert len(audit) - audit.count("I") == len(turns) and cost > 0


ROWS = [
    (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hello?", "x"), (1, 2, "assistant", "Hi.", "x"),
    (2, 0, "user", "Well.", "x"), (2, 1, "user", "Well.", "x"), (2, 5, "assistant", "It breaks", "x"),
    (3, None, None, None, "x"), (3, None, "user", " \t", "x"),
    (4, None, "assistant", "Yes!", "x"), (4, 7, "assistant", "Yes!", "x"), (4, 7, "assistant", "Yes!", "x"),
    (5, 1, "user", "word " * 200_000 + ". ", "x"), (5, 2, "tool", "ok?", "x"),
]


def test_repaired_turns(spark):
    audits, repaired = repair_conversations(
        spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string, audit string")
    )
    got = {r.conv_id: r for r in audits.collect()}
    assert {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in got.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 0, 1, 1, 1, 4, "KDK"), 3: (0, 2, 0, 0, 1, 6, "DD"),
        4: (0, 0, 2, 0, 2, 8, "IKDD"), 5: (0, 0, 0, 0, 1, 2, "KR"),
    }
    turns = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.turn)):
        turns.setdefault(r.conv_id, []).append((r.turn, r.role, r.text[:9], r.edit))
    assert turns == {
        1: [(1, "system", "Be kind.", "K"), (2, "user", "Hello?", "K"), (3, "assistant", "Hi.", "K")],
        2: [(1, "user", "Well.", "K"), (2, "assistant", "It breaks", "K")],
        4: [(1, "user", "", "I"), (2, "assistant", "Yes!", "K")],
        5: [(1, "user", "word word", "K"), (2, "assistant", "ok?", "R")],
    }


def test_empty_table(spark):
    audits, repaired = repair_conversations(
        spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    )
    assert audits.count() == repaired.count() == 0


def test_digest_follows_the_order(spark):
    rows = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (2, 1, None), (1, 10, "c")], "k long, at long, v string")
    got = digest_in_order(rows, "k", F.col("at"), F.col("v"), ",").collect()
    want = spark.range(1).select(F.sha2(F.lit("a,b,c"), 256), F.sha2(F.lit(""), 256)).first()
    assert {r.k: r.digest for r in got} == {1: want[0], 2: want[1]}
